"""Randomly generated webhook requests: Spark ingest equals the brute-force restatement.

All requests here are made up for the test (random addresses, tenants and values).
"""

import datetime as dt
import json
import random
from urllib.parse import quote_plus

import pytest

from tallyhook.operators import ingest as ing
from tallyhook.schemas import REQUESTS_SCHEMA
from tests import brute_ingest as brute

TYPES = sorted(brute.TYPES) + ["Open", "opened", "", " open"]
KEYS = ["email", "category", "instance", "install_class", "servername", "mailing_id", "job_id", "queue_id",
        "is_test", "timestamp", "url", "reason", "response", "smtp-id", "status", "type", "attempt", "ip",
        "useragent", "sg_event_id", "unique_args", "cert_err", "newsletter", "x y", "ключ"]
WORDS = ["a", "b c", "x+y", "a%40b.org", "100%", "%zz", "%2541", "Café", "春节", "q\"uote", "back\\slash",
         "", "0", "00", "0.0", "7", "42", "-3", "true", "false", "abc", "[1]", "{}", "é%C3%A9"]


def value(rng: random.Random, depth: int = 0):
    roll = rng.random()
    if depth < 2 and roll < 0.12:
        return [value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    if depth < 2 and roll < 0.22:
        return {rng.choice(KEYS): value(rng, depth + 1) for _ in range(rng.randint(0, 3))}
    if roll < 0.30:
        return rng.choice([True, False, None])
    if roll < 0.42:
        return rng.choice([0, 1, 7, 123456789, 2 ** 40, 1.25, -3.5])
    return rng.choice(WORDS)


def event(rng: random.Random) -> dict:
    e = {"event": rng.choice(TYPES)} if rng.random() > 0.05 else {}
    e.update({"instance": rng.choice(["alpha", "", "0", "Beta "]),
              "install_class": rng.choice(["prod", "", "0", "dev"]),
              "mailing_id": rng.choice(["7", "0", "", "12", "abc", "0.0", 9])})
    for k in rng.sample(KEYS, rng.randint(0, 8)):
        e[k] = value(rng)
    return e


def make_requests(seed: int, n: int):
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for rid in range(1, n + 1):
        at = t0 + dt.timedelta(seconds=rid)
        kind = rng.random()
        if kind < 0.75:
            evs = [event(rng) for _ in range(rng.randint(1, 6))]
            body = json.dumps(evs, ensure_ascii=rng.random() < 0.5)
            if rng.random() < 0.05:
                body = body[: len(body) // 2]
            rows.append((rid, at, "POST", "application/json", body, None))
        elif kind < 0.93:
            e = event(rng)
            pairs = []
            for k, v in e.items():
                text = v if isinstance(v, str) else json.dumps(v)
                key = k + ("[]" if rng.random() < 0.1 else "")
                pairs.append(f"{quote_plus(key)}={quote_plus(text) if rng.random() < 0.8 else text}")
            if rng.random() < 0.2:
                pairs.append("flag")
            method = rng.choice(["POST", "GET"])
            text = "&".join(pairs)
            rows.append((rid, at, method, "application/x-www-form-urlencoded" if method == "POST" else None,
                         text if method == "POST" else "", text if method == "GET" else None))
        else:
            rows.append((rid, at, rng.choice(["PUT", "DELETE"]), "text/plain", "event=open", None))
    return rows


@pytest.mark.parametrize("seed", [7, 11])
def test_random_requests(spark, seed):
    rows = make_requests(seed, 300)
    reqs = spark.createDataFrame(rows, REQUESTS_SCHEMA)
    events, statuses = brute.ingest([r.asDict() for r in reqs.collect()])
    cleaned_reqs = ing.cleaned_requests(reqs).cache()
    cleaned = ing.clean_events(cleaned_reqs=cleaned_reqs).cache()

    got = {(r.request_id, r.pos): (r.disposition, r.reason) for r in ing.event_dispositions(cleaned).collect()}
    assert got == {k: e["disposition"] for k, e in events.items()}

    assert {r.request_id: tuple(r)[1:] for r in ing.batch_outcomes(cleaned_reqs).collect()} == statuses

    cols = ["email", "category", "mailing_id", "job_id", "queue_id", "instance", "install_class",
            "servername", "is_test", "timestamp", "url", "reason", "attempt"]
    got = {(r.request_id, r.pos): tuple(r[c] for c in cols) for r in ing.apply_defaults(cleaned).collect()}
    want = {k: tuple(e["fields"][c] for c in cols) for k, e in events.items() if e["valid"]}
    diff = [(k, got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)]
    assert not diff, diff[:3]

    got = {(r.request_id, r.pos): list(r["keys"]) for r in ing.audit_unexpected_keys(cleaned).collect()}
    want = {k: e["unexpected"] for k, e in events.items()
            if e["valid"] and not e["unattributed"] and not e["non_bulk"]
            and e["disposition"][0] != "not_reached" and e["unexpected"]}
    assert got == want
