"""A plain-Python restatement of the webhook ingest rules, used as a brute-force check.

Row-at-a-time and driver-side on purpose: it runs on small test tables only.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import unquote_plus

TYPES = {"processed", "delivered", "open", "click", "bounce", "deferred", "dropped", "unsubscribe", "spamreport"}
COMMON = {"category", "email", "event", "sg_event_id", "sg_message_id", "timestamp", "unique_args",
          "mailing_id", "job_id", "is_test", "queue_id", "instance", "install_class", "servername"}
EXTRA = {
    "bounce": {"bounce_classification", "ip", "reason", "smtp-id", "status", "tls", "type"},
    "click": {"ip", "url", "url_offset", "useragent"},
    "deferred": {"attempt", "domain", "from", "ip", "reason", "response", "smtp-id", "tls"},
    "delivered": {"ip", "response", "smtp-id", "tls"},
    "dropped": {"reason", "smtp-id"},
    "open": {"ip", "sg_content_type", "sg_machine_open", "useragent"},
    "processed": {"pool", "send_at", "smtp-id"},
    "spamreport": {"useragent"},
    "unsubscribe": {"date", "reseller_id", "useragent"},
}


def decode(s: str) -> str:
    return unquote_plus(s, errors="replace")


def compact(v) -> str:
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def first_scalar(v):
    """The first-value rule for a JSON value; returns text."""
    while isinstance(v, (list, dict)):
        if not v:
            return ""
        v = v[0] if isinstance(v, list) else next(iter(v.values()))
    if v is True:
        return "1"
    if v is False or v is None:
        return ""
    if isinstance(v, str):
        return v
    return compact(v)


def loose_uint(text: str):
    if text == "true":
        return 1
    if text == "false":
        return 0
    if re.fullmatch(r"[0-9]+", text) and int(text) < 2 ** 63:
        return int(text)
    return None


def reads_as_zero(text: str) -> bool:
    try:
        return float(text.strip()) == 0.0
    except ValueError:
        return False


def parse_json_body(body):
    if body is None:
        return None
    try:
        data = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(data, list) or not data or not all(isinstance(e, dict) for e in data):
        return None
    return data


def parse_form(text: str) -> dict:
    out: dict = {}
    seen_arr: set = set()
    for pair in text.split("&"):
        if pair == "":
            continue
        k, eq, v = pair.partition("=")
        k, v = decode(k), (decode(v) if eq else "")
        if k.endswith("[]"):
            k = k[:-2]
            if k in seen_arr:
                continue
            seen_arr.add(k)
        out.pop(k, None)
        out[k] = v
    return out


def clean_event(raw: dict, is_json: bool) -> dict:
    etype = None
    if "event" in raw:
        etype = raw["event"] if not is_json else (raw["event"] if isinstance(raw["event"], str)
                                                   else compact(raw["event"]))
    valid = etype in TYPES
    allowed = COMMON | EXTRA.get(etype, set())
    unexpected = sorted(k for k in raw if k not in allowed)
    flat = {k: (first_scalar(v) if is_json else v) for k, v in raw.items() if k in allowed}
    dec = {k: decode(v) for k, v in flat.items()}

    def text(k):
        v = dec.get(k)
        return "" if v is None or v == "" else v

    def num(k):
        v = dec.get(k)
        return "0" if v is None or v == "" else v

    f = {k: text(k) for k in ("email", "category", "instance", "install_class", "servername",
                              "smtp-id", "reason", "response", "status", "type", "url")}
    f.update({k: num(k) for k in ("mailing_id", "job_id", "queue_id", "is_test", "timestamp", "attempt")})
    f["url"] = f["url"][:255]
    if etype == "deferred":
        f["reason"] = f["response"]
    typed = {k: loose_uint(f[k]) for k in ("mailing_id", "job_id", "queue_id", "is_test", "timestamp")}
    bad = any(v is None for v in typed.values())
    unattributed = f["instance"] in ("", "0") and f["install_class"] in ("", "0")
    non_bulk = reads_as_zero(f["mailing_id"])
    if not valid:
        disp = ("rejected", "bad_event_type")
    elif unattributed:
        disp = ("skipped", "unattributed")
    elif non_bulk:
        disp = ("skipped", "non_bulk")
    elif bad:
        disp = ("rejected", "bad_number")
    else:
        disp = ("accepted", None)
    return {"event_type": etype, "valid": valid, "unexpected": unexpected, "fields": f, "typed": typed,
            "unattributed": unattributed, "non_bulk": non_bulk, "disposition": disp,
            "attempt_n": loose_uint(f["attempt"])}


def ingest(requests):
    """requests: rows with request_id, received_at, method, content_type, body, query_string.

    Returns (events, statuses): events keyed by (request_id, pos).
    """
    events, statuses = {}, {}
    for r in sorted(requests, key=lambda x: x["request_id"]):
        ct = r["content_type"]
        is_json = ct is not None and "application/json" in ct
        if is_json:
            raws = parse_json_body(r["body"])
        elif r["method"] in ("POST", "GET"):
            text = (r["body"] if r["method"] == "POST" else r["query_string"]) or ""
            raws = [parse_form(text)]
        else:
            statuses[r["request_id"]] = (400, 0, 0, 0, 0, 0)
            continue
        if raws is None:
            statuses[r["request_id"]] = (500, 0, 0, 0, 0, 0)
            continue
        stopped = False
        counts = {"accepted": 0, "skipped": 0, "rejected": 0, "not_reached": 0}
        for pos, raw in enumerate(raws):
            e = clean_event(raw, is_json)
            e["received_at"] = r["received_at"]
            if stopped:
                e["disposition"] = ("not_reached", None)
            elif e["disposition"][0] == "rejected":
                stopped = True
            counts[e["disposition"][0]] += 1
            events[(r["request_id"], pos)] = e
        statuses[r["request_id"]] = (500 if stopped else 200, len(raws), counts["accepted"], counts["skipped"],
                                     counts["rejected"], counts["not_reached"])
    return events, statuses


def stored_rows(events):
    """Accepted events as stored rows with ids 1, 2, ... in (request_id, pos) order."""
    out = []
    n = 0
    for key in sorted(events):
        e = events[key]
        if e["disposition"][0] != "accepted":
            continue
        n += 1
        f, t = e["fields"], e["typed"]
        created = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t["timestamp"])
        out.append((n, f["email"], f["category"], e["event_type"], t["mailing_id"], t["job_id"], t["queue_id"],
                    f["instance"], f["install_class"], f["servername"], created, e["received_at"],
                    t["is_test"] != 0))
    return out
