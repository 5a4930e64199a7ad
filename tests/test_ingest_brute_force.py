"""Ingest jobs agree with the brute-force restatement on whole sample tables."""

import pytest

from tallyhook.operators import ingest as ing
from tallyhook.plans import ingestion
from tallyhook.sources.tables import read_table
from tests import brute_ingest as brute
from tests.compare import as_multiset


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    reqs = read_table(spark, base, "requests")
    events, statuses = brute.ingest([r.asDict() for r in reqs.collect()])
    cleaned_reqs = ing.cleaned_requests(reqs).cache()
    return base, events, statuses, cleaned_reqs, ing.clean_events(cleaned_reqs=cleaned_reqs).cache()


def test_dispositions(case):
    _, events, _, _, cleaned = case
    got = {(r.request_id, r.pos): (r.disposition, r.reason) for r in ing.event_dispositions(cleaned).collect()}
    want = {k: e["disposition"] for k, e in events.items()}
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, list(diff.items())[:5]


def test_statuses(case):
    _, _, statuses, cleaned_reqs, _ = case
    got = {r.request_id: tuple(r)[1:] for r in ing.batch_outcomes(cleaned_reqs).collect()}
    assert got == statuses


def test_defaults(case):
    _, events, _, _, cleaned = case
    cols = ["email", "category", "mailing_id", "job_id", "queue_id", "instance", "install_class", "servername",
            "is_test", "timestamp", "url", "reason", "attempt"]
    got = {(r.request_id, r.pos): tuple(r[c] for c in cols) for r in ing.apply_defaults(cleaned).collect()}
    want = {k: tuple(e["fields"][c] for c in cols) for k, e in events.items() if e["valid"]}
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, list(diff.items())[:3]


def test_audit(case):
    _, events, _, _, cleaned = case
    got = {(r.request_id, r.pos): list(r["keys"]) for r in ing.audit_unexpected_keys(cleaned).collect()}
    want = {k: e["unexpected"] for k, e in events.items()
            if e["valid"] and not e["unattributed"] and not e["non_bulk"]
            and e["disposition"][0] != "not_reached" and e["unexpected"]}
    assert got == want


def test_stored_events(case, spark):
    base, events, _, _, _ = case
    got = ingestion.ingest_webhook_batch_job(spark, base).collect()
    assert as_multiset(got) == as_multiset(brute.stored_rows(events))


def test_json_reader_payloads(case, spark):
    base, _, _, _, _ = case
    from tallyhook.sources.requests import read_json_batches

    reqs = read_table(spark, base, "requests")
    want = {}
    for r in reqs.collect():
        if r.content_type is None or "application/json" not in r.content_type:
            continue
        data = brute.parse_json_body(r.body)
        for pos, e in enumerate(data or []):
            want[(r.request_id, pos)] = {k: v if isinstance(v, str) else brute.compact(v) for k, v in e.items()}
    got = {(r.request_id, r.pos): dict(r.payload) for r in read_json_batches(reqs).collect()}
    assert got.keys() == want.keys()
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diff, diff[:2]


def test_decoded_values(case):
    _, events, _, _, cleaned = case
    got = {}
    for r in ing.decode_payloads(cleaned).collect():
        got.setdefault((r.request_id, r.pos), {})[r.key] = r.value
    for (rid, pos), e in events.items():
        if not e["valid"]:
            continue
        f = e["fields"]
        g = got.get((rid, pos), {})
        for key in ("email", "category", "instance", "install_class", "servername"):
            assert (g.get(key) or "") == f[key], ((rid, pos), key, g.get(key), f[key])


def test_stream_ingest_and_summarize(case, spark):
    from tallyhook.operators.summary import merge_summary, summarize
    from tallyhook.plans import streams
    from tallyhook.schemas import INCOMING_SCHEMA, SUMMARY_COLUMNS

    base, events, _, _, _ = case
    got = streams.stream_ingest_and_summarize_job(spark, base)
    new_events = spark.createDataFrame(brute.stored_rows(events), INCOMING_SCHEMA)
    want = merge_summary(read_table(spark, base, "summary"), summarize(new_events))
    assert as_multiset(got.select(*SUMMARY_COLUMNS).collect()) == as_multiset(want.collect())
