"""Webhook ingest rules on small hand-built requests.

The requests below are made up for the test: invented addresses, tenants and
deliberately malformed bodies.
"""

import datetime as dt

import pytest

from tallyhook.operators import ingest as ing
from tallyhook.schemas import REQUESTS_SCHEMA
from tallyhook.sources.requests import read_form_events, read_json_batches

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
J = "application/json"
BASE = '"instance":"alpha","install_class":"prod","mailing_id":"7","queue_id":"5","timestamp":1704110400'


def ev(body: str) -> str:
    return "{" + body + "," + BASE + "}"


ROWS = [
    (1, "POST", J, "[]", None),
    (2, "POST", J, '[{"event":"open"', None),
    (3, "POST", J, '{"event":"open"}', None),
    (4, "PUT", "text/plain", "event=open", None),
    (5, "POST", J, "[" + ",".join([ev('"event":"open"'), ev('"event":"Open"'), ev('"event":"open"')]) + "]", None),
    (6, "POST", J, "[" + ev('"event":"open","url":"http://x"') + "]", None),
    (7, "POST", J, "[" + ",".join([ev('"event":"open","category":["a","b"]'), ev('"event":"open","category":[]'),
                                   ev('"event":"open","category":{"z":"x","a":"y"}'),
                                   ev('"event":"open","category":"[1]"')]) + "]", None),
    (8, "POST", J, "[" + ev('"event":"open","email":"a+b%40x.org","category":"100%"') + "]", None),
    (9, "POST", "application/x-www-form-urlencoded",
     "event=open&category=%2541&instance=alpha&install_class=prod&mailing_id=7&c[]=1&c[]=2&x&&y=", None),
    (10, "POST", J, '[{"event":"click","instance":"alpha","mailing_id":"7","url":"' + "u" * 300 + '"}]', None),
    (11, "POST", J, '[{"event":"open","job_id":"abc","instance":"alpha","mailing_id":"7"},'
                    '{"event":"open","job_id":"abc","instance":"alpha","mailing_id":"0"}]', None),
    (12, "POST", J, '[{"event":"open","instance":"","install_class":"prod","mailing_id":"7"},'
                    '{"event":"open","instance":"","install_class":"","mailing_id":"7"}]', None),
    (13, "POST", J, '[{"event":"deferred","reason":"a","response":"b","attempt":"2","instance":"alpha",'
                    '"mailing_id":"7"}]', None),
    (14, "GET", None, None, "event=delivered&instance=alpha&mailing_id=7&is_test=true"),
    (15, "POST", J, '[{"event":"open","category":[[],"a"],"instance":"alpha","mailing_id":"7","is_test":true},'
                    '{"event":"open","instance":"alpha","mailing_id":"0.0"}]', None),
    (16, "POST", J, '[{"event":"open","instance":"alpha","mailing_id":"7"}, "not an object"]', None),
    (18, "POST", J, '[{"event":"open","instance":"a","mailing_id":"7","job_id":"5","job_id":"6",'
                    '"category":{"x":"1","y":"3","x":"2"}}]', None),
    (17, "POST", "application/json; charset=utf-8", '[{"event":"open","instance":"a","mailing_id":"7",'
                                                    '"timestamp":"-5"}]', None),
]


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame([(i, T0, m, ct, b, q) for i, m, ct, b, q in ROWS], REQUESTS_SCHEMA)


@pytest.fixture(scope="module")
def cleaned_reqs(requests):
    return ing.cleaned_requests(requests).cache()


@pytest.fixture(scope="module")
def events(cleaned_reqs):
    return ing.clean_events(cleaned_reqs=cleaned_reqs).cache()


def by_key(df, *cols):
    return {(r.request_id, r.pos): tuple(r[c] for c in cols) for r in df.collect()}


def test_statuses(cleaned_reqs):
    st = {r.request_id: (r.status, r.events, r.accepted, r.skipped, r.rejected, r.not_reached)
          for r in ing.batch_outcomes(cleaned_reqs).collect()}
    assert st[1] == (500, 0, 0, 0, 0, 0)
    assert st[2] == (500, 0, 0, 0, 0, 0)
    assert st[3] == (500, 0, 0, 0, 0, 0)
    assert st[4] == (400, 0, 0, 0, 0, 0)
    assert st[5] == (500, 3, 1, 0, 1, 1)
    assert st[11] == (500, 2, 0, 0, 1, 1)
    assert st[12] == (200, 2, 1, 1, 0, 0)
    assert st[16] == (500, 0, 0, 0, 0, 0)
    assert st[17] == (500, 1, 0, 0, 1, 0)


def test_dispositions(events):
    d = by_key(ing.event_dispositions(events), "disposition", "reason")
    assert d[(5, 0)] == ("accepted", None)
    assert d[(5, 1)] == ("rejected", "bad_event_type")
    assert d[(5, 2)] == ("not_reached", None)
    assert d[(11, 0)] == ("rejected", "bad_number")
    assert d[(11, 1)] == ("not_reached", None)
    assert d[(12, 1)] == ("skipped", "unattributed")
    assert d[(15, 1)] == ("skipped", "non_bulk")
    assert d[(17, 0)] == ("rejected", "bad_number")


def test_multi_values_and_decoding(events):
    d = by_key(ing.apply_defaults(events), "category", "email")
    assert [d[(7, i)][0] for i in range(4)] == ["a", "", "x", "[1]"]
    assert d[(8, 0)] == ("100%", "a b@x.org")
    assert d[(9, 0)][0] == "A"
    assert d[(15, 0)][0] == ""


def test_defaults_and_details(events):
    d = by_key(ing.apply_defaults(events), "url", "reason", "attempt", "timestamp", "email")
    assert len(d[(10, 0)][0]) == 255
    assert d[(13, 0)][1:3] == ("b", "2")
    assert d[(12, 0)][3:] == ("0", "")
    acc = by_key(ing.accepted_events(events), "reason", "attempt_num", "url", "is_test", "dt_created")
    assert acc[(13, 0)][:2] == ("b", 2)
    assert acc[(14, 0)][3] is True
    assert acc[(15, 0)][3] is True
    assert acc[(12, 0)][4] == dt.datetime(1970, 1, 1)


def test_repeated_key_keeps_last_value(events, requests):
    rows = by_key(ing.to_event_rows(events), "job_id", "category")
    assert rows[(18, 0)] == (6, "2")
    payload = by_key(read_json_batches(requests), "payload")[(18, 0)][0]
    assert payload["job_id"] == "6"


def test_audit(events):
    a = by_key(ing.audit_unexpected_keys(events), "keys")
    assert a[(6, 0)] == (["url"],)
    assert a[(9, 0)] == (["c", "x", "y"],)
    assert (11, 0) not in a


def test_raw_readers(requests):
    js = by_key(read_json_batches(requests), "payload", "raw_json")
    assert (16, 0) not in js and (1, 0) not in js
    payload, raw = js[(7, 2)]
    assert payload["category"] == '{"z":"x","a":"y"}'
    assert raw.startswith('{"event":"open"')
    forms = by_key(read_form_events(requests), "payload")
    assert forms[(9, 0)][0]["category"] == "%41"
    assert forms[(9, 0)][0]["c"] == "1" and forms[(9, 0)][0]["x"] == ""
    assert forms[(14, 0)][0]["event"] == "delivered"
    assert set(k for k, _ in forms) == {9, 14}


def test_event_text_is_kept_as_received(spark):
    """Made-up bodies with odd spacing, numbers, nesting and braces inside strings; some with text after the array."""
    parts = ['{ "event" : "opn", "n": 1.50, "m":1e5 }', '{"a":{"b":[{"c":"}"}]},"q":"\\"{[","event":"x"}', "{}", '{"e":"\u00e9\\u00e9\\\\"}']
    good = " [" + " ,\n".join(parts) + "\t] "
    bad = [good + x for x in ("]", "}", "[", "{", "{}", '"', '"]', "x", "[{}]", '"a"')] + [good.strip()[:-1], good.replace("[", "{", 1)]
    rows = [(i, T0, "POST", J, body, None) for i, body in enumerate([good, *bad])]
    requests = spark.createDataFrame(rows, REQUESTS_SCHEMA)
    read = {(r.request_id, r.pos): r.raw_json for r in read_json_batches(requests).collect()}
    assert read == {(0, pos): part for pos, part in enumerate(parts)}
    kept = {(r.request_id, r.pos): r.raw for r in ing.reject_quarantine(ing.cleaned_requests(requests)).collect()}
    assert kept == read | {(i, None): body for i, body in enumerate(bad, 1)}


def test_quarantine(cleaned_reqs):
    q = {(r.request_id, r.pos): r.reason for r in ing.reject_quarantine(cleaned_reqs).collect()}
    assert q[(1, None)] == "bad_body" and q[(4, None)] == "bad_method"
    assert q[(5, 2)] == "not_reached" and q[(11, 0)] == "bad_number"
    assert (12, 1) not in q


def test_every_event_has_one_disposition(events):
    rows = events.select("request_id", "pos", "disposition").collect()
    assert len(rows) == len({(r.request_id, r.pos) for r in rows})
    assert {r.disposition for r in rows} <= {"accepted", "skipped", "rejected", "not_reached"}
