"""Streams over tables of several files, and webhook bodies that once went wrong.

The request bodies below are made up for the test.
"""

import datetime as dt
import os

import pytest

from tallyhook.operators import ingest as ing
from tallyhook.plans import streams

EVENT = '{"event":"open","instance":"alpha","install_class":"prod","mailing_id":"7","queue_id":"5","timestamp":1704110400%s}'


@pytest.fixture(scope="module")
def split_tables(spark, sf0001, tmp_path_factory):
    """The sample tables, each stored as three files in a folder."""
    base = str(tmp_path_factory.mktemp("split tables"))
    for name in os.listdir(sf0001):
        if name.split(".")[0] in ("requests", "incoming", "archive", "legacy_events", "summary"):
            spark.read.parquet(f"{sf0001}/{name}").repartition(3).write.parquet(f"{base}/{name}")
    return base


@pytest.mark.parametrize("job", [streams.stream_summary_job, streams.live_summary_view_job, streams.cutover_summary_job])
def test_streams_read_every_file(spark, sf0001, split_tables, job):
    keys = ["mailing_id", "instance", "install_class", "event", "count"]
    rows = [sorted(map(str, job(spark, base).select(keys).collect())) for base in (sf0001, split_tables)]
    assert rows[0] == rows[1] and rows[0]


def test_request_stream_reads_every_file(spark, sf0001, split_tables):
    assert streams.stream_ingest_requests_job(spark, split_tables).count() == \
        streams.stream_ingest_requests_job(spark, sf0001).count() > 0


def outcomes(spark, bodies):
    rows = [(i, dt.datetime(2024, 1, 1), "POST", "application/json", body, None) for i, body in enumerate(bodies)]
    cleaned = ing.cleaned_requests(spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, method string, "
                                                               "content_type string, body string, query_string string"))
    return [(r.status, r.accepted) for r in ing.batch_outcomes(cleaned).orderBy("request_id").collect()]


def test_body_is_exactly_one_array(spark):
    one = f"[{EVENT % ''}]"
    found = outcomes(spark, [one, one + " xyz", one + "\n" + one, one + "]", one + "}", f" {one}\n"])
    assert found == [(200, 1), (500, 0), (500, 0), (500, 0), (500, 0), (200, 1)]


def test_long_and_deep_values_are_reduced(spark):
    values = ['["' + "a" * 200_000 + '"]', '["' + r"\n" * 200_000 + '"]', "[" * 400 + "1" + "]" * 400]
    assert outcomes(spark, [f"[{EVENT % (',\"category\":' + v)}]" for v in values]) == [(200, 1)] * 3
