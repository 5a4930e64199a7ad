"""Summary properties on whole sample tables."""

from collections import Counter

from pyspark.sql import functions as F

from tallyhook.operators.summary import merge_summary, summarize
from tallyhook.plans import summaries
from tallyhook.schemas import SUMMARY_COLUMNS
from tallyhook.sources.tables import read_table


def rows(df):
    return Counter(tuple(r) for r in df.select(*SUMMARY_COLUMNS).collect())


def test_consecutive_deltas_equal_their_union(spark, sf001):
    incoming = read_table(spark, sf001, "incoming")
    stored = read_table(spark, sf001, "summary")
    lo, hi = incoming.agg(F.min("event_id"), F.max("event_id")).first()
    cuts = [lo, lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi + 1]
    step = stored
    for a, b in zip(cuts, cuts[1:]):
        part = incoming.filter((F.col("event_id") >= a) & (F.col("event_id") < b))
        step = merge_summary(step, summarize(part))
    assert rows(step) == rows(merge_summary(stored, summarize(incoming)))


def test_totals_equal_sum_of_rows(spark, sf001):
    incoming = read_table(spark, sf001, "incoming")
    s = summarize(incoming)
    counted = incoming.filter((F.col("queue_id") != 0) & (~F.col("is_test"))).count()
    assert s.agg(F.sum("count")).first()[0] == counted


def test_jobs_take_every_stored_row(spark, sf001):
    table = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    assert summaries.scan_event_table_job(spark, sf001).count() == table("incoming").count()
    total = lambda df: df.selectExpr("sum(count)").first()[0]
    added = total(summaries.backfill_summary_job(spark, sf001)) - total(table("summary"))
    assert added == table("legacy_events").filter("queue_id <> 0").count()
