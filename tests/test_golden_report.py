"""The hand-worked report: summarize a few events, then report March 2024."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhook.operators.report import mailing_report, order_report
from tallyhook.operators.summary import summarize
from tallyhook.schemas import INCOMING_SCHEMA

T = dt.datetime.fromisoformat

# (event_id, instance, install_class, mailing_id, event_type, category, queue_id, is_test, dt_created)
EVENTS = [
    (1, "alpha", "prod", 7, "processed", "Spring", 11, False, "2024-03-01 10:00:00"),
    (2, "alpha", "prod", 7, "processed", "Spring v2", 12, False, "2024-03-01 09:00:00"),
    (3, "alpha", "prod", 7, "processed", "Spring", 13, False, "2024-03-01 11:00:00"),
    (4, "alpha", "prod", 7, "delivered", "Spring", 11, False, "2024-03-01 12:00:00"),
    (5, "alpha", "prod", 7, "delivered", "Spring", 12, False, "2024-03-01 12:05:00"),
    (6, "alpha", "prod", 7, "bounce", "Spring", 13, False, "2024-03-02 08:00:00"),
    (7, "alpha", "prod", 7, "open", "Spring", 11, False, "2024-05-01 00:00:00"),
    (8, "alpha", "prod", 7, "open", "Spring", 0, False, "2024-03-03 00:00:00"),
    (9, "alpha", "prod", 7, "click", "Spring", 11, True, "2024-03-03 00:00:00"),
    (10, "alpha", "prod", 8, "processed", "Edge", 14, False, "2024-03-31 23:59:59"),
    (11, "alpha", "prod", 9, "processed", "April", 15, False, "2024-04-01 00:00:00"),
    (12, "alpha", "dev", 7, "processed", "Spring", 16, False, "2024-03-01 08:00:00"),
    (13, "beta", "prod", 7, "processed", "News, local", 21, False, "2024-03-01 00:00:00"),
    (14, "beta", "prod", 7, "delivered", "News, local", 21, False, "2024-03-01 00:01:00"),
    (15, "beta", "prod", 7, "click", "News, local", 21, False, "2024-03-01 00:02:00"),
    (16, "beta", "prod", 7, "click", "News, local", 21, False, "2024-03-01 00:02:00"),
    (17, "beta", "prod", 6, "open", "Old", 22, False, "2024-03-05 00:00:00"),
]


def _incoming(spark):
    rows = [(i, f"u{i}@example.org", cat, et, m, 1, q, inst, cls, "web1", T(ts), T(ts), test)
            for i, inst, cls, m, et, cat, q, test, ts in EVENTS]
    return spark.createDataFrame(rows, INCOMING_SCHEMA)


def test_summarize_buckets(spark):
    s = summarize(_incoming(spark))
    assert s.count() == 11
    b = s.filter("mailing_id = 7 and instance = 'alpha' and install_class = 'prod' and event = 'processed'").first()
    assert (b["count"], b.category, b.dt_first, b.dt_last) == (3, "Spring", T("2024-03-01 09:00:00"),
                                                                T("2024-03-01 11:00:00"))


def test_report_rows(spark):
    rep = order_report(mailing_report(summarize(_incoming(spark)), "2024-03-01", "2024-03-31", ["alpha", "beta"]))
    got = [tuple(r) for r in rep.orderBy("row_pos").select(
        "level", "instance", "mailing_id", "category", "mailing_count", "processed", "delivered", "bounce",
        "open", "click", "delivered_rate", "bounce_rate", "open_rate", "click_rate").collect()]
    assert got == [
        (0, "alpha", 8, "Edge", 1, 1, 0, 0, 0, 0, 0.0, 0.0, None, None),
        (0, "alpha", 7, "Spring", 1, 3, 2, 1, 1, 0, 66.7, 33.3, 50.0, 0.0),
        (1, "alpha", None, None, 2, 4, 2, 1, 1, 0, 50.0, 25.0, 50.0, 0.0),
        (0, "beta", 7, "News, local", 1, 1, 1, 0, 0, 2, 100.0, 0.0, 0.0, 200.0),
        (1, "beta", None, None, 1, 1, 1, 0, 0, 2, 100.0, 0.0, 0.0, 200.0),
        (3, None, None, None, 3, 5, 3, 1, 1, 2, 60.0, 20.0, 33.3, 66.7),
    ]


def test_empty_scope_gives_no_rows(spark):
    assert mailing_report(summarize(_incoming(spark)), "2024-03-01", "2024-03-31", []).count() == 0


def test_summary_only_keeps_totals(spark):
    full = mailing_report(summarize(_incoming(spark)), "2024-03-01", "2024-03-31", ["ALPHA ", "beta"])
    only = mailing_report(summarize(_incoming(spark)), "2024-03-01", "2024-03-31", ["ALPHA ", "beta"],
                          summary_only=True)
    assert sorted(map(tuple, only.collect()), key=str) == sorted(
        map(tuple, full.filter(F.col("level") != 0).collect()), key=str)


def test_csv_export(spark, tmp_path):
    from tallyhook.sources.sinks import export_report_csv
    rep = mailing_report(summarize(_incoming(spark)), "2024-03-01", "2024-03-31", ["alpha", "beta"])
    out = tmp_path / "report"
    export_report_csv(rep, str(out))
    text = "".join(p.read_text() for p in sorted(out.glob("part-*.csv")))
    lines = text.strip().splitlines()
    assert lines[0].startswith("Senator Name,Mailing ID,Submission Date,Mailer Name,Processed")
    assert lines[1] == "alpha,8,03-31-24,Edge,1,0,0,0,0,0,0,0,0"
    assert lines[4] == 'beta,7,03-01-24,"News, local",1,1,0,0,0,0,2,0,0'
    assert lines[-1] == "All Selected Senators,Grand Total,,All Mailings,5,3,0,0,1,1,2,0,0"


def test_rates_are_exact_for_large_counts(spark):
    from tallyhook.functions.numbers import pct_half_up

    # 100 * 1234567 / 2469137 = 49.99997...; 100 * 1 / 8 = 12.5 exactly; 100 * 1 / 16 = 6.25 → 6.3
    df = spark.createDataFrame([(1234567, 2469137), (1, 8), (1, 16), (5, 0), (2, 3)], "n bigint, d bigint")
    got = [r.p for r in df.select(pct_half_up("n", "d").alias("p")).collect()]
    assert got == [50.0, 12.5, 6.3, None, 66.7]
    big = spark.createDataFrame([(1999999, 2000000 * 3)], "n bigint, d bigint")
    # exact value 33.3333166...: rounds to 33.3
    assert big.select(pct_half_up("n", "d").alias("p")).first().p == 33.3
