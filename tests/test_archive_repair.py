"""Dimensions, id numbering, re-keying, processed windows and rebuild boundaries on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhook.operators import archive as arc
from tallyhook.operators.ids import assign_consecutive_ids
from tallyhook.schemas import INCOMING_SCHEMA, SUMMARY_SCHEMA

T = dt.datetime.fromisoformat


def incoming(spark, rows):
    """rows: (event_id, instance, install_class, servername, mailing_id, category, event_type, queue_id, is_test, ts)"""
    full = [(i, f"u{i}@example.org", cat, et, m, 1, q, inst, cls, srv, T(ts), T(ts), test)
            for i, inst, cls, srv, m, cat, et, q, test, ts in rows]
    return spark.createDataFrame(full, INCOMING_SCHEMA)


def test_consecutive_ids_have_no_gaps(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 3 % 5000).alias("k"))
    for staged in (True, False):
        out = assign_consecutive_ids(df, ["k"], 100, id_col="new_id", partitions=5, stage_input=staged)
        got = sorted((r.k, r.new_id) for r in out.collect())
        assert [n for _, n in got] == list(range(101, 5101))


def test_rebuild_boundary_is_strict(spark):
    archive = spark.createDataFrame(
        [(1, 100, 5, "processed", False, "2024-01-01 00:00:00"),
         (2, 100, 6, "processed", False, "2024-01-02 00:00:00"),
         (3, 101, 7, "processed", False, "2023-06-01 00:00:00")],
        "event_id bigint, message_id bigint, queue_id bigint, event_type string, is_test boolean, c string"
    ).select("*", F.col("c").cast("timestamp_ntz").alias("dt_created"), F.lit(None).alias("email"),
             F.lit(1).cast("bigint").alias("job_id"), F.lit("ARCHIVED").alias("result"),
             F.lit(None).cast("timestamp_ntz").alias("dt_received"),
             F.lit(None).cast("timestamp_ntz").alias("dt_processed")).drop("c")
    messages = spark.createDataFrame([(100, 1, 7, "Spring"), (101, 1, 7, "Other")],
                                     "id bigint, instance_id bigint, mailing_id bigint, category string")
    instances = spark.createDataFrame([(1, "prod", "web1", "alpha")],
                                      "id bigint, install_class string, servername string, name string")
    stored = spark.createDataFrame([(7, "Alpha", "prod", "processed", "Old", 99, T("2023-01-01 00:00:00"),
                                     T("2023-01-02 00:00:00"))], SUMMARY_SCHEMA)
    untouched = arc.rebuild_summary(stored, archive, messages, instances, "2024-01-02 00:00:00")
    assert [r["count"] for r in untouched.collect()] == [99]
    rebuilt = arc.rebuild_summary(stored, archive, messages, instances, "2024-01-01 23:59:59")
    (row,) = rebuilt.collect()
    # Only the affected message (100) is recounted: the other message's event is not included.
    assert (row["count"], row.instance, row.category, row.dt_first) == (2, "alpha", "Spring", T("2024-01-01 00:00:00"))


def test_drain_takes_latest_outcome(spark):
    outcomes = spark.createDataFrame(
        [(1, "FAILED", "2024-01-01 00:00:00"), (1, "ARCHIVED", "2024-01-02 00:00:00"),
         (2, "SKIPPED", None), (2, "FAILED", None), (3, "ARCHIVED", "2024-01-01 00:00:00")],
        "event_id bigint, result string, p string").select(
        "event_id", "result", F.col("p").cast("timestamp_ntz").alias("dt_processed"))
    got = {r.event_id: (r.result, r.dt_processed) for r in arc.latest_outcomes(outcomes).collect()}
    assert got[1] == ("ARCHIVED", T("2024-01-02 00:00:00"))
    assert got[2] == ("SKIPPED", None)


def test_classify_results(spark):
    legacy = spark.createDataFrame([(1, 1, "open"), (2, 0, "delivered"), (3, None, "click"), (4, None, "processed")],
                                   "id bigint, processed int, event string")
    got = {r.id: r.result for r in arc.classify_results(legacy).collect()}
    assert got == {1: "ARCHIVED", 2: "SKIPPED", 3: "FAILED", 4: "SKIPPED"}


def test_rewrite_touches_only_affected_id_ranges(spark, tmp_path, monkeypatch):
    from tallyhook.sources import sinks

    monkeypatch.setattr(sinks, "FOLDER_IDS", 100)
    given, stored = str(tmp_path / "a b/t"), str(tmp_path / "t")
    spark.range(0, 400).withColumnRenamed("id", "event_id").repartition(3).write.parquet(given)

    def remove(ids, add=None):
        """Remove ids (and add others); returns the ids left and the folders that stayed."""
        table = sinks.read_versioned(spark, stored) if sinks.latest_version(spark, stored) else spark.read.parquet(given)
        before = set(sinks.table_folders(table, stored))
        keys = spark.createDataFrame([(i,) for i in ids], "event_id bigint")
        after, removed = sinks.rewrite_folders(table, stored, drop_keys=keys, on=["event_id"], add=add)
        left = sorted(r.event_id for r in sinks.read_versioned(spark, stored).collect())
        assert left == sorted(r.event_id for r in after.collect())
        assert {r.event_id for r in removed.collect()} <= set(ids)
        return left, sorted(name for name, _ in before & set(sinks.table_folders(table, stored)))

    assert remove([1000]) == (list(range(400)), [""])  # nothing to remove: the given table stays where it is
    assert remove([5]) == ([i for i in range(400) if i != 5], [])
    more = spark.range(150, 151).withColumnRenamed("id", "event_id")
    assert remove([7, 399], more) == (sorted([i for i in range(399) if i not in (5, 7)] + [150]), ["1", "2"])
    assert remove([150])[1] == ["0", "2", "3"]
    assert remove(range(400)) == ([], [])
