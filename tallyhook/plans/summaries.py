"""Summary jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.operators import archive as arc
from tallyhook.operators import summary as summ
from tallyhook.session import apply_job_settings, work_dir
from tallyhook.sources.sinks import read_versioned, write_version
from tallyhook.sources.tables import read_table, scan_event_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, base_dir, name)


def scan_event_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_event_table(_t(spark, base_dir, "incoming"), after_id=0)


def countable_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.countable_events(_t(spark, base_dir, "incoming"))


def summarize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.summarize(_t(spark, base_dir, "incoming"))


def merge_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored summary with the summary of incoming merged in."""
    return summ.merge_summary(_t(spark, base_dir, "summary"),
                              summ.summarize(_t(spark, base_dir, "incoming")))


def backfill_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored summary with the whole legacy history added, up to its greatest id."""
    legacy = _t(spark, base_dir, "legacy_events")
    max_id = legacy.agg(F.max("id")).first()[0] or 0  # an empty table has none
    filled = summ.backfill_summary(_t(spark, base_dir, "summary"), legacy, max_id)
    table = f"{work_dir(spark, 'backfill')}/summary"
    write_version(filled, table)
    return read_versioned(spark, table)


def archived_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return arc.archived_events(_t(spark, base_dir, "archive"), _t(spark, base_dir, "messages"),
                               _t(spark, base_dir, "instances"))


def full_recount_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.full_recount_summary(_t(spark, base_dir, "incoming"), archived_view(spark, base_dir))


def summary_drift_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    recount = full_recount_summary_job(spark, base_dir)
    return summ.summary_drift(_t(spark, base_dir, "summary"), recount)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

INCOMING_COLS = ("event_id, email, category, event_type, mailing_id, job_id, queue_id, instance, "
                 "install_class, servername, dt_created, dt_received, is_test")

SCAN_EVENT_TABLE_SQL = f"SELECT {INCOMING_COLS} FROM incoming WHERE event_id > 0"

COUNTABLE_EVENTS_SQL = f"SELECT {INCOMING_COLS} FROM incoming WHERE queue_id <> 0 AND is_test = false"


def _bucket_sql(rows: str, id_col: str = "event_id") -> str:
    """Buckets of ``rows`` (a FROM-able relation with incoming's column names)."""
    return f"""
SELECT mailing_id, min((({id_col}), instance, install_class, category))[2] AS instance,
       min((({id_col}), instance, install_class, category))[3] AS install_class,
       event_type AS event,
       min((({id_col}), instance, install_class, category))[4] AS category,
       count(*)::BIGINT AS count, min(dt_created) AS dt_first, max(dt_created) AS dt_last
FROM {rows}
GROUP BY mailing_id, lower(rtrim(instance, ' ')), lower(rtrim(install_class, ' ')), event_type"""


SUMMARIZE_SQL = _bucket_sql("(SELECT * FROM incoming WHERE queue_id <> 0 AND is_test = false)")


def _merge_sql(delta: str) -> str:
    return f"""
WITH d AS ({delta}),
u AS (SELECT *, 0 AS side FROM summary UNION ALL SELECT *, 1 AS side FROM d)
SELECT mailing_id, min((side, instance, install_class, category))[2] AS instance,
       min((side, instance, install_class, category))[3] AS install_class, event,
       min((side, instance, install_class, category))[4] AS category,
       sum(count)::BIGINT AS count, min(dt_first) AS dt_first, max(dt_last) AS dt_last
FROM u GROUP BY mailing_id, lower(rtrim(instance, ' ')), lower(rtrim(install_class, ' ')), event"""


MERGE_SUMMARY_SQL = _merge_sql(
    "SELECT mailing_id, instance, install_class, event, category, count, dt_first, dt_last FROM ("
    + SUMMARIZE_SQL + ")")

BACKFILL_SUMMARY_SQL = _merge_sql(
    "SELECT mailing_id, instance, install_class, event, category, count, dt_first, dt_last FROM ("
    + _bucket_sql("""(SELECT id AS event_id, category, event AS event_type, mailing_id, instance,
                        install_class, timestamp AS dt_created
                       FROM legacy_events WHERE id <= (SELECT max(id) FROM legacy_events) AND queue_id <> 0)""")
    + ")")

ARCHIVED_EVENTS_SQL = """
SELECT a.event_id, a.email, m.category, a.event_type, m.mailing_id, a.job_id, a.queue_id,
       i.name AS instance, i.install_class, i.servername, a.result, a.dt_created, a.dt_received,
       a.dt_processed, a.is_test
FROM archive a JOIN messages m ON a.message_id = m.id JOIN instances i ON m.instance_id = i.id"""

_RECOUNT_ROWS = f"""(SELECT event_id, category, event_type, mailing_id, instance, install_class,
                            dt_created, queue_id, is_test FROM incoming
                     UNION ALL
                     SELECT event_id, category, event_type, mailing_id, instance, install_class,
                            dt_created, queue_id, is_test FROM ({ARCHIVED_EVENTS_SQL}) ae
                     WHERE event_id NOT IN (SELECT event_id FROM incoming))"""

FULL_RECOUNT_SUMMARY_SQL = _bucket_sql(
    f"(SELECT * FROM {_RECOUNT_ROWS} r WHERE queue_id <> 0 AND is_test = false)")

SUMMARY_DRIFT_CHECK_SQL = f"""
WITH r AS ({FULL_RECOUNT_SUMMARY_SQL}),
s AS (SELECT mailing_id, lower(rtrim(instance, ' ')) AS ki, lower(rtrim(install_class, ' ')) AS kc, event,
             min((instance, install_class)) AS sp, sum(count)::BIGINT AS stored_count,
             min(dt_first) AS stored_dt_first, max(dt_last) AS stored_dt_last
      FROM summary GROUP BY ALL),
rk AS (SELECT mailing_id, lower(rtrim(instance, ' ')) AS ki, lower(rtrim(install_class, ' ')) AS kc, event,
              (instance, install_class) AS sp, count, dt_first, dt_last FROM r),
j AS (SELECT coalesce(s.mailing_id, rk.mailing_id) AS mailing_id, coalesce(s.sp, rk.sp) AS sp,
             coalesce(s.event, rk.event) AS event, s.stored_count, coalesce(rk.count, 0)::BIGINT AS recounted_count,
             s.stored_dt_first, rk.dt_first AS recounted_dt_first, s.stored_dt_last, rk.dt_last AS recounted_dt_last
      FROM s FULL OUTER JOIN rk ON s.mailing_id IS NOT DISTINCT FROM rk.mailing_id
           AND s.ki IS NOT DISTINCT FROM rk.ki AND s.kc IS NOT DISTINCT FROM rk.kc
           AND s.event IS NOT DISTINCT FROM rk.event)
SELECT mailing_id, sp[1] AS instance, sp[2] AS install_class, event, stored_count, recounted_count,
       stored_dt_first, recounted_dt_first, stored_dt_last, recounted_dt_last
FROM j
WHERE stored_count IS DISTINCT FROM recounted_count OR stored_dt_first IS DISTINCT FROM recounted_dt_first
   OR stored_dt_last IS DISTINCT FROM recounted_dt_last"""


def append_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store incoming events with their detail rows as one batch of wide records.

    The batch is written to its own folder and committed; a rewrite of the
    same batch id replaces it, and readers see only committed batches.
    Returns the stored table read back.
    """
    from tallyhook.operators.events import with_details
    from tallyhook.session import work_dir
    from tallyhook.sources.sinks import read_versioned, write_batch

    table = f"{work_dir(spark, 'append-events')}/events_wide"
    wide = with_details(_t(spark, base_dir, "incoming"), _t(spark, base_dir, "event_details"))
    write_batch(wide, table, 0)
    return read_versioned(spark, table)


APPEND_EVENTS_SQL = f"""
SELECT i.event_id, i.email, i.category, i.event_type, i.mailing_id, i.job_id, i.queue_id, i.instance,
       i.install_class, i.servername, i.dt_created, i.dt_received, i.is_test,
       d.smtp_id, d.reason, d.response, d.bounce_type, d.status, d.attempt_num, d.url
FROM incoming i LEFT JOIN (SELECT DISTINCT ON (event_id, event_type) * FROM event_details) d
  ON i.event_id = d.event_id AND i.event_type = d.event_type"""
