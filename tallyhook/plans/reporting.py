"""Report jobs: mailing reports over the stored summary.

Default parameters: mailings started from 2023-09-01 to 2024-01-31, for every
tenant named in the ``instances`` dimension (so all spellings are covered).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.operators import report
from tallyhook.schemas import REPORT_EVENTS
from tallyhook.session import apply_job_settings
from tallyhook.sources.tables import read_table

REPORT_START = "2023-09-01"
REPORT_END = "2024-01-31"
AS_OF = "2024-01-31"


def tenant_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tenant name of the instances dimension, as an ``instance`` column."""
    return read_table(spark, base_dir, "instances").select(F.col("name").alias("instance"))


def _inputs(spark: SparkSession, base_dir: str):
    apply_job_settings(spark)
    return read_table(spark, base_dir, "summary"), tenant_names(spark, base_dir)


def mailing_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, names = _inputs(spark, base_dir)
    return report.mailing_report(summary, REPORT_START, REPORT_END, names)


def mailing_report_summary_only_job(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, names = _inputs(spark, base_dir)
    return report.mailing_report_summary_only(summary, REPORT_START, REPORT_END, names)


def mailings_started_between_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mailings of the month before ``AS_OF`` (start and end left to their defaults)."""
    summary, _ = _inputs(spark, base_dir)
    return report.mailings_started_between(summary, as_of=AS_OF)


def select_report_buckets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, names = _inputs(spark, base_dir)
    return report.select_report_buckets(summary, REPORT_START, REPORT_END, names)


def pivot_mailings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, names = _inputs(spark, base_dir)
    return report.pivot_mailings(summary, REPORT_START, REPORT_END, names)


def instance_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, names = _inputs(spark, base_dir)
    return report.instance_totals(summary, REPORT_START, REPORT_END, names)


def grand_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, names = _inputs(spark, base_dir)
    return report.grand_total(summary, REPORT_START, REPORT_END, names)


def with_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, names = _inputs(spark, base_dir)
    return report.with_rates(summary, REPORT_START, REPORT_END, names)


def order_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, names = _inputs(spark, base_dir)
    rep = report.mailing_report(summary, REPORT_START, REPORT_END, names)
    return report.order_report(rep).select("row_pos", "level", "instance", "mailing_id")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

_COUNTS = ", ".join(
    f"coalesce(sum(count) FILTER (WHERE event = '{t}'), 0)::BIGINT AS {t}" for t in REPORT_EVENTS)
_SUMS = ", ".join(f"sum({t})::BIGINT AS {t}" for t in REPORT_EVENTS)
_EVENTS = ", ".join(REPORT_EVENTS)


def _rate(n: str, d: str) -> str:
    return f"CASE WHEN {d} > 0 THEN ((2000 * {n} + {d}) // (2 * {d})) / 10.0 END::DOUBLE"


_RATES = ", ".join(f"{_rate(n, d)} AS {name}" for name, n, d in report.RATES)

def mailings_cte(instance_filter: str) -> str:
    """CTEs ``b`` (chosen prod buckets), ``m`` and ``pm`` (one row per selected mailing)."""
    return f"""
b AS (SELECT * FROM summary WHERE install_class = 'prod' AND {instance_filter}),
m AS (SELECT instance, mailing_id,
             min(dt_first) FILTER (WHERE event = 'processed') AS submitted_at,
             min((dt_first, category)) FILTER (WHERE event = 'processed') AS p,
             {_COUNTS}
      FROM b GROUP BY instance, mailing_id
      HAVING min(dt_first) FILTER (WHERE event = 'processed')
             BETWEEN TIMESTAMP '{REPORT_START} 00:00:00' AND TIMESTAMP '{REPORT_END} 23:59:59'),
pm AS (SELECT instance, mailing_id, p[2] AS category, submitted_at, {_EVENTS} FROM m)"""


RATES_SQL = _RATES
SUMS_SQL = _SUMS
EVENTS_SQL = _EVENTS

_MAILINGS_CTE = """
allowed AS (SELECT DISTINCT lower(rtrim(name, ' ')) AS k FROM instances),""" + mailings_cte(
    "lower(rtrim(instance, ' ')) IN (SELECT k FROM allowed)")

PIVOT_MAILINGS_SQL = f"WITH {_MAILINGS_CTE} SELECT * FROM pm"

INSTANCE_TOTALS_SQL = f"""WITH {_MAILINGS_CTE}
SELECT instance, count(*)::BIGINT AS mailing_count, {_SUMS} FROM pm GROUP BY instance"""

GRAND_TOTAL_SQL = f"""WITH {_MAILINGS_CTE}
SELECT count(*)::BIGINT AS mailing_count, {_SUMS} FROM pm HAVING count(*) > 0"""

_LEVELS = f"""WITH {_MAILINGS_CTE},
lv AS (SELECT 0 AS level, instance, mailing_id, category, submitted_at, 1::BIGINT AS mailing_count, {_EVENTS}
       FROM pm
       UNION ALL
       SELECT 1, instance, NULL, NULL, NULL, count(*)::BIGINT, {_SUMS} FROM pm GROUP BY instance
       UNION ALL
       SELECT 3, NULL, NULL, NULL, NULL, count(*)::BIGINT, {_SUMS} FROM pm HAVING count(*) > 0)"""

MAILING_REPORT_SQL = f"""{_LEVELS}
SELECT level::INT AS level, instance, mailing_id::BIGINT AS mailing_id, category,
       submitted_at, mailing_count, {_EVENTS}, {_RATES}
FROM lv"""

MAILING_REPORT_SUMMARY_ONLY_SQL = f"""{_LEVELS}
SELECT level::INT AS level, instance, mailing_count, {_EVENTS}, {_RATES}
FROM lv WHERE level <> 0"""

WITH_RATES_SQL = f"""{_LEVELS}
SELECT level::INT AS level, instance, mailing_id::BIGINT AS mailing_id, {_RATES} FROM lv"""

ORDER_REPORT_SQL = f"""{_LEVELS}
SELECT row_number() OVER (ORDER BY level = 3, instance, level, mailing_id DESC)::INT AS row_pos,
       level::INT AS level, instance, mailing_id::BIGINT AS mailing_id
FROM lv"""

SELECT_REPORT_BUCKETS_SQL = f"""WITH {_MAILINGS_CTE}
SELECT b.* FROM b WHERE (b.instance, b.mailing_id) IN (SELECT instance, mailing_id FROM m)"""

MAILINGS_STARTED_BETWEEN_SQL = """
SELECT instance, mailing_id, min(dt_first) AS started_at FROM summary
WHERE install_class = 'prod' AND event = 'processed'
GROUP BY instance, mailing_id
HAVING min(dt_first) BETWEEN TIMESTAMP '2023-12-31 00:00:00' AND TIMESTAMP '2024-01-31 23:59:59'"""


def export_report_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the mailing report as labelled CSV and return the rows read back from the file."""
    from tallyhook.session import work_dir
    from tallyhook.sources.sinks import export_report_csv

    path = f"{work_dir(spark, 'report-csv')}/report.csv"
    rows = export_report_csv(mailing_report_job(spark, base_dir), path)
    if rows.limit(1).count() == 0:
        return rows
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)

_CSV_COUNTS = ", ".join(
    f'CAST({t} AS VARCHAR) AS "{h}"' for t, h in zip(REPORT_EVENTS, (
        "Processed", "Delivered", "Dropped", "Deferred", "Bounced", "Opened", "Clicked", "Spamreps", "Unsubs")))

EXPORT_REPORT_CSV_SQL = f"""{_LEVELS}
SELECT CASE WHEN level = 3 THEN 'All Selected Senators' ELSE instance END AS "Senator Name",
       CASE WHEN level = 3 THEN 'Grand Total' ELSE CAST(mailing_id AS VARCHAR) END AS "Mailing ID",
       strftime(submitted_at, '%m-%d-%y') AS "Submission Date",
       CASE WHEN level = 0 THEN category ELSE 'All Mailings' END AS "Mailer Name",
       {_CSV_COUNTS}
FROM lv"""
