"""Mailing reports over the summary table.

A mailing is (instance, mailing_id) with the instance compared exactly.  A
report selects the production mailings whose first ``processed`` bucket
starts inside a date range, then shows each mailing's counts over its whole
life (later opens and clicks included), per-instance totals and a grand
total, each with four rates.

The whole report is two aggregations over the (small) summary table: one
groupBy per mailing that both selects and pivots, and one rollup over the
selected mailings for the totals.  No join touches event-level data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhook.functions.dates import day_end, day_start, month_before
from tallyhook.functions.names import name_key
from tallyhook.functions.numbers import pct_half_up
from tallyhook.operators.ids import assign_consecutive_ids
from tallyhook.schemas import REPORT_EVENTS, SUMMARY_COLUMNS

PROD = "prod"
RATE_COLUMNS = ("delivered_rate", "bounce_rate", "open_rate", "click_rate")
# (rate column, numerator, denominator)
RATES = (
    ("delivered_rate", "delivered", "processed"),
    ("bounce_rate", "bounce", "processed"),
    ("open_rate", "open", "delivered"),
    ("click_rate", "click", "delivered"),
)

Instances = Sequence[str] | DataFrame | None


def report_window(start=None, end=None, as_of=None) -> tuple[dt.date, dt.date]:
    """Resolve report dates; by default the month before ``as_of`` (today if unset)."""
    as_of = as_of or dt.date.today()
    end = end or as_of
    start = start or month_before(as_of)
    return start, end


def restrict_instances(summary: DataFrame, instances: Instances) -> DataFrame:
    """Keep summary rows whose instance is in the list, ignoring case and trailing spaces.

    ``None`` keeps every instance; an empty list keeps none, so an empty scope
    never widens to everything.  A DataFrame list needs an ``instance`` column
    and is applied as a semi join.
    """
    if instances is None:
        return summary
    if isinstance(instances, DataFrame):
        allowed = instances.select(name_key("instance").alias("_k_allowed")).distinct()
        return summary.join(allowed, name_key(summary["instance"]) == allowed["_k_allowed"], "left_semi")
    names = list(instances)
    if not names:
        return summary.filter(F.lit(False))
    return summary.filter(name_key("instance").isin([name_key(F.lit(n)) for n in names]))


def _prod_buckets(summary: DataFrame, instances: Instances) -> DataFrame:
    return restrict_instances(summary.filter(F.col("install_class") == F.lit(PROD)), instances)


def _mailing_aggregate(buckets: DataFrame, start, end) -> DataFrame:
    """One row per mailing of the prod buckets: start time, category, nine counts; filtered."""
    is_proc = F.col("event") == F.lit("processed")
    counts = [F.coalesce(F.sum(F.when(F.col("event") == F.lit(t), F.col("count"))), F.lit(0))
              .cast("bigint").alias(t) for t in REPORT_EVENTS]
    agg = buckets.groupBy("instance", "mailing_id").agg(
        F.min(F.when(is_proc, F.struct("dt_first", "category"))).alias("_p"), *counts)
    started = F.col("_p.dt_first")
    return (agg.filter(started.isNotNull()
                       & (started >= day_start(start)) & (started <= day_end(end)))
            .select("instance", "mailing_id", F.col("_p.category").alias("category"),
                    started.alias("submitted_at"), *REPORT_EVENTS))


def mailings_started_between(summary: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Production mailings whose first prod ``processed`` bucket lies in [start, end]."""
    start, end = report_window(start, end, as_of)
    first = (summary.filter((F.col("install_class") == F.lit(PROD)) & (F.col("event") == F.lit("processed")))
             .groupBy("instance", "mailing_id").agg(F.min("dt_first").alias("started_at")))
    return first.filter((F.col("started_at") >= day_start(start)) & (F.col("started_at") <= day_end(end)))


def select_report_buckets(summary: DataFrame, start, end, instances: Instances) -> DataFrame:
    """All prod buckets of the selected mailings in the allowed instances, whatever their dates."""
    buckets = _prod_buckets(summary, instances)
    chosen = mailings_started_between(buckets, start, end).select("instance", "mailing_id")
    return buckets.join(chosen, ["instance", "mailing_id"], "left_semi").select(*SUMMARY_COLUMNS)


def pivot_mailings(summary: DataFrame, start, end, instances: Instances) -> DataFrame:
    """One row per selected mailing: category, submission time and nine zero-filled counts."""
    return _mailing_aggregate(_prod_buckets(summary, instances), start, end)


def _totals(mailings: DataFrame, by_instance: bool) -> DataFrame:
    keys = ["instance"] if by_instance else []
    return mailings.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("mailing_count"),
        *[F.sum(t).cast("bigint").alias(t) for t in REPORT_EVENTS])


def instance_totals(summary: DataFrame, start, end, instances: Instances) -> DataFrame:
    """Nine summed counts and the number of mailings per instance of a report."""
    return _totals(pivot_mailings(summary, start, end, instances), True)


def grand_total(summary: DataFrame, start, end, instances: Instances) -> DataFrame:
    """Nine summed counts and the mailing count over a whole report; no row when empty."""
    return _totals(pivot_mailings(summary, start, end, instances), False).filter(
        F.col("mailing_count") > 0)


def rate_columns() -> list[Column]:
    """The four report rates, computed on exact quotients."""
    return [pct_half_up(n, d).alias(name) for name, n, d in RATES]


def report_levels(mailings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mailing rows (level 0), instance totals (1) and the grand total (3), with rates.

    ``group_cols`` are extra leading keys (such as a user) that partition the
    report; totals are computed within each of their values.  Built with one
    rollup over the mailing rows.
    """
    g = list(group_cols)
    agg = mailings.rollup(*g, "instance", "mailing_id").agg(
        F.grouping_id(*g, "instance", "mailing_id").alias("_gid"),
        F.count(F.lit(1)).cast("bigint").alias("mailing_count"),
        F.max("category").alias("category"),
        F.max("submitted_at").alias("submitted_at"),
        *[F.sum(t).cast("bigint").alias(t) for t in REPORT_EVENTS])
    # Drop rollup levels that cut into the partition keys.
    valid = F.col("_gid") <= F.lit(3)
    level = F.col("_gid").cast("int")
    out = agg.filter(valid).select(
        *g,
        level.alias("level"),
        "instance", "mailing_id",
        F.when(level == 0, F.col("category")).alias("category"),
        F.when(level == 0, F.col("submitted_at")).alias("submitted_at"),
        "mailing_count", *REPORT_EVENTS, *rate_columns())
    return out.filter(F.col("level").isin(0, 1, 3))


def with_rates(summary: DataFrame, start, end, instances: Instances) -> DataFrame:
    """Rates of every mailing, instance-total and grand-total row of a report."""
    rep = mailing_report(summary, start, end, instances)
    return rep.select("level", "instance", "mailing_id", *RATE_COLUMNS)


def mailing_report(summary: DataFrame, start, end, instances: Instances,
                   summary_only: bool = False) -> DataFrame:
    """The mailing report: per mailing, per instance and overall, with rates.

    ``summary_only`` hides the mailing rows; totals still cover every mailing.
    """
    rep = report_levels(pivot_mailings(summary, start, end, instances))
    if summary_only:
        rep = rep.filter(F.col("level") != 0)
    return rep


def mailing_report_summary_only(summary: DataFrame, start, end, instances: Instances) -> DataFrame:
    """Instance totals and the grand total of the mailing report, with rates."""
    rep = mailing_report(summary, start, end, instances, summary_only=True)
    return rep.select("level", "instance", "mailing_count", *REPORT_EVENTS, *RATE_COLUMNS)


def order_report(report: DataFrame) -> DataFrame:
    """Display order: instances ascending, mailings newest id first, then the
    instance total; the grand total last.  Adds ``row_pos`` from 1.
    """
    order = [(F.col("level") == 3).asc(), F.col("instance").asc(), F.col("level").asc(), F.col("mailing_id").desc()]
    return assign_consecutive_ids(report, order, 0, id_col="row_pos").withColumn("row_pos", F.col("row_pos").cast("int"))
