"""Running per-bucket summaries of stored events.

A bucket is (mailing_id, instance, install_class, event).  Instance and install
class compare ignoring case and trailing spaces (null equal to null); a bucket
shows the spelling and category of its lowest event id.  Summaries count
events, not recipients: retried copies count again.

All aggregations here are hash aggregations with map-side partial
aggregation, so a mailing holding a large share of all events costs one small
partial row per task before the shuffle rather than a hot shuffle key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhook.functions.names import first_spelling_agg, name_key
from tallyhook.schemas import SUMMARY_COLUMNS

BUCKET_KEY = ("_k_mailing", "_k_instance", "_k_class", "_k_event")


def countable_filter(include_tests: bool = False, queue_col: str = "queue_id",
                     test_col: str = "is_test") -> Column:
    """Filter predicate of events that summaries count: queued and, unless asked, not tests.

    A null queue id or test flag makes the predicate null, which a filter
    drops.  Kept as plain comparisons so the Parquet scan receives them as
    pushed filters.
    """
    cond = F.col(queue_col) != F.lit(0)
    if not include_tests:
        cond = cond & (F.col(test_col) == F.lit(False))
    return cond


def countable_events(events: DataFrame, include_tests: bool = False) -> DataFrame:
    """Stored events that summaries count; all columns unchanged."""
    return events.filter(countable_filter(include_tests))


def _bucket_keys(mailing: str, instance: str, install_class: str, event: str) -> list[Column]:
    return [F.col(mailing).alias("_k_mailing"), name_key(instance).alias("_k_instance"),
            name_key(install_class).alias("_k_class"), F.col(event).alias("_k_event")]


def summarize_rows(rows: DataFrame, *, id_col: str = "event_id", event_col: str = "event_type",
                   time_col: str = "dt_created", with_first_id: bool = False) -> DataFrame:
    """Buckets of already-filtered event rows: count, first/last time, first-id spelling.

    ``rows`` needs mailing_id, instance, install_class, category, the event
    column, the time column and the id column.  ``with_first_id`` adds
    ``first_event_id``, the bucket's lowest id, which incremental merges use
    to keep the lowest-id spelling whatever order batches arrive in.
    """
    keys = {"_k_mailing": F.col("mailing_id"), "_k_instance": name_key("instance"),
            "_k_class": name_key("install_class"), "_k_event": F.col(event_col)}
    agg = first_spelling_agg(rows, keys, id_col, ["instance", "install_class", "category"], [
        ("count", F.count(F.lit(1)), "sum"),
        ("dt_first", F.min(time_col), "min"),
        ("dt_last", F.max(time_col), "max"),
    ])
    return agg.select(
        F.col("_k_mailing").alias("mailing_id"),
        F.col("_pick.instance").alias("instance"),
        F.col("_pick.install_class").alias("install_class"),
        F.col("_k_event").alias("event"),
        F.col("_pick.category").alias("category"),
        F.col("count").cast("bigint").alias("count"),
        F.col("dt_first").cast("timestamp_ntz").alias("dt_first"),
        F.col("dt_last").cast("timestamp_ntz").alias("dt_last"),
        *([F.col("_pick._o").alias("first_event_id")] if with_first_id else []),
    )


def summarize(events: DataFrame, include_tests: bool = False) -> DataFrame:
    """Count countable incoming events per bucket."""
    return summarize_rows(countable_events(events, include_tests))


def merge_summary(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Additive upsert of bucket counts into a stored summary.

    Counts add up, the time range widens, a stored bucket keeps its spelling
    and category, and a bucket only in the delta is copied.  Stored rows that
    collide under the matching rule fold into one bucket with the smallest
    stored spelling.  Merging deltas of consecutive id ranges one after
    another equals merging the delta of their union.

    When the delta carries ``first_event_id`` (see :func:`summarize_rows`),
    the result keeps it: stored rows without it are pre-existing buckets and
    keep their spelling; buckets created by earlier merges take the spelling
    of their lowest event id across all merges.
    """
    cols = list(SUMMARY_COLUMNS)
    tracked = "first_event_id" in delta.columns

    def side(df: DataFrame, rank_default: int) -> DataFrame:
        first = F.col("first_event_id") if "first_event_id" in df.columns else F.lit(None).cast("bigint")
        rank = F.lit(rank_default) if rank_default == 1 else F.when(first.isNull(), 0).otherwise(1)
        return df.select(*cols, first.alias("first_event_id"), rank.alias("_rank"),
                         F.lit(rank_default).alias("_side"))

    both = side(stored, 0).unionByName(side(delta, 1))
    agg = both.groupBy(*_bucket_keys("mailing_id", "instance", "install_class", "event")).agg(
        F.sum("count").alias("count"),
        F.min("dt_first").alias("dt_first"),
        F.max("dt_last").alias("dt_last"),
        F.min("first_event_id").alias("first_event_id"),
        F.min(F.struct("_rank", "first_event_id", "_side", "instance", "install_class", "category")).alias("_pick"),
    )
    out = [
        F.col("_k_mailing").alias("mailing_id"),
        F.col("_pick.instance").alias("instance"),
        F.col("_pick.install_class").alias("install_class"),
        F.col("_k_event").alias("event"),
        F.col("_pick.category").alias("category"),
        F.col("count").cast("bigint").alias("count"),
        F.col("dt_first"),
        F.col("dt_last"),
    ]
    if tracked:
        first = F.when(F.col("_pick._rank") == 1, F.col("first_event_id")).cast("bigint")
        out.append(first.alias("first_event_id"))
    return agg.select(*out)


def legacy_as_events(legacy: DataFrame) -> DataFrame:
    """The old flat event table in incoming's column names (id becomes event_id)."""
    return legacy.select(
        F.col("id").alias("event_id"), "email", "category", F.col("event").alias("event_type"),
        "mailing_id", "job_id", "queue_id", "instance", "install_class", "servername",
        F.col("timestamp").alias("dt_created"), F.lit(None).cast("timestamp_ntz").alias("dt_received"),
        "is_test",
    )


def backfill_summary(stored: DataFrame, legacy: DataFrame, max_id: int,
                     include_tests: bool = True) -> DataFrame:
    """Add legacy history with id <= max_id and a queue id into the summary.

    Test events count by default.  The job is additive: running it twice
    counts the rows twice.
    """
    rows = (legacy_as_events(legacy)
            .filter(F.col("event_id") <= F.lit(int(max_id)))
            .filter(countable_filter(include_tests)))
    return merge_summary(stored, summarize_rows(rows))


def full_recount_rows(incoming: DataFrame, archived: DataFrame) -> DataFrame:
    """All stored events, live and archived; an id in both is taken from incoming.

    ``archived`` is the flattened archive (archive joined to its dimensions).
    Only archived events within incoming's range of ids are compared with it;
    the others, as a rule nearly all, are not shuffled.
    """
    cols = ["event_id", "email", "mailing_id", "instance", "install_class", "category", "event_type",
            "queue_id", "is_test", "dt_created"]
    live = incoming.select(*cols)
    old = archived.select(*cols)
    low, high = incoming.agg(F.min("event_id"), F.max("event_id")).first()
    if low is None:
        return live.unionByName(old)
    shared = F.col("event_id").between(low, high)
    checked = old.filter(shared).join(incoming.select("event_id"), "event_id", "left_anti")
    return live.unionByName(old.filter(~shared | F.col("event_id").isNull())).unionByName(checked)


def full_recount_summary(incoming: DataFrame, archived: DataFrame) -> DataFrame:
    """Recount every bucket from scratch over live and archived events."""
    return summarize_rows(full_recount_rows(incoming, archived).filter(countable_filter()))


def summary_drift(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Buckets whose stored count or time range differs from a recount.

    Stored rows colliding under the matching rule are folded first, as a
    merge would.  Missing sides show null stored values or a zero recount.
    """
    s = stored.groupBy(*_bucket_keys("mailing_id", "instance", "install_class", "event")).agg(
        F.sum("count").alias("stored_count"), F.min("dt_first").alias("stored_dt_first"),
        F.max("dt_last").alias("stored_dt_last"),
        F.min(F.struct("instance", "install_class")).alias("_s"))
    r = recount.select(*_bucket_keys("mailing_id", "instance", "install_class", "event"),
                       F.col("count").alias("recounted_count"),
                       F.col("dt_first").alias("recounted_dt_first"),
                       F.col("dt_last").alias("recounted_dt_last"),
                       F.struct("instance", "install_class").alias("_r"))
    keys = list(BUCKET_KEY)
    j = s.join(r, [s[k].eqNullSafe(r[k]) for k in keys], "full_outer")
    pick = F.coalesce(s["_s"], r["_r"])
    out = j.select(
        F.coalesce(s["_k_mailing"], r["_k_mailing"]).alias("mailing_id"),
        pick.getField("instance").alias("instance"),
        pick.getField("install_class").alias("install_class"),
        F.coalesce(s["_k_event"], r["_k_event"]).alias("event"),
        F.col("stored_count").cast("bigint").alias("stored_count"),
        F.coalesce(F.col("recounted_count"), F.lit(0)).cast("bigint").alias("recounted_count"),
        "stored_dt_first", "recounted_dt_first", "stored_dt_last", "recounted_dt_last",
    )
    differs = (~F.col("stored_count").eqNullSafe(F.col("recounted_count"))
               | ~F.col("stored_dt_first").eqNullSafe(F.col("recounted_dt_first"))
               | ~F.col("stored_dt_last").eqNullSafe(F.col("recounted_dt_last")))
    return out.filter(differs)
