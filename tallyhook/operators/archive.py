"""The normalized archive: migration, draining, flattening and rebuilds.

The archive stores processed events against a message id; the message and
tenant dimensions carry mailing, category and tenant names.  Jobs here return
new table states; the ``plans`` layer writes them as new versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhook.operators.dimensions import resolve_or_create
from tallyhook.operators.summary import countable_filter
from tallyhook.functions.names import name_key, pick_first
from tallyhook.session import materialize
from tallyhook.schemas import ARCHIVE_COLUMNS, INCOMING_COLUMNS, SUMMARY_COLUMNS


def classify_result(processed: str = "processed", event: str = "event") -> Column:
    """ARCHIVED if processed = 1, else SKIPPED for processed/delivered events, else FAILED."""
    return (F.when(F.coalesce(F.col(processed) == 1, F.lit(False)), F.lit("ARCHIVED"))
            .when(F.col(event).isin("processed", "delivered"), F.lit("SKIPPED"))
            .otherwise(F.lit("FAILED")))


def classify_results(legacy: DataFrame) -> DataFrame:
    """Result of each legacy event: (id, result)."""
    return legacy.select("id", classify_result().alias("result"))


def archived_events(archive: DataFrame, messages: DataFrame, instances: DataFrame) -> DataFrame:
    """Archive rows joined back to their message and tenant (inner joins)."""
    m = messages.select(F.col("id").alias("_mid"), "instance_id", "mailing_id", "category")
    i = instances.select(F.col("id").alias("_iid"), F.col("name").alias("instance"), "install_class", "servername")
    j = (archive.join(m, archive["message_id"] == m["_mid"], "inner")
         .join(i, F.col("instance_id") == i["_iid"], "inner"))
    return j.select("event_id", "email", "category", "event_type", "mailing_id", "job_id",
                    "queue_id", "instance", "install_class", "servername", "result",
                    "dt_created", "dt_received", "dt_processed", "is_test")


def _archive_rows(events: DataFrame) -> DataFrame:
    return events.select(*ARCHIVE_COLUMNS)


def archive_legacy_events(legacy: DataFrame, instances: DataFrame, messages: DataFrame):
    """Normalize legacy flat events into archive rows.

    Returns ``(archive_rows, new_instances, new_messages)``; ids are kept,
    ``dt_received`` is null and the source table is not touched.
    """
    flat = legacy.select(
        F.col("id").alias("event_id"), "email", "category", F.col("event").alias("event_type"),
        "mailing_id", "job_id", "queue_id", "instance", "install_class", "servername",
        F.col("timestamp").alias("dt_created"), F.lit(None).cast("timestamp_ntz").alias("dt_received"),
        "is_test", "dt_processed", classify_result("processed", "event").alias("result"))
    resolved, new_instances, new_messages = resolve_or_create(flat, instances, messages)
    return _archive_rows(resolved), new_instances, new_messages


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per event: latest dt_processed (null lowest), ties by greatest result."""
    best = outcomes.groupBy("event_id").agg(F.max(F.struct("dt_processed", "result")).alias("_o"))
    return best.select("event_id", F.col("_o.result").alias("result"),
                       F.col("_o.dt_processed").alias("dt_processed"))


def drain_incoming(incoming: DataFrame, outcomes: DataFrame, instances: DataFrame,
                   messages: DataFrame):
    """Archive rows of incoming events that have an outcome.

    Returns ``(drained_archive_rows, remaining_incoming, new_instances, new_messages)``.
    Outcomes matching no event are ignored; the summary is not changed.
    """
    done = latest_outcomes(outcomes)
    # Written once: the dimension steps and the final rows all read it.
    drained = materialize(incoming.join(done, "event_id", "inner"), "drained")
    resolved, new_instances, new_messages = resolve_or_create(drained, instances, messages)
    remaining = incoming_after_drain(incoming, outcomes)
    return _archive_rows(resolved), remaining, new_instances, new_messages


def incoming_after_drain(incoming: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Incoming rows that have no outcome yet."""
    return incoming.join(outcomes.select("event_id"), "event_id", "left_anti").select(*INCOMING_COLUMNS)


def affected_messages(archive: DataFrame, messages: DataFrame, instances: DataFrame, since) -> DataFrame:
    """Messages with queued archived activity created after ``since`` (strict).

    The message needs a non-zero mailing id and a tenant with a non-empty
    server name; test events qualify.
    """
    since_ts = F.lit(since).cast("timestamp_ntz")
    # Distinct message ids of recent activity: at most one row per message,
    # reduced map-side before the shuffle, so it can be broadcast when small.
    recent = (
        archive.filter((F.col("dt_created") > since_ts) & (F.col("queue_id") != 0))
        .select(F.col("message_id").alias("_rm")).distinct())
    m = messages.filter(F.col("mailing_id") != 0)
    i = instances.filter(F.col("servername") != "").select(
        F.col("id").alias("_iid"), F.col("name").alias("instance"), "install_class", "servername")
    mm = m.join(i, m["instance_id"] == i["_iid"], "inner")
    hit = mm.join(recent, mm["id"] == recent["_rm"], "left_semi")
    return hit.select(F.col("id").alias("message_id"), "mailing_id", "category", "instance",
                      "install_class", "servername")


def replace_buckets(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored summary with every bucket of ``fresh`` replaced (keys matched loosely)."""
    def keyed(df):
        return df.select("*", F.col("mailing_id").alias("_k1"), name_key("instance").alias("_k2"),
                         name_key("install_class").alias("_k3"), F.col("event").alias("_k4"))
    s, f = keyed(stored.select(*SUMMARY_COLUMNS)), keyed(fresh.select(*SUMMARY_COLUMNS))
    keys = ["_k1", "_k2", "_k3", "_k4"]
    kept = s.join(f.select(*keys), [s[k].eqNullSafe(f[k]) for k in keys], "left_anti")
    return kept.select(*SUMMARY_COLUMNS).unionByName(fresh.select(*SUMMARY_COLUMNS))


def message_counts(archive: DataFrame) -> DataFrame:
    """What a summary needs to know of archived events, per message and event type.

    ``count``, ``dt_first``, ``dt_last`` and ``first_event_id`` cover countable events,
    ``last_queued`` is the latest creation time of any queued event.  Several rows for one
    message and type add up, so counts of new events can simply be put beside older ones.
    Events without a message are left out.
    """
    counted = countable_filter()
    return archive.filter("message_id is not null and queue_id <> 0").groupBy("message_id", "event_type").agg(
        F.count_if(counted).alias("count"),
        F.min(F.when(counted, F.col("dt_created"))).alias("dt_first"),
        F.max(F.when(counted, F.col("dt_created"))).alias("dt_last"),
        F.min(F.when(counted, F.col("event_id"))).alias("first_event_id"),
        F.max("dt_created").alias("last_queued"))


def rebuild_from_counts(stored: DataFrame, counts: DataFrame, messages: DataFrame,
                        instances: DataFrame, since) -> DataFrame:
    """:func:`rebuild_summary` from :func:`message_counts`, without reading event rows."""
    active = (counts.groupBy("message_id").agg(F.max("last_queued").alias("last"))
              .filter(F.col("last") > F.lit(since).cast("timestamp_ntz")).select("message_id"))
    tenants = instances.filter("servername <> ''").select(F.col("id").alias("instance_id"), F.col("name").alias("instance"), "install_class")
    named = (messages.filter("mailing_id <> 0").join(tenants, "instance_id")
             .select(F.col("id").alias("message_id"), "mailing_id", "category", "instance", "install_class")
             .join(active, "message_id", "left_semi"))
    buckets = counts.filter("count > 0").join(named, "message_id").groupBy(
        "mailing_id", name_key("instance").alias("_instance"), name_key("install_class").alias("_class"), F.col("event_type").alias("event")).agg(
        pick_first("first_event_id", "instance", "install_class", "category").alias("_first"),
        F.sum("count").alias("count"), F.min("dt_first").alias("dt_first"), F.max("dt_last").alias("dt_last"))
    # Written once: it is small, and both its keys and its rows are needed.
    fresh = materialize(buckets.select("mailing_id", "_first.instance", "_first.install_class", "event", "_first.category",
                                       "count", "dt_first", "dt_last"), "fresh-buckets")
    return replace_buckets(stored, fresh)


def rebuild_summary(stored: DataFrame, archive: DataFrame, messages: DataFrame,
                    instances: DataFrame, since) -> DataFrame:
    """Recount the whole archived history of messages active since ``since``.

    The fresh buckets replace stored buckets with the same key; all other
    stored buckets are kept as they were, even if stale.  The archive is read once.
    """
    return rebuild_from_counts(stored, materialize(message_counts(archive), "message-counts"), messages, instances, since)
