"""Repair jobs: processed windows, stranded ids and schema extension.

Defaults: the processed window is (2023-10-01 00:00:00, 2023-11-01 00:00:00),
both bounds exclusive; stranded events are ids 5000000101 to 5000000200.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.operators import archive as arc
from tallyhook.operators import repair
from tallyhook.operators.ids import max_id
from tallyhook.operators.summary import merge_summary, summarize
from tallyhook.schemas import INCOMING_COLUMNS
from tallyhook.plans.store import append_rows, change_archive, months_of, stored_table, write_table
from tallyhook.session import apply_job_settings, materialize, work_dir
from tallyhook.sources.sinks import commit_all, rewrite_folders
from tallyhook.sources.tables import read_table, table_path

WINDOW_START = "2023-10-01 00:00:00"
WINDOW_END = "2023-11-01 00:00:00"
STRANDED_LO = 5000000101
STRANDED_HI = 5000000200

log = logging.getLogger(__name__)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, base_dir, name)


def _stored(spark: SparkSession, base_dir: str, store_dir: str, name: str, months: tuple[str, str] | None = None) -> DataFrame:
    apply_job_settings(spark)
    return stored_table(spark, base_dir, store_dir, name, months)


def _archived(spark: SparkSession, base_dir: str) -> DataFrame:
    return arc.archived_events(_t(spark, base_dir, "archive"), _t(spark, base_dir, "messages"),
                               _t(spark, base_dir, "instances"))


def extract_processed_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair.extract_processed_window(_archived(spark, base_dir), WINDOW_START, WINDOW_END)


def purge_window(spark: SparkSession, base_dir: str, store_dir: str, start, end) -> DataFrame:
    """Remove the window from the store's archive, rewriting only the months that hold it; returns the archive."""
    pending: list = []
    change_archive(_stored(spark, base_dir, store_dir, "archive"), store_dir, pending, window=(start, end))
    commit_all(spark, pending)
    return _stored(spark, base_dir, store_dir, "archive")


def purge_processed_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purge_window(spark, base_dir, work_dir(spark, "purge"), WINDOW_START, WINDOW_END)


def _window_rows(spark: SparkSession, base_dir: str, store_dir: str, start, end) -> DataFrame:
    archive = _stored(spark, base_dir, store_dir, "archive", months_of(start, end))
    messages, instances = (_stored(spark, base_dir, store_dir, name) for name in ("messages", "instances"))
    return repair.extract_processed_window(arc.archived_events(archive, messages, instances), start, end)


def _refuse_unless_all_copied(archive: DataFrame, copy: DataFrame, start, end) -> None:
    copied, purged = repair.window_counts(archive, copy, start, end)
    if purged != copied:
        raise repair.WindowCountMismatch(copied, purged)


def move_processed_window(spark: SparkSession, base_dir: str, store_dir: str, start, end) -> DataFrame:
    """Move a processed window from the store's archive to table ``moved_window``, in incoming's shape.

    Unless the purge removes exactly the copied rows, :class:`repair.WindowCountMismatch`
    is raised and nothing is committed.
    """
    archive = _stored(spark, base_dir, store_dir, "archive", months_of(start, end))
    copy = _window_rows(spark, base_dir, store_dir, start, end)
    _refuse_unless_all_copied(archive, copy, start, end)
    pending: list = []
    moved = write_table(copy, store_dir, "moved_window", pending)
    change_archive(archive, store_dir, pending, window=(start, end))
    commit_all(spark, pending)
    return moved


def move_processed_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The copied window; when the counts disagree the move is refused and logged."""
    try:
        return move_processed_window(spark, base_dir, work_dir(spark, "move"), WINDOW_START, WINDOW_END)
    except repair.WindowCountMismatch as refused:
        log.warning("%s", refused)
        return repair.extract_processed_window(_archived(spark, base_dir), WINDOW_START, WINDOW_END)


def reprocessed_rows(spark: SparkSession, base_dir: str, store_dir: str, start, end) -> DataFrame:
    """Window rows under fresh ids after the greatest incoming id, ordered by old id."""
    m = max_id((_stored(spark, base_dir, store_dir, "incoming"), "event_id"))
    numbered = repair.renumber_after(_window_rows(spark, base_dir, store_dir, start, end), m)
    return numbered.select("event_id", "old_event_id", *[c for c in INCOMING_COLUMNS if c != "event_id"])


def reprocess_archived_window(spark: SparkSession, base_dir: str, store_dir: str, start, end) -> DataFrame:
    """Move a window from the store's archive back into its incoming under new ids, and count it into its
    summary; commits all or nothing."""
    archive = _stored(spark, base_dir, store_dir, "archive", months_of(start, end))
    incoming, summary = (_stored(spark, base_dir, store_dir, name) for name in ("incoming", "summary"))
    rows = materialize(reprocessed_rows(spark, base_dir, store_dir, start, end), "reprocessed")
    _refuse_unless_all_copied(archive, rows, start, end)
    pending: list = []
    append_rows(incoming, rows, store_dir, "incoming", pending)
    write_table(merge_summary(summary, summarize(rows)), store_dir, "summary", pending)
    change_archive(archive, store_dir, pending, window=(start, end))
    commit_all(spark, pending)
    return rows


def reprocess_archived_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store_dir = work_dir(spark, "reprocess")
    try:
        return reprocess_archived_window(spark, base_dir, store_dir, WINDOW_START, WINDOW_END)
    except repair.WindowCountMismatch as refused:
        log.warning("%s", refused)
        return reprocessed_rows(spark, base_dir, store_dir, WINDOW_START, WINDOW_END)


def rekey_stranded(spark: SparkSession, base_dir: str, store_dir: str, lo: int, hi: int) -> DataFrame:
    """Append copies of stranded events to the store's incoming under new ids, and move their detail rows there.

    Also stores the next free id.  Returns old and new ids.
    """
    incoming, details = (_stored(spark, base_dir, store_dir, name) for name in ("incoming", "event_details"))
    next_id = max_id((incoming, "event_id")) + 1
    pending: list = []
    id_map = write_table(repair.stranded_id_map(incoming, lo, hi, next_id), store_dir, "id_map", pending)
    copies = (incoming.join(id_map.select(F.col("old_event_id").alias("event_id"), "new_event_id"), "event_id")
              .withColumn("event_id", F.col("new_event_id")))
    append_rows(incoming, copies, store_dir, "incoming", pending)
    # Detail rows move to their new ids in one commit; only id ranges holding them are rewritten.
    keys = id_map.select(F.col("old_event_id").alias("event_id"), "event_type")
    moved = repair.remap_detail_ids(details.join(keys, ["event_id", "event_type"], "left_semi"), id_map)
    rewrite_folders(details, table_path(store_dir, "event_details"), drop_keys=keys,
                           on=["event_id", "event_type"], add=moved, pending=pending)
    write_table(id_map.agg(F.coalesce(F.max("new_event_id") + 1, F.lit(next_id)).alias("next_id")), store_dir, "next_event_id", pending)
    commit_all(spark, pending)
    return id_map


def rekey_stranded_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rekey_stranded(spark, base_dir, work_dir(spark, "rekey"), STRANDED_LO, STRANDED_HI)


def remap_detail_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    incoming = _t(spark, base_dir, "incoming")
    next_id = max_id((incoming, "event_id")) + 1
    id_map = repair.stranded_id_map(incoming, STRANDED_LO, STRANDED_HI, next_id)
    return repair.remap_detail_ids(_t(spark, base_dir, "event_details"), id_map)


EXTRACT_PROCESSED_WINDOW_SQL = f"""
SELECT a.event_id, a.email, m.category, a.event_type, m.mailing_id, a.job_id, a.queue_id,
       i.name AS instance, i.install_class, i.servername, a.dt_created, a.dt_received, a.is_test
FROM archive a JOIN messages m ON a.message_id = m.id JOIN instances i ON m.instance_id = i.id
WHERE a.dt_processed > TIMESTAMP '{WINDOW_START}' AND a.dt_processed < TIMESTAMP '{WINDOW_END}'"""

MOVE_PROCESSED_WINDOW_SQL = EXTRACT_PROCESSED_WINDOW_SQL

PURGE_PROCESSED_WINDOW_SQL = f"""
SELECT * FROM archive
WHERE NOT coalesce(dt_processed > TIMESTAMP '{WINDOW_START}' AND dt_processed < TIMESTAMP '{WINDOW_END}', false)"""

REPROCESS_ARCHIVED_WINDOW_SQL = f"""
WITH w AS ({EXTRACT_PROCESSED_WINDOW_SQL})
SELECT ((SELECT max(event_id) FROM incoming) + row_number() OVER (ORDER BY event_id))::BIGINT AS event_id,
       event_id AS old_event_id, email, category, event_type, mailing_id, job_id, queue_id, instance,
       install_class, servername, dt_created, dt_received, is_test
FROM w"""

_ID_MAP = f"""
SELECT event_id AS old_event_id,
       ((SELECT max(event_id) FROM incoming) + row_number() OVER (ORDER BY event_id))::BIGINT AS new_event_id,
       event_type
FROM incoming WHERE event_id BETWEEN {STRANDED_LO} AND {STRANDED_HI}"""

REKEY_STRANDED_EVENTS_SQL = _ID_MAP

REMAP_DETAIL_IDS_SQL = f"""
WITH m AS ({_ID_MAP})
SELECT coalesce(m.new_event_id, d.event_id) AS event_id, d.event_type, d.smtp_id, d.reason, d.response,
       d.bounce_type, d.status, d.attempt_num, d.url
FROM event_details d LEFT JOIN m ON d.event_id = m.old_event_id AND d.event_type = m.event_type"""
