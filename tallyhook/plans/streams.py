"""Streaming jobs over the stored tables, run to completion with an availableNow trigger.

Each job streams its input file from the table folder, keeps its checkpoint
and output tables under a fresh folder in the shared checkpoint folder, and
returns the final state read back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhook.operators.ids import max_id
from tallyhook.operators.repair import DEFAULT_CUSTOM_ARGS
from tallyhook.plans import summaries
from tallyhook.plans.store import add_columns
from tallyhook.schemas import INCOMING_COLUMNS
from tallyhook.session import apply_job_settings, work_dir
from tallyhook.sources.sinks import latest_version, read_versioned, write_version
from tallyhook.sources.tables import read_table, stream_files, table_path
from tallyhook.streaming import ingest_stream as ist
from tallyhook.streaming import summary_stream as sst


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, base_dir, name)


def stream_ingest_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events of the request stream, ids after every id already stored."""
    base = max_id((_t(spark, base_dir, "incoming"), "event_id"), (_t(spark, base_dir, "archive"), "event_id"),
                  (_t(spark, base_dir, "legacy_events"), "id"))
    out = work_dir(spark, "stream-ingest")
    q = ist.start_ingest_stream(ist.read_request_stream(spark, *stream_files(spark, base_dir, "requests")), out,
                                f"{out}/_checkpoint", base)
    q.awaitTermination()
    return ist.stored_events(spark, out).select(*INCOMING_COLUMNS)


def stream_ingest_with_arguments(spark: SparkSession, base_dir: str, out_dir: str, custom_args: Mapping[str, str],
                                 max_files: int | None = None) -> DataFrame:
    """Add the request stream's events to the stored ones, with columns for custom arguments.

    Runs until all requests are read and can be called again for later ones.  Events stored
    before have null arguments.
    """
    incoming = _t(spark, base_dir, "incoming")
    if latest_version(spark, table_path(out_dir, "incoming")) is None:
        add_columns(incoming, out_dir, "incoming", custom_args)
    requests = ist.read_request_stream(spark, *stream_files(spark, base_dir, "requests"), max_files=max_files)
    ist.start_ingest_stream(requests, out_dir, f"{out_dir}/_checkpoint", max_id((incoming, "event_id")),
                            custom_args=custom_args).awaitTermination()
    return read_versioned(spark, table_path(out_dir, "incoming"))


def stream_ingest_custom_arguments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored and streamed events with the default custom arguments."""
    return stream_ingest_with_arguments(spark, base_dir, work_dir(spark, "stream-arguments"), DEFAULT_CUSTOM_ARGS)


def stream_ingest_and_summarize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final summary after streaming all requests into stored events and the summary."""
    base = max_id((_t(spark, base_dir, "incoming"), "event_id"))
    out = work_dir(spark, "stream-ingest-summary")
    summary_dir = f"{out}/summary"
    sst.seed_summary(spark, summary_dir, _t(spark, base_dir, "summary"))
    q = ist.start_ingest_stream(ist.read_request_stream(spark, *stream_files(spark, base_dir, "requests")), out,
                                f"{out}/_checkpoint", base, summary_dir=summary_dir)
    q.awaitTermination()
    return sst.summary_state(spark, summary_dir)


def stream_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored summary kept current over incoming read as a stream."""
    out = work_dir(spark, "stream-summary")
    summary_dir = f"{out}/summary"
    sst.seed_summary(spark, summary_dir, _t(spark, base_dir, "summary"))
    q = sst.start_summary_stream(sst.read_event_stream(spark, *stream_files(spark, base_dir, "incoming")), summary_dir,
                                 f"{out}/_checkpoint")
    q.awaitTermination()
    return sst.summary_state(spark, summary_dir)


def run_cutover(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Start (or resume) a fresh summary over the live incoming table in ``out_dir``.

    The first run fixes and commits max_id before counting, then backfills
    rows up to it; later runs reuse both.  Rows above max_id are streamed with
    a checkpoint, so a restart neither recounts nor skips a row.
    """
    marker = f"{out_dir}/cutover_max_id"
    try:
        fixed = int(read_versioned(spark, marker).first()[0])
    except FileNotFoundError:
        fixed = max_id((_t(spark, base_dir, "incoming"), "event_id"))
        write_version(spark.createDataFrame([(fixed,)], "max_id bigint"), marker)
    summary_dir = f"{out_dir}/summary"
    try:
        read_versioned(spark, summary_dir)
    except FileNotFoundError:
        sst.cutover_backfill(_t(spark, base_dir, "incoming"), summary_dir, fixed)
    q = sst.start_summary_stream(sst.read_event_stream(spark, *stream_files(spark, base_dir, "incoming"), after_id=fixed),
                                 summary_dir, f"{out_dir}/_checkpoint")
    q.awaitTermination()
    return sst.summary_state(spark, summary_dir)


def cutover_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fresh summary: backfill up to the fixed max id, stream the rows above it."""
    return run_cutover(spark, base_dir, work_dir(spark, "cutover"))


def live_summary_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final state of the update-mode live bucket view over the incoming stream."""
    apply_job_settings(spark)
    checkpoint = f"{work_dir(spark, 'live-view')}/_checkpoint"
    sst.start_live_view(sst.read_event_stream(spark, *stream_files(spark, base_dir, "incoming")), checkpoint).awaitTermination()
    return sst.live_view(spark, checkpoint)


# The streams' final states equal these batch statements over the same tables.
STREAM_SUMMARY_SQL = summaries.MERGE_SUMMARY_SQL
CUTOVER_SUMMARY_SQL = summaries.SUMMARIZE_SQL
LIVE_SUMMARY_VIEW_SQL = summaries.SUMMARIZE_SQL
