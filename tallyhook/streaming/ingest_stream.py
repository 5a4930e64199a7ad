"""Continuous webhook ingest over landed request files.

Every micro-batch runs the batch ingest rules and writes each output as that
batch's own directory version, so replaying a micro-batch replaces exactly
its own output.  Event ids continue after the stored ids and after every
*earlier* micro-batch, never after the batch itself, so a replay assigns the
same ids.  Optionally the micro-batch's bucket counts are added to the summary
under its batch id, so a replay is not counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhook.functions.numbers import typed_argument
from tallyhook.schemas import INCOMING_COLUMNS, REQUESTS_SCHEMA
from tallyhook.sources.sinks import committed_batches, read_versioned, write_batch
from tallyhook.sources.tables import table_path
from tallyhook.streaming.summary_stream import add_batch_to_summary, is_counted


def read_request_stream(spark: SparkSession, landing_dir: str, glob: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Landed request files under ``landing_dir`` as a stream with a declared schema."""
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _start_id(spark: SparkSession, out_dir: str, batch_id: int, base_id: int) -> int:
    """Last id used before ``batch_id``: read from the newest earlier batch's id record.

    Each batch commits a one-row record of the last id it used, so this reads
    one tiny file instead of scanning earlier events.
    """
    earlier = {b: p for b, p in committed_batches(spark, table_path(out_dir, "last_event_id")).items()
               if b < batch_id}
    if not earlier:
        return base_id
    top = spark.read.parquet(earlier[max(earlier)]).first()[0]
    return max(base_id, int(top))


def ingest_micro_batch(batch: DataFrame, batch_id: int, out_dir: str, base_id: int,
                       summary_dir: str | None = None, custom_args: Mapping[str, str] | None = None) -> None:
    """Ingest one micro-batch of requests into ``out_dir`` (and the summary).

    ``custom_args`` (payload key to type) are stored with each event in columns of their own.
    """
    from tallyhook.plans.ingestion import ingest_outputs

    spark = batch.sparkSession
    events_dir = table_path(out_dir, "incoming")
    status_dir = table_path(out_dir, "request_status")
    written = batch_id in committed_batches(spark, status_dir)
    counted = summary_dir is None or is_counted(spark, summary_dir, batch_id)
    if written and counted:
        return
    if not written:
        start = _start_id(spark, out_dir, batch_id, base_id)
        custom_args = custom_args or {}
        out = ingest_outputs(batch, start, tuple(custom_args))
        arguments = [typed_argument(F.col(name), kind).alias(name) for name, kind in custom_args.items()]
        write_batch(out["events"].select(*INCOMING_COLUMNS, *arguments), events_dir, batch_id)
        stored = spark.read.parquet(committed_batches(spark, events_dir)[batch_id])
        last = stored.agg(F.coalesce(F.max("event_id"), F.lit(start)).alias("last_event_id"))
        write_batch(last, table_path(out_dir, "last_event_id"), batch_id)
        write_batch(out["details"], table_path(out_dir, "event_details"), batch_id)
        write_batch(out["rejects"], table_path(out_dir, "rejects"), batch_id)
        write_batch(out["audit"], table_path(out_dir, "audit"), batch_id)
        write_batch(out["statuses"], status_dir, batch_id)
    if not counted:
        add_batch_to_summary(spark.read.parquet(committed_batches(spark, events_dir)[batch_id]), batch_id, summary_dir)


def start_ingest_stream(requests: DataFrame, out_dir: str, checkpoint: str, base_id: int,
                        summary_dir: str | None = None, available_now: bool = True,
                        custom_args: Mapping[str, str] | None = None) -> StreamingQuery:
    writer = (requests.writeStream
              .foreachBatch(lambda df, bid: ingest_micro_batch(df, bid, out_dir, base_id, summary_dir, custom_args))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted events written so far by the stream."""
    from tallyhook.schemas import INCOMING_SCHEMA
    return read_versioned(spark, table_path(out_dir, "incoming"), INCOMING_SCHEMA)

