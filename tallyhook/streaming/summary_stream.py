"""Keep the summary table current while events stream in.

No watermark: an event counts however late it arrives and can move a
bucket's first time backwards.  The summary table is the state: a whole version
and, for every later micro-batch, only the buckets which that batch changed.
Reading adds them up.  Now and then they are folded into a new whole version,
tagged with the last micro-batch it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhook.operators.summary import countable_filter, merge_summary, summarize_rows
from tallyhook.schemas import INCOMING_SCHEMA, SUMMARY_SCHEMA, SUMMARY_COLUMNS
from tallyhook.sources.sinks import committed_batches, last_epoch, latest_version, open_batches, read_versioned, write_batch, write_version

# Micro-batches that may pile up beside the whole version before they are folded into it.
FOLD_EVERY = 50


def read_event_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                      after_id: int | None = None, max_files: int | None = None) -> DataFrame:
    """Stored events arriving as Parquet files under ``source_dir``."""
    reader = spark.readStream.schema(INCOMING_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_dir)
    if after_id is not None:
        stream = stream.filter(F.col("event_id") > F.lit(int(after_id)))
    return stream


def seed_summary(spark: SparkSession, summary_dir: str, initial: DataFrame | None) -> None:
    """Commit ``initial`` as the first summary version unless one exists."""
    try:
        read_versioned(spark, summary_dir)
        return
    except FileNotFoundError:
        pass
    start = initial if initial is not None else spark.createDataFrame([], SUMMARY_SCHEMA)
    write_version(start.select(*SUMMARY_COLUMNS, F.lit(None).cast("bigint").alias("first_event_id")),
                  summary_dir)


def is_counted(spark: SparkSession, summary_dir: str, batch_id: int) -> bool:
    """Whether the summary already holds this micro-batch."""
    folded = last_epoch(spark, summary_dir)
    return (folded is not None and batch_id <= folded) or batch_id in committed_batches(spark, summary_dir)


def add_batch_to_summary(batch: DataFrame, batch_id: int, summary_dir: str, include_tests: bool = False,
                         fold_every: int = FOLD_EVERY) -> None:
    """Write the bucket counts of one micro-batch of events beside the summary, once per batch id."""
    spark = batch.sparkSession
    if is_counted(spark, summary_dir, batch_id):
        return
    write_batch(summarize_rows(batch.filter(countable_filter(include_tests)), with_first_id=True), summary_dir, batch_id)
    waiting = open_batches(spark, summary_dir)
    if len(waiting) >= fold_every:
        write_version(_added_up(spark, summary_dir), summary_dir, epoch=max(waiting))


def _added_up(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The whole version with all later micro-batches merged in."""
    whole = spark.read.parquet(latest_version(spark, summary_dir))
    waiting = open_batches(spark, summary_dir)
    return merge_summary(whole, spark.read.parquet(*waiting.values())) if waiting else whole


def start_summary_stream(events: DataFrame, summary_dir: str, checkpoint: str,
                         available_now: bool = True, include_tests: bool = False) -> StreamingQuery:
    """Run :func:`add_batch_to_summary` over a stream of stored events."""
    writer = (events.writeStream
              .foreachBatch(lambda df, bid: add_batch_to_summary(df, bid, summary_dir, include_tests))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def live_bucket_counts(events: DataFrame) -> DataFrame:
    """Streaming aggregate of countable events per bucket (update mode, no expiry)."""
    from tallyhook.functions.names import name_key, pick_first

    rows = events.filter(countable_filter())
    agg = rows.groupBy(F.col("mailing_id").alias("_k_mailing"), name_key("instance").alias("_k_instance"),
                       name_key("install_class").alias("_k_class"), F.col("event_type").alias("_k_event")).agg(
        F.count(F.lit(1)).alias("count"), F.min("dt_created").alias("dt_first"),
        F.max("dt_created").alias("dt_last"),
        pick_first("event_id", "instance", "install_class", "category").alias("_pick"))
    return agg


def start_live_view(events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep :func:`live_bucket_counts` current in the stream's own state, for :func:`live_view` to read.

    A micro-batch updates just the buckets that its events fall in.
    """
    writer = (live_bucket_counts(events).writeStream.outputMode("update").format("noop")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def live_view(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The live view's buckets in the summary's columns, read from the state of the last finished micro-batch."""
    state = spark.read.format("statestore").load(checkpoint)
    # The state names its fields after the aggregate functions, so they are renamed by position.
    key = F.col("key").cast("struct<mailing_id:bigint,instance:string,install_class:string,event:string>")
    value = F.col("value").cast("struct<count:bigint,dt_first:timestamp_ntz,dt_last:timestamp_ntz,"
                                "pick:struct<id:bigint,instance:string,install_class:string,category:string>>")
    return state.select(key.alias("k"), value.alias("v")).select(
        "k.mailing_id", "v.pick.instance", "v.pick.install_class", "k.event", "v.pick.category", "v.count", "v.dt_first", "v.dt_last")


def cutover_backfill(incoming: DataFrame, summary_dir: str, max_id: int,
                     include_tests: bool = False) -> None:
    """Seed a fresh summary with every countable row up to ``max_id``."""
    rows = incoming.filter(F.col("event_id") <= F.lit(int(max_id))).filter(countable_filter(include_tests))
    write_version(summarize_rows(rows, with_first_id=True), summary_dir, epoch=-1)


def summary_state(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The summary kept by a stream, in the summary's columns."""
    return _added_up(spark, summary_dir).select(*SUMMARY_COLUMNS)
