"""Consecutive ids in a global order, without a single-task window.

A global ``row_number()`` would pull every row into one task.  Instead rows
are range-partitioned on the order key and sorted within each partition; the
partition number and position inside it are frozen by writing the rows once
to the shared checkpoint folder.  Per-partition counts (one row per partition, a
size bounded by the partition count) give each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhook.session import materialize


def max_id(*columns: tuple[DataFrame, str]) -> int:
    """Greatest id over the given (table, column) pairs; 0 when all are empty."""
    best = 0
    for df, col in columns:
        value = df.agg(F.max(col)).first()[0]
        if value is not None and value > best:
            best = int(value)
    return best


def assign_consecutive_ids(df: DataFrame, order: Sequence[str | Column], start: int | Column,
                           id_col: str = "event_id", partitions: int | None = None,
                           stage_input: bool = True) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` with no gaps.

    ``order`` must identify rows uniquely for the numbering to be
    deterministic.  ``start`` may be a literal or a constant column.
    Range partitioning samples its input before the shuffle; with
    ``stage_input`` the input is written once first, so an expensive
    upstream plan is not computed twice (pass False when the input is a
    cheap projection of already-written data).  There are as many ranges as
    the written rows have splits, and at least ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    base = F.lit(start) if not isinstance(start, Column) else start
    if stage_input:
        df = materialize(df, "ids-input")
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    part = F.spark_partition_id().cast("long")
    tagged = materialize(
        ranged.withColumn("_id_part", part)
        .withColumn("_id_row", F.monotonically_increasing_id() - F.shiftleft(part, 33)),
        "ids")
    counts = tagged.groupBy("_id_part").agg(F.count(F.lit(1)).alias("_id_n"))
    before = Window.orderBy("_id_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_id_part", F.coalesce(F.sum("_id_n").over(before), F.lit(0)).alias("_id_off"))
    out = tagged.join(F.broadcast(offsets), "_id_part").withColumn(
        id_col, (base + F.col("_id_off") + F.col("_id_row") + F.lit(1)).cast("bigint"))
    return out.drop("_id_part", "_id_row", "_id_off")
