"""Reading the stored tables.

Every table is a Parquet dataset under one base folder, named after the table.
Readers return lazy DataFrames: Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.schemas import INCOMING_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream table ``name`` from.

    A table of several files is a folder, streamed whole; a single file is
    streamed from the folder around it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(base_dir, name), None
    return base_dir, f"{name}.parquet"


def scan_event_table(events: DataFrame, after_id: int = 0, id_col: str = "event_id") -> DataFrame:
    """Stored events with an id above ``after_id`` (the whole table for 0).

    The id bound is a plain comparison, so it reaches the Parquet scan as a
    pushed filter and skips row groups below the bound.
    """
    out = events.filter(F.col(id_col) > F.lit(int(after_id)))
    if id_col == "event_id" and all(c in events.columns for c in INCOMING_COLUMNS):
        out = out.select(*INCOMING_COLUMNS)
    return out
