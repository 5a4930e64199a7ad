"""Writing table states without ever overwriting what readers may be reading.

Parquet directories cannot be updated in place, so every write creates a new
*version* directory and then appends a small commit record.  Readers take the
newest committed version; a version without a commit record is invisible, so
a reader never sees half a write.  Nothing is ever deleted: superseded
versions can be expired by an operator outside these jobs.

Batch-partitioned tables (such as stored events written per micro-batch)
keep one version series per batch id; rewriting a batch id commits a new
version of that batch, replacing it for readers.

Tables that lose rows are kept in folders by month of processing or range of
event ids (:func:`folder_of`).  A change commits a *manifest* version, which lists
folders: those that lose no rows stay as they are, the others are written anew.
"""

from __future__ import annotations

import json
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"


class _Commit:
    """One commit record, kept in the name of an empty marker file."""

    def __init__(self, version: str, batch: int | None, epoch: int | None):
        self.version, self.batch, self.epoch = version, batch, epoch

    def file_name(self) -> str:
        b = "x" if self.batch is None else str(self.batch)
        e = "x" if self.epoch is None else str(self.epoch)
        return f"{self.version}.b{b}.e{e}.commit"

    @classmethod
    def parse(cls, name: str) -> "_Commit | None":
        parts = name.split(".")
        if len(parts) != 4 or parts[3] != "commit":
            return None
        b, e = parts[1][1:], parts[2][1:]
        return cls(parts[0], None if b == "x" else int(b), None if e == "x" else int(e))


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# A version id ending in this marker is a manifest: a list of folders,
# some kept from earlier versions, instead of a folder of its own.
_MANIFEST = "m"
# Event ids that share a folder.
FOLDER_IDS = 100_000_000
# Listed for data that no change has sorted into folders yet.
_UNSORTED = ""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _commit(spark: SparkSession, table_dir: str, version: str, batch: int | None,
            epoch: int | None = None) -> None:
    """Append the commit marker of ``version`` (never overwrites an existing file)."""
    name = _Commit(version, batch, epoch).file_name()
    fs, p = _hadoop_path(spark, f"{table_dir}/{_COMMITS}/{name}")
    fs.create(p, False).close()


def _commits(spark: SparkSession, table_dir: str) -> list[_Commit]:
    fs, p = _hadoop_path(spark, f"{table_dir}/{_COMMITS}")
    if not fs.exists(p):
        return []
    found = (_Commit.parse(st.getPath().getName()) for st in fs.listStatus(p))
    return [c for c in found if c is not None]


def commit_all(spark: SparkSession, pending: list[tuple[str, str, int | None]]) -> None:
    """Commit versions written earlier with a ``pending`` list, all together.

    Jobs that change several tables write every table's data first and only
    then commit, so a failure before this point leaves every table as it was.
    """
    for table_dir, version, epoch in pending:
        _commit(spark, table_dir, version, None, epoch)


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  epoch: int | None = None, pending: list | None = None) -> str:
    """Write ``df`` as the new version of ``table_dir``; returns the version path.

    ``epoch`` tags the version with the stream micro-batch that produced it,
    in the same commit record, so a replayed micro-batch can be recognised.
    With a ``pending`` list the version is written but not committed; it is
    added to the list for :func:`commit_all`.
    """
    spark = df.sparkSession
    version = _new_version()
    path = f"{table_dir}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if pending is not None:
        pending.append((table_dir, version, epoch))
    else:
        _commit(spark, table_dir, version, None, epoch)
    return path


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> str:
    """Write ``df`` as batch ``batch_id`` of ``table_dir``; a rewrite replaces the batch."""
    spark = df.sparkSession
    version = _new_version()
    path = f"{table_dir}/batch={int(batch_id)}/{version}"
    df.write.mode("errorifexists").parquet(path)
    _commit(spark, table_dir, version, int(batch_id))
    return path


def committed_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Batch id → path of its newest committed version."""
    latest: dict[int, str] = {}
    for row in _commits(spark, table_dir):
        if row.batch is None:
            continue
        if row.batch not in latest or row.version > latest[row.batch]:
            latest[row.batch] = row.version
    return {b: f"{table_dir}/batch={b}/{v}" for b, v in latest.items()}


def open_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Paths of the batches that the newest whole-table version does not hold."""
    held = last_epoch(spark, table_dir)
    return {b: path for b, path in committed_batches(spark, table_dir).items() if held is None or b > held}


def last_epoch(spark: SparkSession, table_dir: str) -> int | None:
    """Greatest micro-batch id committed into a whole-table versioned table."""
    epochs = [r.epoch for r in _commits(spark, table_dir) if r.epoch is not None]
    return max(epochs) if epochs else None


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed whole-table version, or None."""
    versions = [r.version for r in _commits(spark, table_dir) if r.batch is None]
    return f"{table_dir}/{max(versions)}" if versions else None


def folder_of(columns: list[str]) -> Column:
    """Name of the folder that a row belongs to: the month it was processed in, or else its range of event ids."""
    if "dt_processed" in columns:
        name = F.date_format("dt_processed", "yyyy-MM")
    elif "event_id" in columns:
        name = F.floor(F.col("event_id") / F.lit(FOLDER_IDS)).cast("string")
    else:
        name = F.lit(None).cast("string")
    return F.coalesce(name, F.lit("none"))


def _listed(spark: SparkSession, table_dir: str) -> tuple[list[tuple[str, str]], T.StructType | None]:
    """Folders (name, path) of the newest whole version and all later batches, and the schema if one is recorded."""
    batches, whole = open_batches(spark, table_dir), latest_version(spark, table_dir)
    folders, schema = [(_UNSORTED, batches[b]) for b in sorted(batches)], None
    if whole is not None and whole.endswith(_MANIFEST):
        version = whole.rsplit("/", 1)[1]
        lines = [r.value for r in spark.read.text(f"{table_dir}/_manifests/{version}.txt").collect()]
        folders += [tuple(line.split("\t", 1)) for line in lines if not line.startswith("{")]
        schema = T.StructType.fromJson(json.loads(next(line for line in lines if line.startswith("{"))))
    elif whole is not None:
        folders.append((_UNSORTED, whole))
    return folders, schema


def _read_folders(spark: SparkSession, folders: list[tuple[str, str]], schema: T.StructType | None) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(*(path for _, path in folders))


def read_versioned(spark: SparkSession, table_dir: str, schema: T.StructType | None = None,
                   months: tuple[str, str] | None = None) -> DataFrame:
    """Current state of a versioned table: the newest whole version and all later batches.

    Columns that a table has gained are null in files written before.  With ``months``
    (first and last, as yyyy-MM) folders of other months are left out.
    """
    folders, recorded = _listed(spark, table_dir)
    schema = schema or recorded
    if not folders and schema is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return _read_folders(spark, _in_months(folders, months), schema)


def _in_months(folders: list[tuple[str, str]], months: tuple[str, str] | None) -> list[tuple[str, str]]:
    return [f for f in folders if months is None or f[0] == _UNSORTED or months[0] <= f[0] <= months[1]]


def table_folders(table: DataFrame, table_dir: str) -> list[tuple[str, str]]:
    """Folders of a stored table; before its first version, where ``table``, the given one of that name, lies."""
    folders, recorded = _listed(table.sparkSession, table_dir)
    if folders or recorded is not None:
        return folders
    name, row = "/" + table_dir.rsplit("/", 1)[1], table.select(F.input_file_name()).first()
    if row is None:
        return []
    # The scan gives file names as encoded URIs; readers take plain paths.
    path = unquote(row[0])
    return [(_UNSORTED, path[:path.rindex(name) + len(name)])]


def write_manifest_version(spark: SparkSession, table_dir: str, folders: list[tuple[str, str]], schema: T.StructType,
                           pending: list | None = None) -> str:
    """Commit a version made of existing folders (listed with the table's schema, not copied)."""
    version = _new_version() + _MANIFEST
    fs, p = _hadoop_path(spark, f"{table_dir}/_manifests/{version}.txt")
    out = fs.create(p, False)
    out.write(bytearray("\n".join([schema.json(), *map("\t".join, folders)]).encode("utf-8")))
    out.close()
    # The folders include those of all batches so far.
    epoch = max(committed_batches(spark, table_dir), default=None)
    if pending is not None:
        pending.append((table_dir, version, epoch))
    else:
        _commit(spark, table_dir, version, None, epoch)
    return f"{table_dir}/{version}"


def _write_folders(rows: DataFrame, table_dir: str) -> list[tuple[str, str]]:
    """Write rows into new folders by :func:`folder_of`; a folder of many rows takes several files."""
    path = f"{table_dir}/{_new_version()}"
    (rows.withColumn("_folder", folder_of(rows.columns)).hint("rebalance", "_folder")
     .write.mode("errorifexists").partitionBy("_folder").parquet(path))
    fs, p = _hadoop_path(rows.sparkSession, path)
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return [(name.split("=", 1)[1], f"{path}/{name}") for name in sorted(names)]


def rewrite_folders(table: DataFrame, table_dir: str, drop: Column | None = None, months: tuple[str, str] | None = None,
                    drop_keys: DataFrame | None = None, on: list[str] | None = None,
                    add: DataFrame | None = None, pending: list | None = None) -> tuple[DataFrame, DataFrame]:
    """Commit a table without some rows and with others, rewriting only the folders that lose rows.

    ``table`` is the current state of the table at ``table_dir``, or the given table it
    starts from.  Rows to remove are given by ``drop``, a condition on them (null keeps the
    row) that only holds within ``months``, or by ``drop_keys``, key values matched on ``on``.
    Only folders that may hold such rows are searched: those of the months, or of the
    keys' id ranges.  ``add`` (same columns) is committed in the same version.

    Data not yet sorted into folders is sorted by the first change that removes rows.
    Only names of folders reach the driver.  Returns the new state and the removed rows.
    """
    spark, schema, folder = table.sparkSession, table.schema, folder_of(table.columns)
    folders = table_folders(table, table_dir)
    searched, removed = [], spark.createDataFrame([], schema)
    if drop_keys is not None:
        keys = drop_keys.select(*on).distinct()
        searched = folders
        if "dt_processed" not in table.columns and "event_id" in on:
            near = {r[0] for r in keys.select(folder).distinct().collect()} | {_UNSORTED}
            searched = [f for f in folders if f[0] in near]
    elif drop is not None:
        searched = _in_months(folders, months)

    def matching(df: DataFrame) -> DataFrame:
        return df.filter(drop) if drop_keys is None else df.join(keys, on, "left_semi").select(*table.columns)

    def others(df: DataFrame) -> DataFrame:
        return df.filter(~F.coalesce(drop, F.lit(False))) if drop_keys is None else df.join(keys, on, "left_anti").select(*table.columns)

    hit = []
    if searched:
        names = {r[0] for r in matching(_read_folders(spark, searched, schema)).select(folder).distinct().collect()}
        hit = [f for f in searched if names and (f[0] in names or f[0] == _UNSORTED)]
    kept = [f for f in folders if f not in hit]
    if hit:
        before = _read_folders(spark, hit, schema)
        removed = matching(before)
        kept += _write_folders(others(before), table_dir)
    if add is not None:
        kept += _write_folders(add.select(*table.columns), table_dir)
    write_manifest_version(spark, table_dir, kept, schema, pending)
    return _read_folders(spark, kept, schema), removed


# Header of the exported report, in column order: tenant, mailing id, submission date, mailing
# name, then the nine counts (processed, delivered, dropped, deferred, bounce, open, click,
# spamreport, unsubscribe).
REPORT_CSV_HEADER = (
    "Senator Name", "Mailing ID", "Submission Date", "Mailer Name", "Processed", "Delivered",
    "Dropped", "Deferred", "Bounced", "Opened", "Clicked", "Spamreps", "Unsubs",
)
# Default labels of the total rows (overridable per export).
REPORT_LABELS = {"all_mailings": "All Mailings", "all_instances": "All Selected Senators",
                 "grand_total": "Grand Total"}


def export_report_csv(report: DataFrame, path: str, labels: dict | None = None) -> DataFrame:
    """Write a mailing report as CSV with a header and 13 columns.

    Columns: tenant, mailing id, submission date (MM-dd-yy), category and the
    nine counts.  Instance totals are labelled in the category column, the
    grand total in the tenant and mailing id columns.  A long report takes
    several files, each with the header, whose names sort in display order.  An
    empty report writes nothing.  Returns the exported rows in display order.
    """
    from tallyhook.operators.report import order_report
    from tallyhook.schemas import REPORT_EVENTS

    lab = {**REPORT_LABELS, **(labels or {})}
    headers = dict(zip(("instance", "mailing_id", "date", "category") + REPORT_EVENTS, REPORT_CSV_HEADER))
    level = F.col("level")
    rows = order_report(report).select(
        "row_pos",
        F.when(level == 3, F.lit(lab["all_instances"])).otherwise(F.col("instance")).alias(headers["instance"]),
        F.when(level == 3, F.lit(lab["grand_total"])).otherwise(F.col("mailing_id").cast("string")).alias(headers["mailing_id"]),
        F.date_format("submitted_at", "MM-dd-yy").alias(headers["date"]),
        F.when(level == 0, F.col("category")).otherwise(F.lit(lab["all_mailings"])).alias(headers["category"]),
        *[F.col(t).alias(headers[t]) for t in REPORT_EVENTS])
    out = rows.orderBy("row_pos").drop("row_pos")
    if out.limit(1).count() == 0:
        return out
    out.write.mode("errorifexists").option("header", True).option("emptyValue", "").option("escape", '"').csv(path)
    return out
