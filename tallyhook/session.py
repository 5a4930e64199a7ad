"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# SQL settings every job needs: zoneless UTC arithmetic, adaptive execution and
# last-wins handling of keys repeated inside one JSON object or form body (also
# when nested values are read as variants).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL options the jobs depend on; returns the session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "tallyhook",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session for running the jobs outside a managed cluster."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor.  When the context has no
    checkpoint folder yet, the configured one is installed.  Without any
    configured folder a cluster job refuses to run rather than fall back to a
    machine-local path; only a single-JVM local session gets a scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured and sc.master.startswith("local"):
        # A single-JVM session: its executors share this machine, so a local
        # scratch folder is visible to all of them.
        import tempfile
        configured = tempfile.mkdtemp(prefix="tallyhook-checkpoints-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                           "checkpoints and intermediate tables")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tallyhook-work/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and computes the plan exactly once, which a
    checkpoint of an unpersisted plan would not.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Within this context Spark removes each query's shuffle files when the query ends.

    Otherwise they stay until the driver collects its garbage, and those of a job
    that runs many queries in a row fill the disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def spread(df, min_partitions: int | None = None):
    """Deal the rows of ``df`` over all cores of the cluster.

    Per-row work such as request parsing is CPU-heavy.  However many splits a
    scan has, each row group of a file is read by one task, so a few large row
    groups would otherwise leave most cores idle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(want, df.rdd.getNumPartitions()), *df.columns)


def spread_uneven(df, few_rows: int = 2_000):
    """``df``, dealt over all cores if one task would otherwise read much more than its share.

    For stored tables, whose rows are counted per task from the files' metadata.
    Up to ``few_rows`` rows in a task are not worth a shuffle.
    """
    largest, total = df.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    uneven = (largest or 0) > few_rows and largest * cores > 1.25 * total
    return spread(df) if uneven else df
