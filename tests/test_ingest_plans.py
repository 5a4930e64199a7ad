"""The ingest views parse every request body once, and storing events uses all cores."""

import pytest
from pyspark.sql import functions as F

from tallyhook.operators import ingest as ing
from tallyhook.plans import ingestion
from tallyhook.session import spread
from tallyhook.sources.tables import read_table

VIEWS = [
    "decode_payloads",
    "apply_defaults",
    "drop_non_bulk",
    "event_dispositions",
    "drop_unattributed",
    "to_event_rows",
    "validate_event_types",
    "project_allowed_keys",
    "flatten_multi_values",
    "read_json_batches",
    "audit_unexpected_keys",
]


def parses(df):
    """How often the plan of ``df`` cuts a body into its events."""
    return df._jdf.queryExecution().executedPlan().toString().count("regexp_extract_all")


@pytest.mark.parametrize("view", VIEWS)
def test_view_parses_bodies_once(spark, sf0001, view):
    assert parses(getattr(ingestion, f"{view}_job")(spark, sf0001)) == 1


def test_quarantine_parses_bodies_once(spark, sf0001):
    assert parses(ing.reject_quarantine(ing.cleaned_requests(read_table(spark, sf0001, "requests")))) == 1


def test_rows_of_one_row_group_are_dealt_out(spark, tmp_path):
    spark.range(1000).coalesce(1).write.parquet(f"{tmp_path}/rows")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        rows = spread(spark.read.parquet(f"{tmp_path}/rows"), 4)
        assert rows.select(F.spark_partition_id()).distinct().count() >= 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.fixture(scope="module")
def one_row_group(spark, tmp_path_factory):
    """A table of 3,000 made-up form requests in a single row group."""
    folder = str(tmp_path_factory.mktemp("one-row-group"))
    rows = spark.range(3000).select(
        F.col("id").alias("request_id"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("received_at"), F.lit("POST").alias("method"),
        F.lit("application/x-www-form-urlencoded").alias("content_type"), F.lit("event=open&instance=a&mailing_id=1").alias("body"),
        F.lit(None).cast("string").alias("query_string"))
    rows.coalesce(1).write.parquet(f"{folder}/requests.parquet")
    return folder


@pytest.mark.parametrize("view", ["event_dispositions", "apply_defaults", "drop_non_bulk", "drop_unattributed",
                                  "to_event_rows", "validate_event_types", "project_allowed_keys", "audit_unexpected_keys"])
def test_large_row_group_is_shared_by_all_cores(spark, one_row_group, view):
    rows = getattr(ingestion, f"{view}_job")(spark, one_row_group)
    assert rows.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism > 1


@pytest.mark.parametrize("view", ["apply_defaults", "drop_non_bulk", "drop_unattributed", "to_event_rows",
                                  "validate_event_types", "project_allowed_keys", "audit_unexpected_keys"])
def test_view_does_not_cut_out_raw_events(spark, sf0001, view):
    """Only the quarantine shows the text of an event as it was received."""
    assert "array_join" not in getattr(ingestion, f"{view}_job")(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    kept = ing.reject_quarantine(ing.cleaned_requests(read_table(spark, sf0001, "requests")))
    assert "array_join" in kept._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("view, unused", [
    ("drop_non_bulk", ["smtp_id", "is_test_b"]),
    ("drop_unattributed", ["smtp_id", "is_test_b"]),
    ("to_event_rows", ["smtp_id"]),
    ("validate_event_types", ["map_values", "is_test_b"]),
    ("project_allowed_keys", ["map_values", "is_test_b"]),
    ("audit_unexpected_keys", ["spans"]),
])
def test_view_computes_only_its_own_stages(spark, sf0001, view, unused):
    plan = getattr(ingestion, f"{view}_job")(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [name for name in unused if name in plan]
