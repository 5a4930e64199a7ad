"""Ingest jobs: landed webhook requests → stored events and their by-products.

``ingest_requests`` is the batch job: it writes accepted events, per-type
details, quarantined rejects, the unexpected-key audit and one status per
request under an output folder, each as a new committed version (a rerun
replaces its own output for readers and never deletes earlier files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.operators import ingest as ing
from tallyhook.operators.ids import assign_consecutive_ids, max_id
from tallyhook.schemas import DETAIL_COLUMNS, INCOMING_COLUMNS
from tallyhook.session import apply_job_settings, materialize, spread, spread_uneven, work_dir
from tallyhook.sources import requests as src
from tallyhook.sources.sinks import commit_all, read_versioned, write_version
from tallyhook.sources.tables import read_table


def number_accepted(cleaned: DataFrame, start: int) -> DataFrame:
    """Accepted events with ids ``start + 1 ...`` in (request_id, pos) order, plus details."""
    acc = ing.accepted_events(cleaned)
    return assign_consecutive_ids(acc, ["request_id", "pos"], start, id_col="event_id", stage_input=False)


def ingest_outputs(requests: DataFrame, start: int = 0, extra_keys: tuple[str, ...] = ()) -> dict:
    """All ingest results of ``requests`` as DataFrames (nothing written).

    Keys: events (incoming shape plus request_id, pos and detail columns),
    details, rejects, audit, statuses, dispositions.
    """
    # Written once: every output below reads it.  Payload maps are left out
    # (consumed by then), and bodies are kept only for unusable requests.
    cleaned_reqs = materialize(ing.cleaned_requests(spread(requests), extra_keys, keep=("raw", "unexpected")),
                               "ingest-cleaned")
    cleaned = ing.clean_events(cleaned_reqs=cleaned_reqs)
    events = number_accepted(cleaned, start)
    details = events.select("event_id", F.col("event_type").alias("detail_table"), *DETAIL_COLUMNS)
    return {
        "events": events,
        "details": details,
        "rejects": ing.reject_quarantine(cleaned_reqs),
        "audit": ing.audit_unexpected_keys(cleaned),
        "statuses": ing.batch_outcomes(cleaned_reqs),
        "dispositions": ing.event_dispositions(cleaned),
        "cleaned": cleaned,
    }


def ingest_requests(requests: DataFrame, out_dir: str, start: int = 0,
                    extra_keys: tuple[str, ...] = ()) -> dict[str, str]:
    """Run the batch ingest and commit every output under ``out_dir``; returns their paths.

    All outputs are written first and committed together.  ``extra_keys`` are
    custom webhook arguments, stored with each event as columns of their own.
    """
    from tallyhook.sources.tables import table_path

    out = ingest_outputs(requests, start, extra_keys)
    paths, pending = {}, []
    paths["incoming"] = write_version(out["events"].select(*INCOMING_COLUMNS, *extra_keys), table_path(out_dir, "incoming"),
                                      pending=pending)
    paths["event_details"] = write_version(out["details"], table_path(out_dir, "event_details"),
                                           partition_by=["detail_table"], pending=pending)
    paths["rejects"] = write_version(out["rejects"], table_path(out_dir, "rejects"), pending=pending)
    paths["audit"] = write_version(out["audit"], table_path(out_dir, "audit"), pending=pending)
    paths["statuses"] = write_version(out["statuses"], table_path(out_dir, "request_status"), pending=pending)
    commit_all(requests.sparkSession, pending)
    return paths


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, base_dir, "requests")


def _even_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The requests for work on each row where it is read: a large row group is shared by all cores."""
    return spread_uneven(_requests(spark, base_dir))


def _cleaned(spark: SparkSession, base_dir: str, *keep: str) -> DataFrame:
    """The cleaned events, with the parts of their payloads named by ``keep``."""
    return ing.clean_events(_even_requests(spark, base_dir), keep=keep)


def ingest_webhook_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest all requests with ids from 1 and return the stored events read back."""
    out_dir = work_dir(spark, "ingest")
    ingest_requests(_requests(spark, base_dir), out_dir, start=0)
    from tallyhook.sources.tables import table_path
    return read_versioned(spark, table_path(out_dir, "incoming")).select(*INCOMING_COLUMNS)


def read_json_batches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.read_json_batches(_even_requests(spark, base_dir))


def read_form_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.read_form_events(_even_requests(spark, base_dir))


def validate_event_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.validate_event_types(ing.typed_events(_even_requests(spark, base_dir)))


def project_allowed_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.project_allowed_keys(ing.typed_events(_even_requests(spark, base_dir)))


def flatten_multi_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.flatten_multi_values(_cleaned(spark, base_dir, "text", "kinds"))


def decode_payloads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.decode_payloads(_cleaned(spark, base_dir, "decoded"))


def apply_defaults_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.apply_defaults(ing.staged_events(_even_requests(spark, base_dir)))


def to_event_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.to_event_rows(ing.staged_events(_even_requests(spark, base_dir)))


def drop_unattributed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.drop_unattributed(ing.staged_events(_even_requests(spark, base_dir)))


def drop_non_bulk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.drop_non_bulk(ing.staged_events(_even_requests(spark, base_dir)))


def audit_unexpected_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.audit_unexpected_keys(_cleaned(spark, base_dir, "unexpected"))


def event_dispositions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.event_dispositions(_cleaned(spark, base_dir))


def _commit_and_read(spark: SparkSession, df: DataFrame, job: str, name: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    from tallyhook.sources.tables import table_path

    path = table_path(work_dir(spark, job), name)
    write_version(df, path, partition_by=partition_by)
    return read_versioned(spark, path).select(*df.columns)


def reject_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table, written and read back."""
    rows = ing.reject_quarantine(ing.cleaned_requests(_even_requests(spark, base_dir), keep=("raw",)))
    return _commit_and_read(spark, rows, "quarantine", "rejects")


def batch_outcomes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.batch_outcomes(ing.cleaned_requests(_even_requests(spark, base_dir), keep=()))


def route_event_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail rows of the accepted events, numbered as the batch ingest numbers them."""
    details = ingest_outputs(_requests(spark, base_dir), 0)["details"]
    # One table partitioned by type: each partition is one per-type detail table.
    return _commit_and_read(spark, details, "details", "event_details", partition_by=["detail_table"])


def assign_event_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids for accepted events continuing after every id already stored."""
    apply_job_settings(spark)
    start = max_id((read_table(spark, base_dir, "incoming"), "event_id"),
                   (read_table(spark, base_dir, "archive"), "event_id"),
                   (read_table(spark, base_dir, "legacy_events"), "id"))
    events = ingest_outputs(_requests(spark, base_dir), start)["events"]
    return events.select("request_id", "pos", "event_id")


def extend_event_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give the stored event table columns for custom arguments and notes, and add the requests' events to it.

    Returns the new columns of the events added; events stored before have null in them.
    """
    from tallyhook.operators.repair import DEFAULT_CUSTOM_ARGS, DEFAULT_EXTRA_COLUMNS
    from tallyhook.plans.store import add_columns, append_rows

    store_dir, columns = work_dir(spark, "extend-schema"), {**DEFAULT_CUSTOM_ARGS, **DEFAULT_EXTRA_COLUMNS}
    events = ingest_outputs(_requests(spark, base_dir), 0, tuple(DEFAULT_CUSTOM_ARGS))["events"]
    new = materialize(events.select(*INCOMING_COLUMNS, *[F.col(c).try_cast(t).alias(c) for c, t in DEFAULT_CUSTOM_ARGS.items()],
                                    *[F.lit(None).cast(t).alias(c) for c, t in DEFAULT_EXTRA_COLUMNS.items()]), "extended-events")
    stored = add_columns(read_table(spark, base_dir, "incoming"), store_dir, "incoming", columns)
    pending: list = []
    append_rows(stored, new, store_dir, "incoming", pending)
    commit_all(spark, pending)
    return (read_versioned(spark, f"{store_dir}/incoming.parquet").join(new.select("event_id"), "event_id", "left_semi")
            .select("event_id", *columns))
