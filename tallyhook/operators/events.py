"""Stored events with their per-type detail rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhook.schemas import DETAIL_COLUMNS, INCOMING_COLUMNS


def with_details(incoming: DataFrame, details: DataFrame) -> DataFrame:
    """Each stored event with the detail columns of its own type's detail row.

    A detail row attaches only when both the id and the event type match;
    rows of another type under the same id are ignored.  Repeated copies of
    one detail row are collapsed first (on the join keys, so the same hash
    partitioning serves both steps).
    """
    d = (details.dropDuplicates(["event_id", "event_type"])
         .select("event_id", "event_type", *DETAIL_COLUMNS))
    return incoming.select(*INCOMING_COLUMNS).join(d, ["event_id", "event_type"], "left").select(
        *INCOMING_COLUMNS, *DETAIL_COLUMNS)
