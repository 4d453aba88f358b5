"""Carrier tracking: the latest event of every tracked shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_tracking_event(events: DataFrame) -> DataFrame:
    """Per shipment: the event with the greatest (event_ts, event_id), counts, last arrival.

    ``events`` must hold one row per event_id. All three results are partial
    aggregates, so a shipment with a long event history is combined map-side.
    """
    latest = F.struct("event_id", "event_type", "event_ts", "location")
    return events.groupBy("shipment_id").agg(
        F.max_by(latest, F.struct("event_ts", "event_id")).alias("e"),
        F.count("*").alias("event_count"),
        F.max("received_at").alias("last_received_at"),
    ).select(
        "shipment_id", "e.event_id", "e.event_type", "e.event_ts", "e.location",
        "event_count", "last_received_at",
    )
