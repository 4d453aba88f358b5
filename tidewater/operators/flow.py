"""The way from order to goods receipt: which step follows which, how often and after how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import materialize
from tidewater.operators.bands import exact_percentiles
from tidewater.sources.star import Star


def process_steps(star: Star) -> DataFrame:
    """Steps of each known shipment: the order, its tracking events and its receipts.

    ``kind`` and ``number`` order steps of the same time. A shipment without an
    order has a row without a step.
    """
    orders = star.order_columns("order_date").withColumnRenamed("po_number", "po")
    ordered = star.shipment_columns("po_number").join(orders, F.col("po_number") == F.col("po"), "left").select(
        "shipment_id", F.col("order_date").cast("timestamp").alias("at"), F.lit(0).alias("kind"), F.lit("").alias("number"),
        F.when(F.col("order_date").isNotNull(), "ORDERED").alias("step"))
    events = star.table("fct_shipment_event", ["shipment_id", "event_type", "event_ts"]).select(
        "shipment_id", F.col("event_ts").alias("at"), F.lit(1).alias("kind"),
        F.lpad(F.col("event_id").cast("string"), 20, "0").alias("number"), F.col("event_type").alias("step"))
    receipts = star.table("fct_goods_receipt", ["shipment_id", "movement_type", "posted_at"]).where(
        "movement_type = '101' AND shipment_id IS NOT NULL").select(
        "shipment_id", F.col("posted_at").alias("at"), F.lit(2).alias("kind"), F.col("gr_number").alias("number"), F.lit("GOODS_RECEIPT").alias("step"))
    return ordered.unionByName(events).unionByName(receipts)


def transitions(star: Star) -> DataFrame:
    """Each step of a shipment with its next one and the hours between.

    The three tables meet in one shuffle by shipment. Events and receipts of
    unknown shipments fall out there, as their group has no shipment row.
    """
    group = Window.partitionBy("shipment_id")
    path = group.orderBy(F.col("at").asc_nulls_first(), "kind", "number")
    steps = process_steps(star).withColumns({
        "known": F.min("kind").over(group) == 0, "to_step": F.lead("step").over(path), "next_at": F.lead("at").over(path)})
    return steps.where("known AND step IS NOT NULL AND to_step IS NOT NULL").select(
        F.col("step").alias("from_step"), "to_step", "shipment_id",
        ((F.unix_micros("next_at") - F.unix_micros("at")) / 3.6e9).alias("hours"))


def process_flow(star: Star) -> DataFrame:
    """Per pair of steps that follow each other: transitions, shipments and mean, median and 90th percentile hours."""
    pair = ["from_step", "to_step"]
    moves = materialize(transitions(star))
    counts = moves.groupBy(*pair, "shipment_id").agg(F.count("*").alias("n"), F.sum("hours").alias("hours")).groupBy(*pair).agg(
        F.sum("n").alias("transitions"), F.count("*").alias("shipments"), (F.sum("hours") / F.sum("n")).alias("mean_hours"))
    return counts.join(exact_percentiles(moves, pair, "hours", {"median_hours": 0.5, "p90_hours": 0.9}), pair).select(
        *pair, "transitions", "shipments", "mean_hours", "median_hours", "p90_hours")
