"""A work queue of default actions for urgent shipments that nobody has acted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.action_log import LOG_COLUMNS
from tidewater.operators.decisions import ACTION_CATALOG, recommendation_id_col, with_priority
from tidewater.operators.features import priority_inputs
from tidewater.sources.star import Star

# Kind of action that the default action of each queued tier stands for.
ACTION_TYPES = {"CRITICAL": "EXPEDITE", "HIGH": "SPLIT_SOURCE"}

QUEUE_ID = r"^(QUE-[0-9A-F]{32})-(\d{1,9})$"


def _taken_ids(log: DataFrame) -> DataFrame:
    """Queue ids that the log holds: their fixed part and the largest number after it."""
    ids = log.where(F.col("action_id").rlike(QUEUE_ID)).select(
        F.regexp_extract("action_id", QUEUE_ID, 1).alias("base"), F.regexp_extract("action_id", QUEUE_ID, 2).cast("long").alias("number"))
    return ids.groupBy("base").agg(F.max("number").alias("number"))


def pending_actions(star: Star, log: DataFrame) -> DataFrame:
    """One PENDING log row per undelivered CRITICAL or HIGH shipment without a row in the log.

    The action id comes from the shipment id, so the same shipment gets the
    same id in every run until the log holds it; then the number at its end
    goes up. The shipments are filtered before they meet any other table.
    """
    open_ = star.shipment_columns("actual_delivery_date").where("actual_delivery_date IS NULL").select("shipment_id")
    acted = log.select("shipment_id").where("shipment_id IS NOT NULL").distinct()
    labels = {t: label for t, position, _, label in ACTION_CATALOG if position == 1}
    tier = F.col("priority")

    def by_tier(values: dict[str, str]):
        return F.when(tier == "CRITICAL", values["CRITICAL"]).otherwise(values["HIGH"])

    urgent = with_priority(priority_inputs(star)).where(tier.isin(*ACTION_TYPES))
    queued = urgent.join(open_, "shipment_id", "left_semi").join(acted, "shipment_id", "left_anti").withColumn(
        "base", F.concat(F.lit("QUE-"), F.upper(F.substring(F.sha2("shipment_id", 256), 1, 32))))
    text = F.lit(None).cast("string")
    return queued.join(_taken_ids(log), "base", "left").select(
        F.concat("base", F.lit("-"), F.coalesce(F.col("number"), F.lit(0)) + 1).alias("action_id"),
        recommendation_id_col(F.col("shipment_id")).alias("recommendation_id"), "shipment_id", "po_number",
        by_tier(ACTION_TYPES).alias("action_type"), by_tier(labels).alias("action_label"),
        F.current_user().alias("executed_by"), F.current_timestamp().alias("executed_at"), text.alias("notes"),
        F.lit(None).cast("double").alias("cost_impact"), "priority", F.lit("PENDING").alias("status"), text.alias("outcome"),
    ).select(*LOG_COLUMNS)
