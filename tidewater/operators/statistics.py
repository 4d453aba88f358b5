"""Delay and spend statistics per route and vendor that follow changes of shipments.

All figures are sums of whole numbers and decimals. A shipment that changes
takes its old values out of its groups and puts its new ones in, so a batch of
changes is a small table of differences, and the sum over all such tables
equals a full recount to the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.expressions import MONEY_SUM_TYPE
from tidewater.operators.features import sample_deviation

SUMS = ("shipments", "delays", "delay_sum", "delay_squares", "valued", "spend")

#: Most groups that are sent to every executor, at about a hundred bytes each.
BROADCAST_GROUPS = 200_000


def group_sums(shipments: DataFrame, orders: DataFrame, sign: Column | None = None) -> DataFrame:
    """Sums per route and per vendor (columns kind, key and SUMS), each shipment times its ``sign``.

    The shipments are summed per order and route first, so they are read once
    for both kinds of group and a hot order is a few rows from then on. A NULL
    route or vendor is a group.
    """
    sign = F.lit(1) if sign is None else sign
    days = F.col("delay_days").cast("long")
    per_order = shipments.groupBy("po_number", "route_id").agg(
        F.sum(sign).alias("shipments"), F.sum(F.when(days.isNotNull(), sign).otherwise(0)).alias("delays"),
        F.coalesce(F.sum(sign * days), F.lit(0)).alias("delay_sum"), F.coalesce(F.sum(sign * days * days), F.lit(0)).alias("delay_squares"))
    values = orders.select(F.col("po_number").alias("po"), "vendor_id", F.col("total_value").cast(MONEY_SUM_TYPE).alias("value"))
    worth = per_order.join(values, F.col("po_number") == F.col("po"), "left").withColumns({
        "valued": F.when(F.col("value").isNotNull(), F.col("shipments")).otherwise(0),
        "spend": F.coalesce(F.col("value") * F.col("shipments"), F.lit(0)).cast(MONEY_SUM_TYPE)})
    groups = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"), *SUMS) for kind, key in (("route", "route_id"), ("vendor", "vendor_id"))))
    return summed(worth.select(F.inline(groups)))


def summed(parts: DataFrame) -> DataFrame:
    """One row per group from tables of sums and differences; groups without any figure fall out."""
    sums = parts.groupBy("kind", "key").agg(*(F.sum(name).cast(MONEY_SUM_TYPE if name == "spend" else "long").alias(name) for name in SUMS))
    return sums.where(" OR ".join(f"{name} != 0" for name in SUMS))


def feature_statistics(sums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The figures per route and per vendor that the shipment features take from the sums."""
    routes = sums.where("kind = 'route'").select(
        F.col("key").alias("route_id"), F.col("delays").alias("route_n"), F.col("delay_sum").alias("route_sum"))
    vendors = sums.where("kind = 'vendor'").select(
        F.col("key").alias("vendor_id"), sample_deviation(F.col("delays"), F.col("delay_sum"), F.col("delay_squares")).alias("vendor_delay_std"),
        F.when(F.col("valued") != 0, F.col("spend").cast("double")).alias("vendor_total_spend"))
    if sums.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS:
        return F.broadcast(routes), F.broadcast(vendors)
    return routes, vendors


def changed_shipments(state: DataFrame, newest: DataFrame) -> DataFrame:
    """Old and new values of each shipment that a batch changes: route, order, delay and a sign of -1 or 1.

    ``newest`` has each shipment's newest change. One that the state has
    applied already, or an older one, gives no row.
    """
    values = ("po_number", "route_id", "delay_days")
    both = newest.alias("c").join(state.alias("t"), "shipment_id", "left").where(
        "t.last_change_seq IS NULL OR c.change_seq > t.last_change_seq")
    old = F.when(F.col("t.is_deleted") == F.lit(False), F.struct(*(F.col(f"t.{v}") for v in values), F.lit(-1).alias("sign")))
    new = F.when(F.col("c.change_type") != "DELETE", F.struct(*(F.col(f"c.{v}") for v in values), F.lit(1).alias("sign")))
    return both.select(F.explode(F.filter(F.array(old, new), lambda v: v.isNotNull())).alias("v")).select("v.*")
