"""Per-shipment feature matrix: the star join and the delay features.

One row per distinct shipment. Group statistics (route mean delay, vendor
delay spread, vendor spend) are built as keyed aggregates and joined back by
key instead of window functions: the aggregate combines map-side, so the
blanket order that carries a tenth of all shipments never lands whole in one
task, and the aggregated side has one row per route or vendor only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.expressions import as_date, money_sum
from tidewater.sources.star import Star

# The nine model inputs, in the order the models take them.
MODEL_INPUTS = (
    "vendor_historical_otd",
    "route_avg_delay",
    "material_criticality_score",
    "seasonal_risk_factor",
    "vendor_lead_time_variance",
    "days_since_order",
    "expected_transit_duration",
    "vendor_spend_concentration",
    "carrier_reliability_for_route",
)

# Fixed fallbacks used when a feature has no data behind it.
DEFAULT_VENDOR_OTD = 0.85
DEFAULT_ROUTE_DELAY = 2.5
DEFAULT_DELAY_SPREAD = 1.2
DEFAULT_ORDER_AGE = 10.0
DEFAULT_TRANSIT_DAYS = 14.0
DEFAULT_SPEND_SHARE = 0.05
DEFAULT_CARRIER_RELIABILITY = 0.88
DEFAULT_BUFFER_DAYS = 10.0

SHIPMENT_BASE_COLUMNS = (
    "po_number", "route_id", "carrier_id", "transport_mode", "ship_date", "original_eta",
    "revised_eta", "actual_delivery_date", "delay_days", "delay_reason", "shipment_status",
)

BASE_COLUMNS = (
    "shipment_id", "po_number", "vendor_id", "vendor_name", "material_id",
    "material_desc", "criticality", "safety_stock_days", "plant_id", "plant_name",
    "carrier_id", "carrier_name", "route_id", "transport_mode", "ship_date",
    "original_eta", "revised_eta", "actual_delivery_date", "delay_days",
    "delay_reason", "shipment_status", "order_date", "quantity", "unit_price",
    "total_value", "currency", "on_time_delivery_pct", "vendor_risk_score",
    "vendor_avg_lead_time", "route_risk_factor", "carrier_reliability_score",
)

FEATURE_COLUMNS = (
    "shipment_id", "delay_days", "is_delayed", "vendor_historical_otd",
    "route_avg_delay", "material_criticality_score", "ship_month",
    "seasonal_risk_factor", "vendor_lead_time_variance", "days_since_order",
    "expected_transit_duration", "vendor_total_spend", "overall_total_spend",
    "vendor_spend_concentration", "carrier_reliability_for_route", "buffer_stock",
)


def base_matrix(star: Star) -> DataFrame:
    """Shipments left-joined to order, vendor, material, plant, route and carrier."""
    s = star.shipment_columns(*SHIPMENT_BASE_COLUMNS).alias("s")
    o = star.order_columns(
        "vendor_id", "material_id", "plant_id", "order_date", "quantity", "unit_price", "total_value", "currency"
    ).alias("o")
    v = star.vendors.alias("v")
    m = star.materials.alias("m")
    p = star.plants.alias("p")
    r = star.routes.alias("r")
    c = star.carriers.alias("c")
    joined = (
        s.join(o, F.col("s.po_number") == F.col("o.po_number"), "left")
        .join(v, F.col("o.vendor_id") == F.col("v.vendor_id"), "left")
        .join(m, F.col("o.material_id") == F.col("m.material_id"), "left")
        .join(p, F.col("o.plant_id") == F.col("p.plant_id"), "left")
        .join(r, F.col("s.route_id") == F.col("r.route_id"), "left")
        .join(c, F.col("s.carrier_id") == F.col("c.carrier_id"), "left")
    )
    return joined.select(
        "s.shipment_id", "s.po_number", "o.vendor_id", "v.vendor_name", "o.material_id",
        "m.material_desc", "m.criticality", "m.safety_stock_days", "o.plant_id",
        "p.plant_name", "s.carrier_id", "c.carrier_name", "s.route_id", "s.transport_mode",
        "s.ship_date", "s.original_eta", "s.revised_eta", "s.actual_delivery_date",
        F.col("s.delay_days").cast("double").alias("delay_days"), "s.delay_reason",
        "s.shipment_status", "o.order_date", "o.quantity", "o.unit_price", "o.total_value",
        "o.currency", "v.on_time_delivery_pct",
        F.col("v.risk_score").alias("vendor_risk_score"),
        F.col("v.avg_lead_time_days").alias("vendor_avg_lead_time"),
        F.col("r.risk_factor").alias("route_risk_factor"),
        F.col("c.reliability_score").alias("carrier_reliability_score"),
    )


# ---------------------------------------------------------------- row-local rules

def delay_flag_col(delay_days: Column) -> Column:
    return F.when(F.coalesce(delay_days, F.lit(0)) > 0, 1).otherwise(0).cast("int")


def vendor_otd_col(on_time_pct: Column) -> Column:
    return F.coalesce(on_time_pct / 100.0, F.lit(DEFAULT_VENDOR_OTD))


def criticality_score_col(criticality: Column) -> Column:
    """HIGH 3, MEDIUM 2, anything else 1; letter case is ignored, blanks are not."""
    u = F.upper(criticality)
    return F.when(u == "HIGH", 3.0).when(u == "MEDIUM", 2.0).otherwise(1.0)


def ship_month_col(ship_date: Column, order_date: Column) -> Column:
    return F.month(F.coalesce(ship_date, order_date))


def seasonal_factor_col(month: Column) -> Column:
    return (
        F.when(month.isin(11, 12, 1), 1.5).when(month.isin(7, 8), 1.2).otherwise(1.0)
    )


def order_age_col(order_date: Column, as_of: str | dt.date | Column | None) -> Column:
    return F.coalesce(
        F.datediff(as_date(as_of), order_date).cast("double"), F.lit(DEFAULT_ORDER_AGE)
    )


def transit_days_col(ship_date: Column, original_eta: Column) -> Column:
    return F.coalesce(
        F.datediff(original_eta, ship_date).cast("double"), F.lit(DEFAULT_TRANSIT_DAYS)
    )


def carrier_reliability_col(score: Column) -> Column:
    return F.coalesce(score, F.lit(DEFAULT_CARRIER_RELIABILITY))


def buffer_stock_col(safety_stock_days: Column) -> Column:
    return F.coalesce(safety_stock_days.cast("double"), F.lit(DEFAULT_BUFFER_DAYS))


# ---------------------------------------------------------------- group statistics

def route_delay_stats(star: Star) -> DataFrame:
    """Per route (NULL route one group): count and sum of recorded delays."""
    return star.shipment_columns("route_id", "delay_days").groupBy("route_id").agg(
        F.count("delay_days").alias("route_n"),
        F.sum("delay_days").alias("route_sum"),
    )


def _order_shipment_stats(star: Star) -> DataFrame:
    """Per order number: shipments, and count / sum / sum of squares of delays."""
    d = F.col("delay_days").cast("long")
    return star.shipment_columns("po_number", "delay_days").groupBy("po_number").agg(
        F.count("*").alias("n_ship"),
        F.count(d).alias("n_delay"),
        F.sum(d).alias("sum_delay"),
        F.sum(d * d).alias("sum_sq_delay"),
    )


def sample_deviation(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from exact integer sums: sqrt((n*squares - total^2) / (n (n-1)))."""
    n_, total_, squares_ = (c.cast("decimal(38,0)") for c in (n, total, squares))
    num = n_ * squares_ - total_ * total_
    return F.sqrt(F.when(n >= 2, num.cast("double") / (n.cast("double") * (n - 1).cast("double"))))


def vendor_delay_stats(star: Star) -> DataFrame:
    """Per order vendor (NULL vendor and unmatched orders one group).

    Sums are pre-aggregated per order first, so the shuffle to the vendor
    carries one row per order rather than one per shipment.
    """
    per_order = _order_shipment_stats(star).alias("a")
    o = star.order_columns("po_number", "vendor_id", "total_value").alias("o")
    keyed = per_order.join(o, F.col("a.po_number") == F.col("o.po_number"), "left")
    return keyed.groupBy(F.col("o.vendor_id").alias("vendor_id")).agg(
        sample_deviation(F.sum("n_delay"), F.sum("sum_delay"), F.sum("sum_sq_delay")).alias("vendor_delay_std"),
        money_sum(F.col("o.total_value").cast("decimal(38,6)") * F.col("a.n_ship")).alias(
            "vendor_total_spend"
        ),
    )


def overall_spend(vendor_stats: DataFrame) -> Column:
    """Total order value over all shipment rows, as a scalar subquery.

    The vendor groups (NULL vendor included) cover every shipment row, so the
    total is the sum of the vendor totals and reuses that aggregate.
    """
    return vendor_stats.select(money_sum("vendor_total_spend")).scalar()


def _attach(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where NULL keys match each other (one NULL group)."""
    r = right.withColumnRenamed(key, "_k")
    return left.join(r, left[key].eqNullSafe(r["_k"]), "left").drop("_k")


def with_route_avg(df: DataFrame, stats: DataFrame) -> DataFrame:
    out = _attach(df, stats, "route_id")
    mean = F.try_divide(F.col("route_sum").cast("double"), F.col("route_n").cast("double"))
    return out.withColumn("route_avg_delay", F.coalesce(mean, F.lit(DEFAULT_ROUTE_DELAY))).drop(
        "route_n", "route_sum"
    )


def with_route_avg_loo(df: DataFrame, stats: DataFrame, own_delay: str = "delay_days") -> DataFrame:
    """Route mean over the other shipments of the route (the row's own delay left out)."""
    out = _attach(df, stats, "route_id")
    own = F.col(own_delay)
    n = F.col("route_n") - F.when(own.isNotNull(), 1).otherwise(0)
    s = F.col("route_sum").cast("double") - F.coalesce(own.cast("double"), F.lit(0.0))
    mean = F.when(n > 0, s / n.cast("double"))
    return out.withColumn(
        "route_avg_delay_loo", F.coalesce(mean, F.lit(DEFAULT_ROUTE_DELAY))
    ).drop("route_n", "route_sum")


# ---------------------------------------------------------------- the feature table

def build_features(
    star: Star,
    as_of: str | dt.date | Column | None = None,
    leave_one_out: bool = False,
    keep_base: bool = False,
    statistics: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """The per-shipment feature table.

    ``as_of`` fixes the day order ages are measured to (today when omitted).
    ``leave_one_out`` replaces the route mean by the mean over the other
    shipments of the route, so the feature does not contain the row's label.
    ``keep_base`` keeps the 31 star-join columns beside the features.
    ``statistics`` gives the figures per route and per vendor where they are
    kept already (see :mod:`tidewater.operators.statistics`).
    """
    base = base_matrix(star)
    route_stats, vendor_stats = statistics or (route_delay_stats(star), vendor_delay_stats(star))
    routed = (
        with_route_avg_loo(base, route_stats).withColumnRenamed(
            "route_avg_delay_loo", "route_avg_delay"
        )
        if leave_one_out
        else with_route_avg(base, route_stats)
    )
    vendored = _attach(routed, vendor_stats, "vendor_id")
    month = ship_month_col(F.col("ship_date"), F.col("order_date"))
    feats = vendored.withColumns(
        {
            "is_delayed": delay_flag_col(F.col("delay_days")),
            "vendor_historical_otd": vendor_otd_col(F.col("on_time_delivery_pct")),
            "material_criticality_score": criticality_score_col(F.col("criticality")),
            "ship_month": month,
            "seasonal_risk_factor": seasonal_factor_col(month),
            "vendor_lead_time_variance": F.coalesce(
                F.col("vendor_delay_std"), F.lit(DEFAULT_DELAY_SPREAD)
            ),
            "days_since_order": order_age_col(F.col("order_date"), as_of),
            "expected_transit_duration": transit_days_col(
                F.col("ship_date"), F.col("original_eta")
            ),
            "overall_total_spend": overall_spend(vendor_stats),
            "carrier_reliability_for_route": carrier_reliability_col(
                F.col("carrier_reliability_score")
            ),
            "buffer_stock": buffer_stock_col(F.col("safety_stock_days")),
        }
    ).withColumns(
        {
            "vendor_spend_concentration": F.coalesce(
                F.try_divide(F.col("vendor_total_spend"), F.col("overall_total_spend")),
                F.lit(DEFAULT_SPEND_SHARE),
            ),
            # Group statistics above saw the raw delays; the table holds 0 for unknown.
            "delay_days": F.coalesce(F.col("delay_days"), F.lit(0.0)),
        }
    )
    cols = list(FEATURE_COLUMNS)
    if keep_base:
        cols += [c for c in BASE_COLUMNS if c not in cols]
    return feats.select(*cols)


def priority_inputs(star: Star) -> DataFrame:
    """Per distinct shipment, the row-local inputs of the priority rule.

    Days (recorded delay, NULL as 0), buffer stock and criticality score equal
    the feature table's values but need only the order and material joins.
    """
    s = star.shipment_columns("po_number", "delay_days", "shipment_status", "delay_reason").alias("s")
    o = star.order_columns("po_number", "material_id", "total_value").alias("o")
    m = star.materials.select("material_id", "criticality", "safety_stock_days").alias("m")
    return (
        s.join(o, F.col("s.po_number") == F.col("o.po_number"), "left")
        .join(m, F.col("o.material_id") == F.col("m.material_id"), "left")
        .select(
            "s.*",
            F.col("o.total_value").alias("order_value"),
            F.coalesce(F.col("s.delay_days").cast("double"), F.lit(0.0)).alias("days"),
            buffer_stock_col(F.col("m.safety_stock_days")).alias("buffer_stock"),
            criticality_score_col(F.col("m.criticality")).alias("criticality"),
        )
    )


# ---------------------------------------------------------------- layout for look-ups

BUCKET_COLUMNS = ("buckets", "bucket")
ROWS_PER_BUCKET = 1_000_000
FEWEST_BUCKETS, MOST_BUCKETS = 8, 4096


def bucket_of(shipment_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(shipment_id), F.lit(buckets)).cast("int")


def in_buckets(features: DataFrame, rows: int) -> DataFrame:
    """The feature rows dealt to buckets by shipment id and sorted by it, to be written in one folder per bucket.

    The number of buckets follows the number of rows and is kept beside them.
    Rebalancing gives a small bucket one file and parts a large one over several tasks.
    """
    buckets = min(max(rows // ROWS_PER_BUCKET, FEWEST_BUCKETS), MOST_BUCKETS)
    dealt = features.withColumns({"buckets": F.lit(buckets), "bucket": bucket_of(F.col("shipment_id"), buckets)})
    return dealt.hint("rebalance", "bucket").sortWithinPartitions("bucket", "shipment_id")


def lookup_features(features: DataFrame, shipment_ids: DataFrame) -> DataFrame:
    """Feature rows of the requested shipment ids (exact match, one row per id found).

    ``features`` is a table written from :func:`in_buckets`. Only bucket
    numbers come to the driver; Spark then skips the folders of all others.
    """
    ids = shipment_ids.select(F.col(shipment_ids.columns[0]).alias("shipment_id")).distinct()
    first = features.select("buckets").first()
    wanted = [] if first is None else [r[0] for r in ids.select(bucket_of(F.col("shipment_id"), first[0])).distinct().collect()]
    held = features.where(F.col("bucket").isin(wanted))
    return held.join(ids, "shipment_id", "left_semi").select("shipment_id", *MODEL_INPUTS)
