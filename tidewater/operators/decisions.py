"""Priority tiers, recommended actions and recommendation text.

The tier rule is a column expression, so it runs inside whole-stage codegen
over any DataFrame that carries delay days, buffer stock and a criticality
score: the scored table, a stream of requests, or recorded delays standing
in for predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import as_col, one_decimal_text

TIERS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Recommended actions per tier: (tier, position, action id, label); position 1
# is the default action of the tier.
ACTION_CATALOG = (
    ("CRITICAL", 1, "ACT-EXPEDITE-AIR", "Expedite Partial via Air Freight"),
    ("CRITICAL", 2, "ACT-ALT-SOURCE", "Emergency Source from Domestic Vendor"),
    ("CRITICAL", 3, "ACT-ESCALATE-VP", "Escalate to Supply Chain VP"),
    ("HIGH", 1, "ACT-SPLIT-ORDER", "Split Source 40% with Alt Vendor"),
    ("HIGH", 2, "ACT-CUSTOMS-BROKER", "Engage Fast-Track Customs Broker"),
    ("HIGH", 3, "ACT-ADJUST-SCHEDULE", "Reschedule Production Assembly Line"),
    ("MEDIUM", 1, "ACT-MONITOR-CARRIER", "Contact Carrier for Real-Time GPS Tracking"),
    ("MEDIUM", 2, "ACT-CHECK-SAFETY-STOCK", "Verify Safety Stock Buffer at Receiving Plant"),
    ("LOW", 1, "ACT-MONITOR-ONLY", "Standard Automated Tracking"),
    ("LOW", 2, "ACT-ACKNOWLEDGE", "Acknowledge & Close Alert"),
)

# The fixed parts of the tier rule.
CRITICAL_DAYS = 8.0
HIGH_DAYS = 5.0
CRITICAL_MAX_BUFFER = 5.0
CRITICAL_MIN_CRITICALITY = 3.0
TIGHT_BUFFER = 3.0
TIGHT_BUFFER_DAYS = 3.0
MEDIUM_DAYS = 2.0


def priority_col(
    days: Column,
    buffer_stock: Column,
    criticality: Column,
    critical_threshold: float | Column = CRITICAL_DAYS,
    high_threshold: float | Column = HIGH_DAYS,
) -> Column:
    """CRITICAL / HIGH / MEDIUM / LOW from delay days, buffer days and criticality.

    CRITICAL needs days >= critical threshold, buffer <= 5 and criticality >= 3;
    HIGH days >= high threshold, or days >= 3 with buffer <= 3; MEDIUM days >= 2.
    NULL days are LOW.
    """
    tc = as_col(critical_threshold)
    th = as_col(high_threshold)
    return (
        F.when(days.isNull(), "LOW")
        .when(
            (days >= tc)
            & (buffer_stock <= CRITICAL_MAX_BUFFER)
            & (criticality >= CRITICAL_MIN_CRITICALITY),
            "CRITICAL",
        )
        .when((days >= th) | ((days >= TIGHT_BUFFER_DAYS) & (buffer_stock <= TIGHT_BUFFER)), "HIGH")
        .when(days >= MEDIUM_DAYS, "MEDIUM")
        .otherwise("LOW")
    )


def with_priority(
    df: DataFrame,
    days: str = "days",
    buffer_stock: str = "buffer_stock",
    criticality: str = "criticality",
    critical_threshold: float | Column = CRITICAL_DAYS,
    high_threshold: float | Column = HIGH_DAYS,
) -> DataFrame:
    return df.withColumn(
        "priority",
        priority_col(
            F.col(days), F.col(buffer_stock), F.col(criticality), critical_threshold, high_threshold
        ),
    )


def urgency_col(priority: Column) -> Column:
    return F.when(priority == "CRITICAL", 1).when(priority == "HIGH", 2).otherwise(3)


def priority_counts(tiered: DataFrame) -> DataFrame:
    """Rows per tier plus ALL, always five rows (0 for an empty tier).

    One aggregate pass; the counts are pivoted in-line, so no tier table is joined.
    """
    counts = tiered.agg(
        *[F.count_if(F.col("priority") == t).alias(t) for t in TIERS],
        F.count("*").alias("ALL"),
    )
    stack = ", ".join(f"'{t}', `{t}`" for t in (*TIERS, "ALL"))
    return counts.selectExpr(f"stack(5, {stack}) as (priority, shipments)")


def action_catalog(spark: SparkSession) -> DataFrame:
    """The ten-row catalogue of recommended actions."""
    return spark.createDataFrame(
        [(t, p, a, label, p == 1) for t, p, a, label in ACTION_CATALOG],
        "catalog_tier string, position int, action_id string, label string, is_default boolean",
    )


def attach_actions(tiered: DataFrame) -> DataFrame:
    """One row per shipment and catalogue action of its tier (unknown tiers use LOW)."""
    cat = F.broadcast(action_catalog(tiered.sparkSession))
    key = F.when(F.col("priority").isin(*TIERS), F.col("priority")).otherwise("LOW")
    return tiered.withColumn("_tier", key).join(
        cat, F.col("_tier") == F.col("catalog_tier"), "inner"
    ).drop("_tier", "catalog_tier")


def actions_array(priority: Column) -> Column:
    """The tier's actions as an array of (action_id, label, is_default), in order.

    The catalogue is a constant of ten entries, so it is inlined as a literal
    map lookup rather than joined.
    """
    entries = {}
    for t, p, a, label in ACTION_CATALOG:
        entries.setdefault(t, []).append(
            F.struct(F.lit(a).alias("action_id"), F.lit(label).alias("label"), F.lit(p == 1).alias("is_default"))
        )
    tier = F.when(priority.isin(*TIERS), priority).otherwise("LOW")
    expr = None
    for t in TIERS:
        arr = F.array(*entries[t])
        expr = F.when(tier == t, arr) if expr is None else expr.when(tier == t, arr)
    return expr


def recommendation_id_col(shipment_id: Column) -> Column:
    """``REC-`` and 16 upper-case hex digits of the SHA-256 of the shipment id."""
    return F.concat(F.lit("REC-"), F.upper(F.substring(F.sha2(shipment_id, 256), 1, 16)))


def summary_col(material_desc: Column, vendor_name: Column, po_number: Column, days: Column) -> Column:
    unknown = F.lit("UNKNOWN")
    return F.concat(
        F.coalesce(material_desc, unknown),
        F.lit(" from "),
        F.coalesce(vendor_name, unknown),
        F.lit(" (PO: "),
        F.coalesce(po_number, unknown),
        F.lit(") — predicted delay of "),
        one_decimal_text(days),
        F.lit(" days."),
    )


def rationale_col(top_factors: Column) -> Column:
    return F.concat(F.lit("Top contributing risk drivers: "), F.coalesce(top_factors, F.lit("UNKNOWN")))


def top_recommendations(tiered: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most urgent rows: CRITICAL, HIGH, rest; most delayed first; then id."""
    order = [urgency_col(F.col("priority")).asc(), F.col("days").desc(), F.col("shipment_id").asc()]
    top = tiered.select("shipment_id", "priority", "days").orderBy(*order).limit(k)
    # The window runs over at most k rows left by the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "shipment_id",
        "priority",
        "days",
    )


def buffer_remaining(
    inputs: DataFrame,
    critical_threshold: float | Column = CRITICAL_DAYS,
    high_threshold: float | Column = HIGH_DAYS,
) -> DataFrame:
    """Buffer days left after the delay, with the tier and thresholds used."""
    tc = as_col(critical_threshold).cast("double")
    th = as_col(high_threshold).cast("double")
    return inputs.select(
        "shipment_id",
        priority_col(F.col("days"), F.col("buffer_stock"), F.col("criticality"), tc, th).alias("priority"),
        "buffer_stock",
        "days",
        (F.col("buffer_stock") - F.col("days")).alias("buffer_remaining"),
        tc.alias("critical_threshold"),
        th.alias("high_threshold"),
    )


RECOMMENDATION_COLUMNS = (
    "recommendation_id", "shipment_id", "po_number", "vendor_name", "material_desc",
    "plant_name", "total_value", "currency", "priority", "status", "confidence_score",
    "predicted_delay_days", "summary", "rationale", "recommended_actions",
    "assignee_role", "created_at",
)


def recommend(scored: DataFrame) -> DataFrame:
    """Recommendations from scored shipments (prediction and base columns).

    Needs predicted_is_delayed_proba, predicted_delay_days, top_shap_factors,
    buffer_stock, material_criticality_score and the base columns.
    """
    days = F.col("predicted_delay_days")
    tier = priority_col(days, F.col("buffer_stock"), F.col("material_criticality_score"))
    return scored.withColumn("priority", tier).select(
        recommendation_id_col(F.col("shipment_id")).alias("recommendation_id"),
        "shipment_id", "po_number", "vendor_name", "material_desc", "plant_name",
        "total_value", "currency", "priority",
        F.lit("PENDING").alias("status"),
        F.round(F.col("predicted_is_delayed_proba"), 2).alias("confidence_score"),
        F.round(days, 1).alias("predicted_delay_days"),
        summary_col(F.col("material_desc"), F.col("vendor_name"), F.col("po_number"), days).alias("summary"),
        rationale_col(F.col("top_shap_factors")).alias("rationale"),
        actions_array(F.col("priority")).alias("recommended_actions"),
        F.lit("PROCUREMENT_OPS").alias("assignee_role"),
        F.current_timestamp().alias("created_at"),
    )
