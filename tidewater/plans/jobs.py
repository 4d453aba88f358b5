"""Report and pipeline jobs over one data set folder.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame; jobs that maintain tables write them under the data set's
workspace (see ``tidewater.config``). Reports are computed as of the
procurement snapshot date unless the session sets ``tidewater.as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import (
    commit_version, current_version, enough_partitions, materialize, new_version_path, read_current, source_stamp, workspace_for, write_version)
from tidewater.operators import bands, decisions, features, flow, history, lookups, point_in_time, risk, scenarios, scorecards, statistics, stock
from tidewater.operators.alternatives import alternative_vendors as best_alternatives
from tidewater.operators.changes import (
    apply_changes, apply_newest, current_shipments, initial_state, merge_into_table, newest_changes)
from tidewater.operators.pending import pending_actions
from tidewater.operators.references import REFERENCES, write_reference_check
from tidewater.operators.splits import hash_split as _hash_split
from tidewater.operators.tracking import latest_tracking_event as _latest_event
from tidewater.sources.requests import engine_requests
from tidewater.sources.catalog import raw_tables, run_sql_over
from tidewater.sources.star import Star, load_star, one_row_per_key

# Tables that the shipment features are derived from.
STAR_TABLES = (
    "fct_shipment", "fct_purchase_order", "dim_vendor", "dim_material", "dim_plant", "dim_shipping_route", "dim_carrier")

# Date the shipment snapshot was taken; order ages are measured to it.
SNAPSHOT_DATE = "2027-01-01"

# Thresholds of the tighter tier report (the standard rule uses 8 and 5 days).
TIGHT_CRITICAL_DAYS = 6.0
TIGHT_HIGH_DAYS = 4.0

# Vendor-name text the filtered scorecard report looks for.
SCORECARD_NAME_FILTER = "forge"

# Statement of the ad-hoc SQL report: late share and order value per carrier mode.
EXAMPLE_STATEMENT = """
SELECT c.transit_mode,
       count(*) AS shipments,
       count_if(s.delay_days > 0) AS late_shipments,
       sum(o.total_value) AS order_value
FROM fct_shipment s
LEFT JOIN dim_carrier c ON s.carrier_id = c.carrier_id
LEFT JOIN fct_purchase_order o ON s.po_number = o.po_number
GROUP BY c.transit_mode
"""


def as_of_date(spark: SparkSession) -> str:
    return spark.conf.get("tidewater.as_of", SNAPSHOT_DATE)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_features(load_star(spark, data_dir), as_of=as_of_date(spark))


def _tiered(spark: SparkSession, data_dir: str, **thresholds) -> DataFrame:
    inputs = features.priority_inputs(load_star(spark, data_dir))
    return decisions.with_priority(inputs, **thresholds)


# ------------------------------------------------------------------ features

def base_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.base_matrix(load_star(spark, data_dir))


def delay_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_star(spark, data_dir).shipment_columns("delay_days")
    return s.select("shipment_id", features.delay_flag_col(F.col("delay_days")).alias("is_delayed"))


def vendor_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    o = star.order_columns("po_number", "vendor_id").alias("o")
    v = star.vendors.select("vendor_id", "on_time_delivery_pct").alias("v")
    return (
        star.shipment_columns("po_number").alias("s")
        .join(o, F.col("s.po_number") == F.col("o.po_number"), "left")
        .join(v, F.col("o.vendor_id") == F.col("v.vendor_id"), "left")
        .select("s.shipment_id", features.vendor_otd_col(F.col("v.on_time_delivery_pct")).alias("vendor_historical_otd"))
    )


def route_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    s = star.shipment_columns("route_id")
    return features.with_route_avg(s, features.route_delay_stats(star)).select("shipment_id", "route_avg_delay")


def route_avg_delay_loo(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    s = star.shipment_columns("route_id", "delay_days")
    return features.with_route_avg_loo(s, features.route_delay_stats(star)).select(
        "shipment_id", "route_avg_delay_loo"
    )


def criticality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.priority_inputs(load_star(spark, data_dir)).select(
        "shipment_id", F.col("criticality").alias("material_criticality_score")
    )


def seasonal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    o = star.order_columns("po_number", "order_date").alias("o")
    month = features.ship_month_col(F.col("s.ship_date"), F.col("o.order_date"))
    return (
        star.shipment_columns("po_number", "ship_date").alias("s")
        .join(o, F.col("s.po_number") == F.col("o.po_number"), "left")
        .select("s.shipment_id", month.alias("ship_month"), features.seasonal_factor_col(month).alias("seasonal_risk_factor"))
    )


def vendor_delay_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    o = star.order_columns("po_number", "vendor_id").alias("o")
    s = star.shipment_columns("po_number").alias("s").join(o, F.col("s.po_number") == F.col("o.po_number"), "left").select(
        "s.shipment_id", "o.vendor_id"
    )
    stats = features.vendor_delay_stats(star).select("vendor_id", "vendor_delay_std")
    return features._attach(s, stats, "vendor_id").select(
        "shipment_id",
        F.coalesce(F.col("vendor_delay_std"), F.lit(features.DEFAULT_DELAY_SPREAD)).alias("vendor_lead_time_variance"),
    )


def order_age(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    o = star.order_columns("po_number", "order_date").alias("o")
    return (
        star.shipment_columns("po_number").alias("s")
        .join(o, F.col("s.po_number") == F.col("o.po_number"), "left")
        .select("s.shipment_id", features.order_age_col(F.col("o.order_date"), as_of_date(spark)).alias("days_since_order"))
    )


def transit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_star(spark, data_dir).shipment_columns("ship_date", "original_eta")
    return s.select(
        "shipment_id",
        features.transit_days_col(F.col("ship_date"), F.col("original_eta")).alias("expected_transit_duration"),
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    o = star.order_columns("po_number", "vendor_id").alias("o")
    s = star.shipment_columns("po_number").alias("s").join(o, F.col("s.po_number") == F.col("o.po_number"), "left").select(
        "s.shipment_id", "o.vendor_id"
    )
    stats = features.vendor_delay_stats(star).select("vendor_id", "vendor_total_spend")
    return (
        features._attach(s, stats, "vendor_id")
        .withColumn("overall_total_spend", features.overall_spend(stats))
        .select(
            "shipment_id",
            "vendor_total_spend",
            "overall_total_spend",
            F.coalesce(
                F.try_divide(F.col("vendor_total_spend"), F.col("overall_total_spend")),
                F.lit(features.DEFAULT_SPEND_SHARE),
            ).alias("vendor_spend_concentration"),
        )
    )


def carrier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    c = star.carriers.select("carrier_id", "reliability_score").alias("c")
    return (
        star.shipment_columns("carrier_id").alias("s")
        .join(c, F.col("s.carrier_id") == F.col("c.carrier_id"), "left")
        .select("s.shipment_id", features.carrier_reliability_col(F.col("c.reliability_score")).alias("carrier_reliability_for_route"))
    )


def buffer_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.priority_inputs(load_star(spark, data_dir)).select("shipment_id", "buffer_stock")


def shipment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, computed (not written)."""
    return _features(spark, data_dir)


def _feature_sources(spark: SparkSession, data_dir: str) -> str:
    """What the feature table is made from: the state of its source files and the as-of date."""
    return f"{source_stamp(spark, [f'{data_dir.rstrip("/")}/{name}.parquet' for name in STAR_TABLES])} as of {as_of_date(spark)}"


def _feature_rows(star: Star, sums: DataFrame) -> DataFrame:
    """The feature table in its written layout, from the tables and the sums per route and vendor."""
    table = features.build_features(
        star, as_of=as_of_date(star.spark), keep_base=True, statistics=statistics.feature_statistics(sums))
    return features.in_buckets(table, star.raw("fct_shipment").count())


def _all_sums(star: Star) -> DataFrame:
    return statistics.group_sums(
        star.shipment_columns("po_number", "route_id", "delay_days"), star.order_columns("vendor_id", "total_value"))


def _write_features(spark: SparkSession, data_dir: str, made_from: str) -> str:
    """Write the feature table; the shipments are read for the group sums and once more for the rows."""
    star = load_star(spark, data_dir)
    table = _feature_rows(star, materialize(_all_sums(star)))
    return write_version(table, workspace_for(spark, data_dir).table("shipment_features"), made_from, features.BUCKET_COLUMNS)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_in_time.point_in_time_features(load_star(spark, data_dir))


def build_shipment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipment_features table (base columns kept) and return its features."""
    version = _write_features(spark, data_dir, _feature_sources(spark, data_dir))
    return spark.read.parquet(version).select(*features.FEATURE_COLUMNS)


def feature_version(spark: SparkSession, data_dir: str) -> str:
    """Folder of the written feature table; built first when absent, or when its sources or the as-of date changed."""
    made_from = _feature_sources(spark, data_dir)
    path = workspace_for(spark, data_dir).table("shipment_features")
    return current_version(spark, path, made_from) or _write_features(spark, data_dir, made_from)


def shipment_feature_lookup(spark: SparkSession, data_dir: str, shipment_ids: DataFrame) -> DataFrame:
    """Model inputs of the requested shipments, read from the buckets of the written feature table that hold them."""
    return features.lookup_features(spark.read.parquet(feature_version(spark, data_dir)), shipment_ids)


# ------------------------------------------------------------------ decisions

def priority_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tiered(spark, data_dir).select(
        "shipment_id", "days", "buffer_stock", "criticality", "priority"
    )


def priority_custom_thresholds(
    spark: SparkSession,
    data_dir: str,
    critical_threshold: float = TIGHT_CRITICAL_DAYS,
    high_threshold: float = TIGHT_HIGH_DAYS,
) -> DataFrame:
    t = _tiered(spark, data_dir, critical_threshold=critical_threshold, high_threshold=high_threshold)
    return t.select(
        "shipment_id",
        "days",
        F.lit(float(critical_threshold)).alias("critical_threshold"),
        F.lit(float(high_threshold)).alias("high_threshold"),
        "priority",
    )


def priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.priority_counts(_tiered(spark, data_dir))


def action_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.attach_actions(_tiered(spark, data_dir)).select(
        "shipment_id", "priority", "position", "action_id", "label", "is_default"
    )


def recommendation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_star(spark, data_dir).shipment_columns()
    return s.select("shipment_id", decisions.recommendation_id_col(F.col("shipment_id")).alias("recommendation_id"))


def recommendation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    o = star.order_columns("po_number", "vendor_id", "material_id").alias("o")
    v = star.vendors.select("vendor_id", "vendor_name").alias("v")
    m = star.materials.select("material_id", "material_desc").alias("m")
    j = (
        star.shipment_columns("po_number", "delay_days").alias("s")
        .join(o, F.col("s.po_number") == F.col("o.po_number"), "left")
        .join(v, F.col("o.vendor_id") == F.col("v.vendor_id"), "left")
        .join(m, F.col("o.material_id") == F.col("m.material_id"), "left")
    )
    days = F.coalesce(F.col("s.delay_days").cast("double"), F.lit(0.0))
    return j.select(
        "s.shipment_id",
        decisions.summary_col(F.col("m.material_desc"), F.col("v.vendor_name"), F.col("s.po_number"), days).alias("summary"),
    )


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.top_recommendations(_tiered(spark, data_dir))


def buffer_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.buffer_remaining(features.priority_inputs(load_star(spark, data_dir)))


# ------------------------------------------------------------------ look-ups and scans

def po_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.po_analysis(load_star(spark, data_dir))


def shipment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.shipment_analysis(load_star(spark, data_dir))


def at_risk_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.at_risk_shipments(load_star(spark, data_dir)).select(
        "shipment_id", "po_number", "delay_days", "priority", "order_value"
    )


def risk_scan_top6(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_scan_top(load_star(spark, data_dir), 6)


def morning_risk_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.morning_risk_scan(load_star(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.vendor_scorecard(load_star(spark, data_dir))


def vendor_scorecard_filtered(
    spark: SparkSession, data_dir: str, name_filter: str | None = SCORECARD_NAME_FILTER
) -> DataFrame:
    return scorecards.vendor_scorecard(load_star(spark, data_dir), name_filter)


def run_sql_over_star(spark: SparkSession, data_dir: str, statement: str = EXAMPLE_STATEMENT) -> DataFrame:
    """Rows of a caller's SQL statement over the raw tables."""
    return run_sql_over(spark, statement, raw_tables(load_star(spark, data_dir)))


# ------------------------------------------------------------------ bands and scenarios

def delay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return bands.delay_band(load_star(spark, data_dir))


def delay_band_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return bands.delay_band_approx(load_star(spark, data_dir))


def scenario_carrier_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.project(engine_requests(load_star(spark, data_dir)), "carrier_switch")


def scenario_dual_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.project(engine_requests(load_star(spark, data_dir)), "dual_source")


def scenario_buffer_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.project(engine_requests(load_star(spark, data_dir)), "buffer_stock")


def scenario_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.project(engine_requests(load_star(spark, data_dir)), "vendor_consolidation")


def latest_scenario_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.latest_runs(engine_requests(load_star(spark, data_dir)))


def scenario_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new history of all valid what-if runs with the parameters that each used."""
    folder = workspace_for(spark, data_dir).run_dir("scenario_run_history")
    return scenarios.append_runs(engine_requests(load_star(spark, data_dir)), folder).select(*scenarios.RUN_COLUMNS)


def baseline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.baseline_kpis(load_star(spark, data_dir))


def vendor_baseline_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.vendor_baseline_sweep(load_star(spark, data_dir))


# ------------------------------------------------------------------ shipments over time

def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hash_split(load_star(spark, data_dir).shipment_columns())


def _snapshot(spark: SparkSession, data_dir: str) -> str:
    """State of the snapshot's files: tables kept from it start again when it changes."""
    return source_stamp(spark, [f"{data_dir.rstrip('/')}/fct_shipment.parquet"])


def upsert_shipment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the workspace's shipment table and return it.

    The table goes on from its last state, with its deletions; it starts from
    the snapshot when there is none, or when the snapshot was replaced.
    """
    star = load_star(spark, data_dir)
    path, made_from = workspace_for(spark, data_dir).table("shipments_current"), _snapshot(spark, data_dir)
    return current_shipments(merge_into_table(spark, path, star.raw("shipment_updates"), star.raw("fct_shipment"), made_from))


# Difference tables that are summed up into one when a refresh finds as many.
MOST_PARTS = 50


def refresh_shipment_features(spark: SparkSession, data_dir: str, updates: DataFrame | None = None) -> DataFrame:
    """Take a batch of shipment changes into the kept features and return all of them.

    The changes default to the data set's change feed. A version of the kept
    table holds the shipments, their features, and the names of the tables of
    sums that its route and vendor statistics add up from. A batch adds one such table, with
    rows only for the routes and vendors that it touches; no group is counted
    again. Every feature row is written anew, as each holds the overall spend.
    A batch without any new change leaves the version as it is.
    """
    star = load_star(spark, data_dir)
    folder = workspace_for(spark, data_dir).table("refreshed_features")
    made_from = _feature_sources(spark, data_dir)
    held = current_version(spark, folder, made_from)
    newest = newest_changes(star.raw("shipment_updates") if updates is None else updates)
    version = new_version_path(folder)
    if held is None:
        state, parts = initial_state(star.raw("fct_shipment")), [f"{version}/all"]
        _all_sums(star).write.parquet(parts[0])
    else:
        state = spark.read.parquet(f"{held}/shipments")
        parts = [row["part"] for row in spark.read.parquet(f"{held}/parts").collect()]
    changed = materialize(statistics.changed_shipments(state, newest))
    if held is not None and changed.isEmpty():
        return spark.read.parquet(f"{held}/features").select(*features.FEATURE_COLUMNS)
    if len(parts) >= MOST_PARTS:
        statistics.summed(spark.read.parquet(*parts)).write.parquet(f"{version}/all")
        parts = [f"{version}/all"]
    statistics.group_sums(changed, star.order_columns("vendor_id", "total_value"), F.col("sign")).write.parquet(f"{version}/changes")
    parts.append(f"{version}/changes")
    apply_newest(state, newest).write.parquet(f"{version}/shipments")
    now = star.with_table("fct_shipment", current_shipments(spark.read.parquet(f"{version}/shipments")))
    sums = materialize(statistics.summed(spark.read.parquet(*parts)))
    _feature_rows(now, sums).write.partitionBy(*features.BUCKET_COLUMNS).parquet(f"{version}/features")
    spark.createDataFrame([(part,) for part in parts], "part string").write.parquet(f"{version}/parts")
    commit_version(spark, folder, version, made_from)
    return spark.read.parquet(f"{version}/features").select(*features.FEATURE_COLUMNS)


def shipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the change feed into the workspace's shipment history and return every state."""
    star = load_star(spark, data_dir)
    path, made_from = workspace_for(spark, data_dir).table("shipment_history"), _snapshot(spark, data_dir)
    held, updates = read_current(spark, path, made_from), star.raw("shipment_updates")
    rows = (star.raw("fct_shipment") if held is None else held).count() + updates.count()
    held = history.initial_history(star.raw("fct_shipment")) if held is None else held
    with enough_partitions(spark, rows):
        version = write_version(history.with_changes(held, updates), path, made_from)
    return history.states(spark.read.parquet(version))


def shipments_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged shipment state computed without writing a table."""
    star = load_star(spark, data_dir)
    return current_shipments(apply_changes(initial_state(star.raw("fct_shipment")), star.raw("shipment_updates")))


def latest_tracking_event(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["shipment_id", "event_type", "event_ts", "location", "received_at"]
    return _latest_event(load_star(spark, data_dir).table("fct_shipment_event", columns))


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_row_per_key(load_star(spark, data_dir).raw("fct_shipment_event"), "event_id")


# ------------------------------------------------------------------ ingest and action log

def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the twelve raw tables into the workspace's raw tables; one status row each."""
    from tidewater.sources.ingest import ingest_raw_tables as ingest

    return ingest(spark, data_dir, workspace_for(spark, data_dir).table("raw"), database="procurement_raw")


def append_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action log after appending all action entries to a new, empty log."""
    from tidewater.operators.action_log import LOG_COLUMNS, append_entries

    run = workspace_for(spark, data_dir).run_dir("action_log")
    entries = load_star(spark, data_dir).raw("action_entries")
    out = append_entries(spark, entries, f"{run}/log", f"{run}/quarantine")
    return out["log"].select(*LOG_COLUMNS)


def queue_pending_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the queue of default actions for urgent shipments without a log row, and return it."""
    queue = pending_actions(load_star(spark, data_dir), append_action_log(spark, data_dir))
    return spark.read.parquet(write_version(queue, workspace_for(spark, data_dir).table("pending_actions")))


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidewater.operators.action_log import audit_trail as trail

    return trail(append_action_log(spark, data_dir))


def reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by class for every reference between the raw tables; broken keys go to the table broken_references."""
    path = workspace_for(spark, data_dir).table("broken_references")
    star = load_star(spark, data_dir)
    with enough_partitions(spark, sum(star.raw(table).count() for table in REFERENCES)):
        return write_reference_check(star, lambda keys: write_version(keys, path))


# ------------------------------------------------------------------ process, receipts, vendors and carriers

def process_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.process_flow(load_star(spark, data_dir))


def safety_stock_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.safety_stock_review(load_star(spark, data_dir))


def alternative_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_alternatives(load_star(spark, data_dir))


def goods_receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidewater.operators.receipts import receipt_reconciliation

    return receipt_reconciliation(load_star(spark, data_dir))


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidewater.operators.receipts import carrier_performance as perf

    return perf(load_star(spark, data_dir))


def delivery_lead_time_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin port and plant: planned and actual transit, percentiles, slip and late share."""
    from tidewater.operators.lanes import lead_time_by_lane

    return lead_time_by_lane(load_star(spark, data_dir))


def vendor_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor and month: shipments, late share, mean delay and the change in late share."""
    from tidewater.operators.trends import vendor_delay_trend as trend

    return trend(load_star(spark, data_dir))
