"""Every report job agrees with its reference SQL run by DuckDB, at sf0.01 and on
the small tables with nulls, copies and repeated keys."""

import pytest

from tidewater.plans import jobs
from tidewater.plans import reference_sql as ref
from tests.compare import assert_same

CASES = [
    ("base_matrix", ["shipment_id"]),
    ("delay_flag", ["shipment_id"]),
    ("vendor_otd", ["shipment_id"]),
    ("route_avg_delay", ["shipment_id"]),
    ("route_avg_delay_loo", ["shipment_id"]),
    ("criticality_score", ["shipment_id"]),
    ("seasonal_risk", ["shipment_id"]),
    ("vendor_delay_stddev", ["shipment_id"]),
    ("order_age", ["shipment_id"]),
    ("transit_duration", ["shipment_id"]),
    ("spend_concentration", ["shipment_id"]),
    ("carrier_reliability", ["shipment_id"]),
    ("buffer_stock", ["shipment_id"]),
    ("shipment_features", ["shipment_id"]),
    ("build_shipment_features", ["shipment_id"]),
    ("priority_tier", ["shipment_id"]),
    ("priority_custom_thresholds", ["shipment_id"]),
    ("priority_counts", ["priority"]),
    ("action_catalog", ["shipment_id", "action_id"]),
    ("recommendation_ids", ["shipment_id"]),
    ("recommendation_text", ["shipment_id"]),
    ("top_recommendations", ["rank"]),
    ("buffer_remaining", ["shipment_id"]),
    ("po_analysis", ["po_number"]),
    ("shipment_analysis", ["shipment_id"]),
    ("at_risk_shipments", ["shipment_id"]),
    ("risk_scan_top6", ["rank"]),
    ("morning_risk_scan", []),
    ("vendor_scorecard", ["vendor_id"]),
    ("vendor_scorecard_filtered", ["vendor_id"]),
    ("delay_band", ["route_id"]),
    ("scenario_carrier_switch", ["request_id", "metric"]),
    ("scenario_dual_source", ["request_id", "metric"]),
    ("scenario_buffer_stock", ["request_id", "metric"]),
    ("scenario_consolidation", ["request_id", "metric"]),
    ("latest_scenario_runs", ["rank"]),
    ("baseline_kpis", []),
    ("vendor_baseline_sweep", ["vendor_id", "pct_rerouted"]),
    ("hash_split", ["shipment_id"]),
    ("upsert_shipment_changes", ["shipment_id"]),
    ("latest_tracking_event", ["shipment_id"]),
    ("goods_receipt_reconciliation", ["po_number"]),
    ("carrier_performance", ["carrier_id"]),
    ("delivery_lead_time_by_lane", ["origin_port", "destination_plant"]),
    ("vendor_delay_trend", ["vendor_id", "month"]),
    ("refresh_shipment_features", ["shipment_id"]),
    ("shipment_history", ["shipment_id", "version"]),
    ("scenario_run_history", ["request_id"]),
    ("process_flow", ["from_step", "to_step"]),
    ("reference_check", ["child_column"]),
    ("alternative_vendors", ["material_id", "vendor_id"]),
    ("safety_stock_review", ["material_id"]),
    ("point_in_time_features", ["shipment_id"]),
]

SQL_NAME = {"shipment_features": "SHIPMENT_FEATURES_SQL"}


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck001, name, key):
    df = getattr(jobs, name)(spark, sf001)
    sql = getattr(ref, SQL_NAME.get(name, name.upper() + "_SQL"))
    duck = duck001.sql(sql)
    assert [c.lower() for c in duck.columns] == df.columns
    assert_same(df.collect(), duck.fetchall(), df.columns, key)


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name, key):
    df = getattr(jobs, name)(spark, odd)
    sql = getattr(ref, SQL_NAME.get(name, name.upper() + "_SQL"))
    duck = duck_odd.sql(sql)
    assert [c.lower() for c in duck.columns] == df.columns
    assert_same(df.collect(), duck.fetchall(), df.columns, key)
