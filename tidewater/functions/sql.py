"""SQL functions for single-key calls and single what-if projections, returning JSON text.

The views behind them are the all-keys operators (lazy DataFrames), so a
point call runs the same logic as the batch reports; a key filter on a view
is pushed below its aggregates to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.config import read_current, workspace_for
from tidewater.operators import lookups, risk, scenarios, scorecards
from tidewater.sources.star import load_star

VIEWS = {
    "tidewater_po_analysis": lookups.po_analysis,
    "tidewater_shipment_analysis": lookups.shipment_analysis,
    "tidewater_vendor_scorecard": scorecards.vendor_scorecard,
    "tidewater_morning_risk_scan": risk.morning_risk_scan,
}

# Views whose rows show a shipment and get its recommendation.
RECOMMENDED_VIEWS = ("tidewater_po_analysis", "tidewater_shipment_analysis")
NO_RECOMMENDATIONS = (
    "shipment_id string, priority string, predicted_delay_days double, summary string, rationale string, "
    "recommended_actions array<struct<action_id:string,label:string,is_default:boolean>>"
)

GET_PO_ANALYSIS = """
CREATE OR REPLACE TEMPORARY FUNCTION get_po_analysis(po_number_input STRING)
RETURNS STRING
RETURN coalesce(
  (SELECT min_by(to_json(struct(p.*), map('ignoreNullFields', 'false')), p.po_number) FROM tidewater_po_analysis p
   WHERE upper(trim(p.po_number)) = upper(trim(po_number_input))),
  to_json(named_struct('error', concat('Purchase Order not found: ', coalesce(po_number_input, '')))))
"""

GET_SHIPMENT_ANALYSIS = """
CREATE OR REPLACE TEMPORARY FUNCTION get_shipment_analysis(shipment_id_input STRING)
RETURNS STRING
RETURN coalesce(
  (SELECT min_by(to_json(struct(s.*), map('ignoreNullFields', 'false')), s.shipment_id) FROM tidewater_shipment_analysis s
   WHERE upper(trim(s.shipment_id)) = upper(trim(shipment_id_input))),
  to_json(named_struct('error', concat('Shipment not found: ', coalesce(shipment_id_input, '')))))
"""

GET_MORNING_RISK_SCAN = """
CREATE OR REPLACE TEMPORARY FUNCTION get_morning_risk_scan()
RETURNS STRING
RETURN (SELECT first(to_json(struct(r.*), map('ignoreNullFields', 'false'))) FROM tidewater_morning_risk_scan r)
"""

COMPARE_VENDOR_PERFORMANCE = """
CREATE OR REPLACE TEMPORARY FUNCTION compare_vendor_performance(vendor_name_filter STRING DEFAULT NULL)
RETURNS STRING
RETURN (
  SELECT to_json(coalesce(array_sort(collect_list(struct(v.*))), array()), map('ignoreNullFields', 'false'))
  FROM tidewater_vendor_scorecard v
  WHERE vendor_name_filter IS NULL
     OR upper(trim(vendor_name_filter)) = 'ALL'
     OR contains(upper(v.vendor_name), upper(trim(vendor_name_filter))))
"""

FUNCTIONS = {
    "get_po_analysis": GET_PO_ANALYSIS,
    "get_shipment_analysis": GET_SHIPMENT_ANALYSIS,
    "get_morning_risk_scan": GET_MORNING_RISK_SCAN,
    "compare_vendor_performance": COMPARE_VENDOR_PERFORMANCE,
    "simulate_whatif_scenario": scenarios.whatif_function_sql(),
}


def register_functions(spark: SparkSession, data_dir: str, recommendations: DataFrame | None = None) -> list[str]:
    """Register the views and the temporary SQL functions for the data set.

    Orders and shipments come with the recommendation of their shipment. The
    recommendations default to the newest ones that were written; as long as
    there are none, their fields are NULL.
    """
    star = load_star(spark, data_dir)
    if recommendations is None:
        recommendations = read_current(spark, workspace_for(spark, data_dir).table("recommendations"))
    if recommendations is None:
        recommendations = spark.createDataFrame([], NO_RECOMMENDATIONS)
    for name, build in VIEWS.items():
        rows = build(star)
        if name in RECOMMENDED_VIEWS:
            rows = lookups.with_recommendation(rows, recommendations)
        rows.createOrReplaceTempView(name)
    for ddl in FUNCTIONS.values():
        spark.sql(ddl)
    return list(FUNCTIONS)
