"""Reference SQL for the report jobs, written for DuckDB over the raw tables.

Each constant states in plain SQL what the job of the same name returns, over
views named like the raw tables; the tests run both and compare. Order ages
are measured to the snapshot date 2027-01-01 and the tighter tier report
uses thresholds 6 and 4, as the jobs do by default.
"""

# Clean grains: exact copies of shipment and order rows counted once.
_CLEAN = """
s AS (SELECT DISTINCT * FROM fct_shipment),
o AS (SELECT DISTINCT * FROM fct_purchase_order)
"""

BASE_MATRIX_SQL = f"""
WITH {_CLEAN}
SELECT s.shipment_id, s.po_number, o.vendor_id, v.vendor_name, o.material_id,
       m.material_desc, m.criticality, m.safety_stock_days, o.plant_id, p.plant_name,
       s.carrier_id, c.carrier_name, s.route_id, s.transport_mode, s.ship_date,
       s.original_eta, s.revised_eta, s.actual_delivery_date,
       CAST(s.delay_days AS DOUBLE) AS delay_days, s.delay_reason, s.shipment_status,
       o.order_date, o.quantity, o.unit_price, o.total_value, o.currency,
       v.on_time_delivery_pct, v.risk_score AS vendor_risk_score,
       v.avg_lead_time_days AS vendor_avg_lead_time, r.risk_factor AS route_risk_factor,
       c.reliability_score AS carrier_reliability_score
FROM s
LEFT JOIN o ON s.po_number = o.po_number
LEFT JOIN dim_vendor v ON o.vendor_id = v.vendor_id
LEFT JOIN dim_material m ON o.material_id = m.material_id
LEFT JOIN dim_plant p ON o.plant_id = p.plant_id
LEFT JOIN dim_shipping_route r ON s.route_id = r.route_id
LEFT JOIN dim_carrier c ON s.carrier_id = c.carrier_id
"""

# Feature table as window aggregates over the base matrix.
_FEATURES = f"""
b AS ({BASE_MATRIX_SQL.replace("WITH " + _CLEAN, "")}),
f AS (
  SELECT b.*,
    CASE WHEN coalesce(b.delay_days, 0) > 0 THEN 1 ELSE 0 END AS is_delayed,
    coalesce(b.on_time_delivery_pct / 100, 0.85) AS vendor_historical_otd,
    coalesce(avg(b.delay_days) OVER (PARTITION BY b.route_id), 2.5) AS route_avg_delay,
    coalesce(
      (sum(b.delay_days) OVER (PARTITION BY b.route_id) - coalesce(b.delay_days, 0))
      / nullif(count(b.delay_days) OVER (PARTITION BY b.route_id)
               - CASE WHEN b.delay_days IS NULL THEN 0 ELSE 1 END, 0),
      2.5) AS route_avg_delay_loo,
    CASE upper(b.criticality) WHEN 'HIGH' THEN 3.0 WHEN 'MEDIUM' THEN 2.0 ELSE 1.0 END
      AS material_criticality_score,
    CAST(month(coalesce(b.ship_date, b.order_date)) AS INTEGER) AS ship_month,
    CASE WHEN month(coalesce(b.ship_date, b.order_date)) IN (11, 12, 1) THEN 1.5
         WHEN month(coalesce(b.ship_date, b.order_date)) IN (7, 8) THEN 1.2 ELSE 1.0 END
      AS seasonal_risk_factor,
    coalesce(stddev_samp(b.delay_days) OVER (PARTITION BY b.vendor_id), 1.2)
      AS vendor_lead_time_variance,
    coalesce(CAST(date_diff('day', b.order_date, DATE '2027-01-01') AS DOUBLE), 10.0)
      AS days_since_order,
    coalesce(CAST(date_diff('day', b.ship_date, b.original_eta) AS DOUBLE), 14.0)
      AS expected_transit_duration,
    sum(b.total_value) OVER (PARTITION BY b.vendor_id) AS vendor_total_spend,
    sum(b.total_value) OVER () AS overall_total_spend,
    coalesce(b.carrier_reliability_score, 0.88) AS carrier_reliability_for_route,
    coalesce(CAST(b.safety_stock_days AS DOUBLE), 10.0) AS buffer_stock
  FROM b
),
ft AS (
  SELECT f.* REPLACE (coalesce(f.delay_days, 0.0) AS delay_days),
    coalesce(vendor_total_spend / nullif(overall_total_spend, 0), 0.05) AS vendor_spend_concentration
  FROM f
)
"""

_TIER = """CASE WHEN {d} IS NULL THEN 'LOW'
  WHEN {d} >= {tc} AND {b} <= 5 AND {c} >= 3 THEN 'CRITICAL'
  WHEN {d} >= {th} OR ({d} >= 3 AND {b} <= 3) THEN 'HIGH'
  WHEN {d} >= 2 THEN 'MEDIUM' ELSE 'LOW' END"""


def _tier(d="delay_days", b="buffer_stock", c="material_criticality_score", tc=8, th=5):
    return _TIER.format(d=d, b=b, c=c, tc=tc, th=th)


def _feature(cols: str) -> str:
    return f"WITH {_CLEAN}, {_FEATURES} SELECT shipment_id, {cols} FROM ft"


DELAY_FLAG_SQL = _feature("is_delayed")
VENDOR_OTD_SQL = _feature("vendor_historical_otd")
ROUTE_AVG_DELAY_SQL = _feature("route_avg_delay")
ROUTE_AVG_DELAY_LOO_SQL = _feature("route_avg_delay_loo")
CRITICALITY_SCORE_SQL = _feature("material_criticality_score")
SEASONAL_RISK_SQL = _feature("ship_month, seasonal_risk_factor")
VENDOR_DELAY_STDDEV_SQL = _feature("vendor_lead_time_variance")
ORDER_AGE_SQL = _feature("days_since_order")
TRANSIT_DURATION_SQL = _feature("expected_transit_duration")
SPEND_CONCENTRATION_SQL = _feature("vendor_total_spend, overall_total_spend, vendor_spend_concentration")
CARRIER_RELIABILITY_SQL = _feature("carrier_reliability_for_route")
BUFFER_STOCK_SQL = _feature("buffer_stock")
SHIPMENT_FEATURES_SQL = _feature(
    "delay_days, is_delayed, vendor_historical_otd, route_avg_delay, material_criticality_score, "
    "ship_month, seasonal_risk_factor, vendor_lead_time_variance, days_since_order, "
    "expected_transit_duration, vendor_total_spend, overall_total_spend, "
    "vendor_spend_concentration, carrier_reliability_for_route, buffer_stock"
)

PRIORITY_TIER_SQL = _feature(
    f"delay_days AS days, buffer_stock, material_criticality_score AS criticality, {_tier()} AS priority"
)

PRIORITY_CUSTOM_THRESHOLDS_SQL = _feature(
    f"delay_days AS days, 6.0 AS critical_threshold, 4.0 AS high_threshold, {_tier(tc=6, th=4)} AS priority"
)

PRIORITY_COUNTS_SQL = f"""
WITH {_CLEAN}, {_FEATURES},
t AS (SELECT {_tier()} AS priority FROM ft),
names(priority, pos) AS (VALUES ('CRITICAL', 1), ('HIGH', 2), ('MEDIUM', 3), ('LOW', 4))
SELECT n.priority, (SELECT count(*) FROM t WHERE t.priority = n.priority) AS shipments FROM names n
UNION ALL
SELECT 'ALL', count(*) FROM t
"""

ACTION_CATALOG_SQL = f"""
WITH {_CLEAN}, {_FEATURES},
t AS (SELECT shipment_id, {_tier()} AS priority FROM ft),
cat(tier, position, action_id, label) AS (VALUES
  ('CRITICAL', 1, 'ACT-EXPEDITE-AIR', 'Expedite Partial via Air Freight'),
  ('CRITICAL', 2, 'ACT-ALT-SOURCE', 'Emergency Source from Domestic Vendor'),
  ('CRITICAL', 3, 'ACT-ESCALATE-VP', 'Escalate to Supply Chain VP'),
  ('HIGH', 1, 'ACT-SPLIT-ORDER', 'Split Source 40% with Alt Vendor'),
  ('HIGH', 2, 'ACT-CUSTOMS-BROKER', 'Engage Fast-Track Customs Broker'),
  ('HIGH', 3, 'ACT-ADJUST-SCHEDULE', 'Reschedule Production Assembly Line'),
  ('MEDIUM', 1, 'ACT-MONITOR-CARRIER', 'Contact Carrier for Real-Time GPS Tracking'),
  ('MEDIUM', 2, 'ACT-CHECK-SAFETY-STOCK', 'Verify Safety Stock Buffer at Receiving Plant'),
  ('LOW', 1, 'ACT-MONITOR-ONLY', 'Standard Automated Tracking'),
  ('LOW', 2, 'ACT-ACKNOWLEDGE', 'Acknowledge & Close Alert'))
SELECT t.shipment_id, t.priority, cat.position, cat.action_id, cat.label,
       cat.position = 1 AS is_default
FROM t JOIN cat ON cat.tier = t.priority
"""

RECOMMENDATION_IDS_SQL = """
SELECT DISTINCT shipment_id, 'REC-' || upper(substr(sha256(shipment_id), 1, 16)) AS recommendation_id
FROM fct_shipment
"""

RECOMMENDATION_TEXT_SQL = _feature(
    "coalesce(material_desc, 'UNKNOWN') || ' from ' || coalesce(vendor_name, 'UNKNOWN') || ' (PO: ' "
    "|| coalesce(po_number, 'UNKNOWN') || ') — predicted delay of ' || printf('%.1f', delay_days) "
    "|| ' days.' AS summary"
)

TOP_RECOMMENDATIONS_SQL = f"""
WITH {_CLEAN}, {_FEATURES},
t AS (SELECT shipment_id, {_tier()} AS priority, delay_days AS days FROM ft)
SELECT CAST(row_number() OVER (ORDER BY CASE priority WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 ELSE 3 END,
       days DESC, shipment_id) AS INTEGER) AS rank, shipment_id, priority, days
FROM t
ORDER BY rank
LIMIT 5
"""

BUFFER_REMAINING_SQL = _feature(
    f"{_tier()} AS priority, buffer_stock, delay_days AS days, buffer_stock - delay_days AS buffer_remaining, "
    "8.0 AS critical_threshold, 5.0 AS high_threshold"
)

# Priority of a shipment from its own delay and its order's material.
_SHIP_TIER = f"""
st AS (
  SELECT s.*, o.total_value AS order_value,
    {_tier(d="coalesce(CAST(s.delay_days AS DOUBLE), 0.0)",
           b="coalesce(CAST(m.safety_stock_days AS DOUBLE), 10.0)",
           c="(CASE upper(m.criticality) WHEN 'HIGH' THEN 3.0 WHEN 'MEDIUM' THEN 2.0 ELSE 1.0 END)")} AS priority
  FROM s LEFT JOIN o ON s.po_number = o.po_number
  LEFT JOIN dim_material m ON o.material_id = m.material_id
)
"""

PO_ANALYSIS_SQL = f"""
WITH {_CLEAN}, {_SHIP_TIER},
ranked AS (
  SELECT st.*, row_number() OVER (PARTITION BY po_number ORDER BY delay_days DESC NULLS LAST, shipment_id) AS rn,
         count(*) OVER (PARTITION BY po_number) AS n
  FROM st
)
SELECT o.po_number, o.vendor_id, coalesce(v.vendor_name, o.vendor_id) AS vendor_name,
  v.on_time_delivery_pct AS vendor_otd_pct, v.risk_score AS vendor_risk_score, o.material_id,
  coalesce(m.material_desc, o.material_id) AS material_desc, m.criticality AS material_criticality,
  o.total_value AS total_value_usd, o.status AS po_status,
  strftime(o.order_date, '%Y-%m-%d') AS order_date, strftime(o.delivery_date, '%Y-%m-%d') AS delivery_date,
  r.shipment_id, coalesce(r.shipment_status, 'UNKNOWN') AS shipment_status,
  coalesce(r.delay_days, 0) AS delay_days, r.delay_reason, c.carrier_name, r.priority,
  coalesce(r.n, 0) AS shipment_count
FROM o
LEFT JOIN ranked r ON r.po_number = o.po_number AND r.rn = 1
LEFT JOIN dim_vendor v ON o.vendor_id = v.vendor_id
LEFT JOIN dim_material m ON o.material_id = m.material_id
LEFT JOIN dim_carrier c ON r.carrier_id = c.carrier_id
"""

SHIPMENT_ANALYSIS_SQL = f"""
WITH {_CLEAN}, {_SHIP_TIER}
SELECT st.shipment_id, st.po_number, st.shipment_status, st.delay_days, st.delay_reason,
  c.carrier_name, c.transit_mode AS carrier_mode, c.reliability_score AS carrier_reliability,
  v.vendor_name, v.on_time_delivery_pct AS vendor_otd_pct, m.material_desc,
  m.criticality AS material_criticality, o.total_value AS total_value_usd,
  r.origin_port AS route_origin, r.destination_plant AS route_dest, r.risk_factor AS route_risk_factor,
  st.priority
FROM st
LEFT JOIN o ON st.po_number = o.po_number
LEFT JOIN dim_vendor v ON o.vendor_id = v.vendor_id
LEFT JOIN dim_material m ON o.material_id = m.material_id
LEFT JOIN dim_carrier c ON st.carrier_id = c.carrier_id
LEFT JOIN dim_shipping_route r ON st.route_id = r.route_id
"""

_AT_RISK = f"""
{_CLEAN}, {_SHIP_TIER},
ar AS (SELECT * FROM st WHERE delay_days > 0 OR priority IN ('CRITICAL', 'HIGH'))
"""

AT_RISK_SHIPMENTS_SQL = f"""
WITH {_AT_RISK}
SELECT shipment_id, po_number, delay_days, priority, order_value FROM ar
"""

RISK_SCAN_TOP6_SQL = f"""
WITH {_AT_RISK}
SELECT CAST(row_number() OVER (ORDER BY delay_days DESC NULLS LAST, shipment_id) AS INTEGER) AS rank,
  shipment_id, po_number, delay_days, shipment_status AS status, priority, delay_reason AS reason
FROM ar ORDER BY rank LIMIT 6
"""

MORNING_RISK_SCAN_SQL = f"""
WITH {_AT_RISK},
top AS (
  SELECT row_number() OVER (ORDER BY delay_days DESC NULLS LAST, shipment_id) AS rk, *
  FROM ar ORDER BY rk LIMIT 6
)
SELECT
  (SELECT count(*) FROM ar) AS total_shipments_at_risk,
  (SELECT coalesce(sum(o.total_value), 0) FROM o WHERE o.po_number IN (SELECT po_number FROM ar))
    AS total_value_at_risk_usd,
  (SELECT coalesce(sum(order_value), 0) FROM ar) AS value_at_risk_as_written,
  (SELECT count(*) FROM ar WHERE priority = 'CRITICAL') AS critical_count,
  (SELECT count(*) FROM ar WHERE priority = 'HIGH') AS high_count,
  (SELECT list({{'shipment_id': shipment_id, 'po_number': po_number, 'delay_days': delay_days,
                 'status': shipment_status, 'priority': priority, 'reason': delay_reason}} ORDER BY rk)
   FROM top) AS top_delayed_shipments
"""

_SCORECARD = f"""
WITH {_CLEAN},
pairs AS (
  SELECT o.po_number, o.vendor_id, o.total_value, coalesce(s.delay_days, 0) AS d
  FROM o LEFT JOIN s ON s.po_number = o.po_number
),
per_vendor AS (
  SELECT vendor_id, count(DISTINCT po_number) AS active_po_count,
    avg(d) AS avg_delay_days, count(*) AS po_count_as_written,
    sum(total_value) AS spend_as_written
  FROM pairs GROUP BY vendor_id
),
spend AS (SELECT vendor_id, sum(total_value) AS total_spend_usd FROM o GROUP BY vendor_id)
SELECT v.vendor_id, v.vendor_name, v.country, v.tier, v.on_time_delivery_pct, v.risk_score,
  coalesce(p.active_po_count, 0) AS active_po_count,
  coalesce(sp.total_spend_usd, 0) AS total_spend_usd,
  coalesce(p.avg_delay_days, 0.0) AS avg_delay_days,
  coalesce(p.po_count_as_written, 0) AS po_count_as_written,
  coalesce(p.spend_as_written, 0) AS spend_as_written
FROM dim_vendor v
LEFT JOIN per_vendor p ON p.vendor_id = v.vendor_id
LEFT JOIN spend sp ON sp.vendor_id = v.vendor_id
"""

VENDOR_SCORECARD_SQL = _SCORECARD

VENDOR_SCORECARD_FILTERED_SQL = (
    f"SELECT * FROM ({_SCORECARD}) x WHERE contains(upper(x.vendor_name), upper(trim('forge')))"
)

DELAY_BAND_SQL = """
WITH s AS (SELECT DISTINCT * FROM fct_shipment)
SELECT route_id, count(delay_days) AS n, avg(delay_days) AS mean,
  quantile_cont(CAST(delay_days AS DOUBLE), 0.05) AS p5,
  quantile_cont(CAST(delay_days AS DOUBLE), 0.95) AS p95
FROM s GROUP BY route_id
"""

# Simulate requests: action 'simulate' or NULL, params valid JSON (NULL as {}).
_SIM = """
sim AS (
  SELECT request_id, submitted_at, coalesce(params, '{}') AS p
  FROM engine_requests
  WHERE (action IS NULL OR action = 'simulate') AND json_valid(coalesce(params, '{}'))
),
sp AS (
  SELECT sim.*, coalesce(json_extract_string(p, '$.scenario'), 'carrier_switch') AS scenario FROM sim
)
"""


def _num(name, default):
    return f"coalesce(TRY_CAST(json_extract_string(p, '$.{name}') AS DOUBLE), {default})"


def _band_rows(metric, mean, sigma):
    s = f"greatest({sigma}, 0.01)"
    return (
        f"SELECT request_id, '{metric}' AS metric, round_even(round({mean}, 9), 2) AS mean, "
        f"round_even(round(({mean}) - 1.6448536 * {s}, 9), 2) AS p5, round_even(round(({mean}) + 1.6448536 * {s}, 9), 2) AS p95 FROM x"
    )


def _point_rows(metric, value):
    return f"SELECT request_id, '{metric}' AS metric, {value} AS mean, NULL::DOUBLE AS p5, NULL::DOUBLE AS p95 FROM x"


SCENARIO_CARRIER_SWITCH_SQL = f"""
WITH {_SIM},
x0 AS (
  SELECT request_id, {_num('pct_rerouted', 50)} / 100 AS pp, {_num('cost_multiplier', 3)} AS mult,
    {_num('base_delay', 7.5)} AS bd, {_num('base_cost', 1034700)} AS bc, {_num('base_otd', 58.3)} AS bo
  FROM sp WHERE scenario = 'carrier_switch'
),
x AS (
  SELECT *, least(98, bo + 33 * pp) AS otd, greatest(0.5, bd - 6.2 * pp) AS delay,
    bc * (1 + 0.15 * pp * (mult - 1)) AS cost FROM x0
)
{_band_rows('otd_pct', 'otd', '1.5')}
UNION ALL {_band_rows('avg_delay_days', 'delay', '0.4')}
UNION ALL {_band_rows('total_cost', 'cost', '0.03 * cost')}
UNION ALL {_point_rows('at_risk_lines', 'greatest(0, round_even(round(6 - 5 * pp, 9), 0))')}
UNION ALL {_point_rows('efficiency', 'round_even(round((otd - bo) / greatest(1, (cost - bc) / 1000), 9), 3)')}
"""

SCENARIO_DUAL_SOURCE_SQL = f"""
WITH {_SIM},
x0 AS (
  SELECT request_id, {_num('split_pct', 30)} / 100 AS s, {_num('secondary_otd', 90)} / 100 AS so,
    {_num('base_delay', 7.5)} AS bd, {_num('base_cost', 1034700)} AS bc, {_num('base_otd', 58.3)} AS bo
  FROM sp WHERE scenario = 'dual_source'
),
x AS (SELECT *, bc * (1 + 0.08 * s) AS cost FROM x0)
{_band_rows('otd_pct', 'least(96, bo + 45 * s * so)', '1.2')}
UNION ALL {_band_rows('avg_delay_days', 'greatest(1, bd - 7 * s * so)', '0.3')}
UNION ALL {_band_rows('total_cost', 'cost', '0.02 * cost')}
UNION ALL {_band_rows('supply_risk_score', 'greatest(0.1, 0.62 - 0.8 * s)', '0.03')}
"""

SCENARIO_BUFFER_STOCK_SQL = f"""
WITH {_SIM},
x0 AS (
  SELECT request_id, {_num('buffer_days', 7)} AS d, {_num('holding_cost_pct', 20)} / 100 AS h,
    {_num('production_stop_risk', 0.45)} AS r, {_num('base_holding_cost', 185000)} AS bh
  FROM sp WHERE scenario = 'buffer_stock'
),
x AS (SELECT *, bh + (d / 365) * h * 360000 AS holding FROM x0)
{_band_rows('stop_risk_pct', '100 * greatest(0.02, r - 0.035 * d)', '1.0')}
UNION ALL {_band_rows('holding_cost', 'holding', '0.04 * holding')}
UNION ALL {_point_rows('avg_buffer_days', 'round_even(round(5.7 + d, 9), 1)')}
UNION ALL {_point_rows('at_risk_lines', 'greatest(0, round_even(round(6 - 0.5 * d, 9), 0))')}
"""

SCENARIO_CONSOLIDATION_SQL = f"""
WITH {_SIM},
x0 AS (
  SELECT request_id, {_num('consolidation_pct', 25)} / 100 AS k,
    {_num('base_cost', 1034700)} AS bc, {_num('base_otd', 58.3)} AS bo
  FROM sp WHERE scenario = 'vendor_consolidation'
),
x AS (SELECT *, bc * (1 - 0.12 * k) AS cost FROM x0)
{_band_rows('otd_pct', 'least(95, bo + 25 * k)', '1.5')}
UNION ALL {_band_rows('total_cost', 'cost', '0.02 * cost')}
"""

LATEST_SCENARIO_RUNS_SQL = f"""
WITH {_SIM}
SELECT CAST(row_number() OVER (ORDER BY submitted_at DESC, request_id DESC) AS INTEGER) AS rank,
  request_id, scenario, submitted_at
FROM sp WHERE scenario IN ('carrier_switch', 'dual_source', 'buffer_stock', 'vendor_consolidation')
ORDER BY rank LIMIT 3
"""

BASELINE_KPIS_SQL = f"""
WITH {_CLEAN}, {_FEATURES}
SELECT count(*) AS shipments,
  100 * avg(CASE WHEN is_delayed = 0 THEN 1.0 ELSE 0.0 END) AS base_otd_pct,
  avg(delay_days) AS base_avg_delay,
  count(*) FILTER (WHERE {_tier()} IN ('CRITICAL', 'HIGH')) AS at_risk_count,
  (SELECT sum(total_value) FROM o WHERE po_number IN (SELECT po_number FROM s)) AS base_cost
FROM ft
"""

VENDOR_BASELINE_SWEEP_SQL = f"""
WITH {_CLEAN}, {_FEATURES},
vb AS (
  SELECT vendor_id, 100 * avg(CASE WHEN is_delayed = 0 THEN 1.0 ELSE 0.0 END) AS base_otd,
    avg(delay_days) AS base_delay
  FROM ft WHERE vendor_id IS NOT NULL GROUP BY vendor_id
),
vc AS (
  SELECT o.vendor_id, coalesce(sum(o.total_value), 0) AS base_cost FROM o
  WHERE o.vendor_id IS NOT NULL AND o.po_number IN (SELECT po_number FROM s) GROUP BY o.vendor_id
),
grid AS (SELECT CAST(g AS INTEGER) AS pct_rerouted FROM range(0, 101, 10) t(g))
SELECT vb.vendor_id, grid.pct_rerouted, vb.base_otd, vb.base_delay, coalesce(vc.base_cost, 0) AS base_cost,
  least(98, vb.base_otd + 33 * grid.pct_rerouted / 100) AS otd_pct,
  greatest(0.5, vb.base_delay - 6.2 * grid.pct_rerouted / 100) AS avg_delay_days,
  coalesce(vc.base_cost, 0) * (1 + 0.15 * (grid.pct_rerouted / 100) * 2) AS total_cost
FROM vb CROSS JOIN grid LEFT JOIN vc ON vc.vendor_id = vb.vendor_id
"""

HASH_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT shipment_id FROM fct_shipment),
b AS (SELECT shipment_id, CAST(('0x' || substr(md5(shipment_id), 1, 4))::INTEGER % 10 AS INTEGER) AS bucket FROM ids)
SELECT shipment_id, bucket, CASE WHEN bucket < 8 THEN 'train' ELSE 'test' END AS split FROM b
"""

UPSERT_SHIPMENT_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT * FROM fct_shipment),
u AS (SELECT DISTINCT * FROM shipment_updates),
latest AS (
  SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY change_seq DESC) = 1
)
SELECT shipment_id, po_number, route_id, carrier_id, transport_mode, ship_date, original_eta,
  revised_eta, actual_delivery_date, delay_days, delay_reason, shipment_status, updated_at
FROM s WHERE shipment_id NOT IN (SELECT shipment_id FROM latest)
UNION ALL
SELECT shipment_id, po_number, route_id, carrier_id, transport_mode, ship_date, original_eta,
  revised_eta, actual_delivery_date, delay_days, delay_reason, shipment_status, updated_at
FROM latest WHERE change_type = 'UPSERT'
"""

LATEST_TRACKING_EVENT_SQL = """
WITH e AS (SELECT DISTINCT * FROM fct_shipment_event),
r AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts DESC, event_id DESC) AS rn,
    count(*) OVER (PARTITION BY shipment_id) AS event_count,
    max(received_at) OVER (PARTITION BY shipment_id) AS last_received_at
  FROM e
)
SELECT shipment_id, event_id, event_type, event_ts, location, event_count, last_received_at
FROM r WHERE rn = 1
"""

_LOG = """
log AS (
  SELECT DISTINCT action_id, recommendation_id, shipment_id, po_number, action_type, action_label,
    executed_by, executed_at, notes, cost_impact, priority, coalesce(status, 'EXECUTED') AS status, outcome
  FROM action_entries
  WHERE action_id IS NOT NULL AND trim(action_id) <> ''
)
"""

APPEND_ACTION_LOG_SQL = f"WITH {_LOG} SELECT * FROM log"

AUDIT_TRAIL_SQL = f"""
WITH {_LOG}
SELECT *, rank() OVER (ORDER BY executed_at DESC NULLS LAST) AS trail_position FROM log
"""

EVENT_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM fct_shipment_event"

BUILD_SHIPMENT_FEATURES_SQL = SHIPMENT_FEATURES_SQL

GOODS_RECEIPT_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM fct_purchase_order),
g AS (SELECT DISTINCT * FROM fct_goods_receipt),
r AS (
  SELECT po_number, count(*) FILTER (WHERE movement_type = '101') AS receipts, sum(quantity_received) AS received_qty,
    sum(quantity_rejected) AS rejected_qty, min(receipt_date) FILTER (WHERE movement_type = '101') AS first_receipt,
    max(receipt_date) FILTER (WHERE movement_type = '101') AS last_receipt
  FROM g GROUP BY po_number
)
SELECT o.po_number, o.vendor_id, o.quantity AS ordered_qty, coalesce(r.receipts, 0) AS receipts,
  coalesce(r.received_qty, 0.0) AS received_qty, coalesce(r.rejected_qty, 0.0) AS rejected_qty,
  coalesce(r.received_qty, 0.0) / nullif(o.quantity, 0) AS fill_rate,
  r.rejected_qty / nullif(r.received_qty, 0) AS reject_rate,
  r.first_receipt, r.last_receipt, date_diff('day', o.delivery_date, r.last_receipt) AS days_after_due
FROM o LEFT JOIN r ON r.po_number = o.po_number
"""

CARRIER_PERFORMANCE_SQL = """
WITH s AS (SELECT DISTINCT * FROM fct_shipment),
e AS (SELECT DISTINCT * FROM fct_shipment_event),
sp AS (
  SELECT carrier_id, count(*) AS shipments, count(delay_days) AS with_delay,
    count(*) FILTER (WHERE delay_days > 0) AS late, avg(delay_days) AS avg_delay_days,
    quantile_cont(CAST(delay_days AS DOUBLE), 0.95) AS p95_delay_days
  FROM s GROUP BY carrier_id
),
ep AS (
  SELECT carrier_id, count(*) AS events,
    count(*) FILTER (WHERE event_type = 'EXCEPTION') AS exceptions,
    count(*) FILTER (WHERE event_type = 'CUSTOMS_HOLD') AS customs_holds,
    avg(epoch(received_at) - epoch(event_ts)) / 3600.0 AS avg_feed_lag_hours,
    count(*) FILTER (WHERE (epoch(received_at) - epoch(event_ts)) / 3600.0 > 24) AS late_reports
  FROM e GROUP BY carrier_id
)
SELECT c.carrier_id, c.carrier_name, c.transit_mode, c.reliability_score,
  coalesce(sp.shipments, 0) AS shipments, CAST(sp.late AS DOUBLE) / nullif(sp.with_delay, 0) AS late_share,
  sp.avg_delay_days, sp.p95_delay_days, coalesce(ep.events, 0) AS events,
  coalesce(ep.exceptions, 0) AS exceptions, coalesce(ep.customs_holds, 0) AS customs_holds,
  ep.avg_feed_lag_hours, coalesce(ep.late_reports, 0) AS late_reports
FROM dim_carrier c LEFT JOIN sp ON sp.carrier_id = c.carrier_id LEFT JOIN ep ON ep.carrier_id = c.carrier_id
"""


DELIVERY_LEAD_TIME_BY_LANE_SQL = """
WITH s AS (SELECT DISTINCT * FROM fct_shipment),
j AS (
  SELECT r.origin_port, r.destination_plant,
         date_diff('day', s.ship_date, s.original_eta) AS planned,
         date_diff('day', s.ship_date, s.actual_delivery_date) AS actual,
         date_diff('day', s.original_eta, s.actual_delivery_date) AS slip
  FROM s LEFT JOIN dim_shipping_route r ON s.route_id = r.route_id
)
SELECT origin_port, destination_plant, count(*) AS shipments, count(actual) AS delivered,
       avg(planned) AS planned_transit_mean, avg(actual) AS actual_transit_mean,
       quantile_cont(CAST(actual AS DOUBLE), 0.5) AS actual_transit_p50,
       quantile_cont(CAST(actual AS DOUBLE), 0.9) AS actual_transit_p90,
       avg(slip) AS mean_slip_days,
       count(*) FILTER (WHERE slip > 0) / nullif(count(slip), 0) AS late_share
FROM j GROUP BY origin_port, destination_plant
"""


VENDOR_DELAY_TREND_SQL = f"""
WITH {_CLEAN},
r AS (
  SELECT o.vendor_id, CAST(date_trunc('month', coalesce(s.ship_date, o.order_date)) AS DATE) AS month,
         s.delay_days
  FROM s LEFT JOIN o ON s.po_number = o.po_number
),
a AS (
  SELECT vendor_id, month, count(*) AS shipments, count(*) - count(delay_days) AS open_shipments,
         count(*) FILTER (WHERE delay_days > 0) AS late_shipments,
         count(*) FILTER (WHERE delay_days > 0) / nullif(count(delay_days), 0) AS late_share,
         avg(delay_days) AS mean_delay_days
  FROM r GROUP BY vendor_id, month
)
SELECT vendor_id, month, shipments, open_shipments, late_shipments, late_share, mean_delay_days,
       CASE WHEN month IS NOT NULL AND 2 * open_shipments <= shipments THEN
         late_share - lag(late_share) OVER (PARTITION BY vendor_id ORDER BY month ASC NULLS LAST)
       END AS late_share_change
FROM a
"""


# ------------------------------------------------------------------ kept tables and checks between tables

SHIPMENT_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM shipment_updates),
r AS (
  SELECT *, NULL::BIGINT AS valid_from_seq, false AS gone FROM (SELECT DISTINCT * FROM fct_shipment)
  UNION ALL
  SELECT * EXCLUDE (change_seq, change_type), change_seq, change_type = 'DELETE' FROM c
),
h AS (
  SELECT *, CAST(count(*) FILTER (WHERE NOT gone) OVER w AS INT) AS version, lead(valid_from_seq) OVER w AS valid_to_seq
  FROM r WINDOW w AS (PARTITION BY shipment_id ORDER BY valid_from_seq NULLS FIRST)
)
SELECT * EXCLUDE (valid_from_seq, gone, version, valid_to_seq), version, valid_from_seq, valid_to_seq FROM h WHERE NOT gone
"""


def _used(name: str, default: float, *scenarios: str) -> str:
    return f"CASE WHEN scenario IN {(*scenarios, '')} THEN {_num(name, default)} END AS {name}"


SCENARIO_RUN_HISTORY_SQL = f"""
WITH {_SIM}
SELECT request_id, scenario, submitted_at,
  {_used("pct_rerouted", 50, "carrier_switch")}, {_used("cost_multiplier", 3, "carrier_switch")},
  {_used("split_pct", 30, "dual_source")}, {_used("secondary_otd", 90, "dual_source")},
  {_used("buffer_days", 7, "buffer_stock")}, {_used("holding_cost_pct", 20, "buffer_stock")},
  {_used("consolidation_pct", 25, "vendor_consolidation")},
  {_used("base_delay", 7.5, "carrier_switch", "dual_source")},
  {_used("base_cost", 1034700, "carrier_switch", "dual_source", "vendor_consolidation")},
  {_used("base_otd", 58.3, "carrier_switch", "dual_source", "vendor_consolidation")},
  {_used("production_stop_risk", 0.45, "buffer_stock")}, {_used("base_holding_cost", 185000, "buffer_stock")}
FROM sp WHERE scenario IN ('carrier_switch', 'dual_source', 'buffer_stock', 'vendor_consolidation')
"""

PROCESS_FLOW_SQL = f"""
WITH {_CLEAN},
t AS (
  SELECT s.shipment_id, CAST(o.order_date AS TIMESTAMP) AS happened, 0 AS kind, 0 AS event_id, '' AS gr_number, 'ORDERED' AS step
  FROM s JOIN o ON s.po_number = o.po_number WHERE o.order_date IS NOT NULL
  UNION ALL
  SELECT DISTINCT shipment_id, event_ts, 1, event_id, '', event_type FROM fct_shipment_event WHERE shipment_id IN (SELECT shipment_id FROM s)
  UNION ALL
  SELECT DISTINCT shipment_id, posted_at, 2, 0, gr_number, 'GOODS_RECEIPT' FROM fct_goods_receipt
  WHERE movement_type = '101' AND shipment_id IN (SELECT shipment_id FROM s)
),
m AS (
  SELECT shipment_id, step AS from_step, lead(step) OVER w AS to_step, (epoch_us(lead(happened) OVER w) - epoch_us(happened)) / 3.6e9 AS hours
  FROM t WINDOW w AS (PARTITION BY shipment_id ORDER BY happened, kind, event_id, gr_number)
)
SELECT from_step, to_step, count(*) AS transitions, count(DISTINCT shipment_id) AS shipments, avg(hours) AS mean_hours,
  quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM m WHERE to_step IS NOT NULL GROUP BY from_step, to_step
"""


def _reference(child: str, column: str, parent: str, key: str) -> str:
    return f"""
SELECT '{child}.{column}' AS child_column, '{parent}' AS parent_table, count(*) AS rows_checked,
  count(*) FILTER (WHERE {column} IS NULL) AS null_keys,
  count(*) FILTER (WHERE {column} IN (SELECT {key} FROM {parent})) AS matched,
  count(*) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {parent})
    AND upper(trim({column})) IN (SELECT upper(trim({key})) FROM {parent})) AS matched_when_cleaned,
  count(*) FILTER (WHERE upper(trim({column})) NOT IN (SELECT upper(trim({key})) FROM {parent})) AS broken
FROM (SELECT DISTINCT * FROM {child})"""


REFERENCE_CHECK_SQL = "\nUNION ALL".join((
    _reference("dim_shipping_route", "destination_plant", "dim_plant", "plant_id"),
    _reference("fct_purchase_order", "plant_id", "dim_plant", "plant_id"),
    _reference("fct_goods_receipt", "plant_id", "dim_plant", "plant_id"),
    _reference("fct_purchase_order", "vendor_id", "dim_vendor", "vendor_id"),
    _reference("fct_purchase_order", "material_id", "dim_material", "material_id"),
    _reference("fct_shipment", "route_id", "dim_shipping_route", "route_id"),
    _reference("fct_shipment", "carrier_id", "dim_carrier", "carrier_id"),
    _reference("fct_shipment_event", "carrier_id", "dim_carrier", "carrier_id"),
    _reference("fct_shipment", "po_number", "fct_purchase_order", "po_number"),
    _reference("fct_goods_receipt", "po_number", "fct_purchase_order", "po_number"),
    _reference("action_entries", "po_number", "fct_purchase_order", "po_number"),
    _reference("fct_shipment_event", "shipment_id", "fct_shipment", "shipment_id"),
    _reference("fct_goods_receipt", "shipment_id", "fct_shipment", "shipment_id"),
    _reference("action_entries", "shipment_id", "fct_shipment", "shipment_id"),
))

ALTERNATIVE_VENDORS_SQL = f"""
WITH {_CLEAN},
u AS (
  SELECT material_id, vendor_id, count(*) AS orders FROM o
  WHERE material_id IS NOT NULL AND vendor_id IS NOT NULL GROUP BY material_id, vendor_id
)
SELECT u.material_id, u.vendor_id, u.orders, v.on_time_delivery_pct AS vendor_otd_pct, count(a.vendor_id) AS alternatives,
  first(a.vendor_id ORDER BY a.on_time_delivery_pct DESC NULLS LAST, a.risk_score NULLS LAST, a.vendor_id) AS best_vendor_id,
  first(a.on_time_delivery_pct ORDER BY a.on_time_delivery_pct DESC NULLS LAST, a.risk_score NULLS LAST, a.vendor_id) AS best_vendor_otd_pct
FROM u LEFT JOIN dim_vendor v ON u.vendor_id = v.vendor_id
LEFT JOIN (SELECT u.material_id, d.* FROM u JOIN dim_vendor d ON u.vendor_id = d.vendor_id) a
  ON a.material_id = u.material_id AND a.vendor_id <> u.vendor_id
GROUP BY u.material_id, u.vendor_id, u.orders, v.on_time_delivery_pct
"""

DERIVED_TABLE_SIZES_SQL = f"""
WITH {_LOG}
SELECT t.table_name, CASE t.table_name
  WHEN 'action_log' THEN (SELECT count(*) FROM log)
  WHEN 'simulation_results' THEN (SELECT count(*) FROM engine_requests WHERE action IS NULL OR action = 'simulate')
  ELSE (SELECT count(DISTINCT shipment_id) FROM fct_shipment) END AS row_count
FROM (VALUES ('shipment_features'), ('delay_predictions'), ('recommendations'), ('action_log'), ('simulation_results')) t(table_name)
"""

# The feature table over the shipments as they are after all changes.
REFRESH_SHIPMENT_FEATURES_SQL = SHIPMENT_FEATURES_SQL.replace(
    "s AS (SELECT DISTINCT * FROM fct_shipment)", f"s AS ({UPSERT_SHIPMENT_CHANGES_SQL})")

SAFETY_STOCK_REVIEW_SQL = f"""
WITH {_CLEAN},
d AS (SELECT o.material_id, s.delay_days FROM s JOIN o ON s.po_number = o.po_number WHERE s.delay_days IS NOT NULL),
m AS (SELECT material_id, coalesce(safety_stock_days, 10) AS current_days FROM dim_material),
c AS (
  SELECT m.material_id, m.current_days, count(d.delay_days) AS shipments, count(*) FILTER (WHERE d.delay_days > m.current_days) AS over_stock
  FROM m LEFT JOIN d ON d.material_id = m.material_id GROUP BY m.material_id, m.current_days
),
n AS (
  SELECT c.material_id, min(days) AS needed_days FROM c, range(0, 2000) r(days)
  WHERE shipments > 0 AND 20 * (SELECT count(*) FROM d WHERE d.material_id = c.material_id AND d.delay_days > days) <= shipments
  GROUP BY c.material_id
)
SELECT c.material_id, c.shipments, c.current_days, c.over_stock / nullif(c.shipments, 0) AS stop_risk,
  CAST(n.needed_days AS INT) AS needed_days, CAST(CASE WHEN n.needed_days > c.current_days THEN n.needed_days - c.current_days WHEN n.needed_days IS NOT NULL THEN 0 END AS INT) AS missing_days
FROM c LEFT JOIN n ON n.material_id = c.material_id
"""


def _known(name: str, key: str) -> str:
    return f"""{name}_known AS (
  SELECT a.shipment_id, count(*) AS {name}_deliveries, avg(b.delay_days) AS {name}_mean_delay
  FROM r a JOIN r b ON a.{key} = b.{key} AND b.actual_delivery_date < a.ship_date AND b.shipment_id <> a.shipment_id
  WHERE b.delay_days IS NOT NULL GROUP BY a.shipment_id
)"""


# Each shipment joined to all known deliveries of its groups: exact, and only fit for small tables.
POINT_IN_TIME_FEATURES_SQL = f"""
WITH {_CLEAN},
r AS (SELECT s.*, o.vendor_id FROM s LEFT JOIN o ON s.po_number = o.po_number),
{_known("route", "route_id")}, {_known("vendor", "vendor_id")}, {_known("carrier", "carrier_id")}
SELECT r.shipment_id, r.ship_date, r.delay_days,
  coalesce(route_deliveries, 0) AS route_deliveries, route_mean_delay,
  coalesce(vendor_deliveries, 0) AS vendor_deliveries, vendor_mean_delay,
  coalesce(carrier_deliveries, 0) AS carrier_deliveries, carrier_mean_delay
FROM r LEFT JOIN route_known USING (shipment_id) LEFT JOIN vendor_known USING (shipment_id) LEFT JOIN carrier_known USING (shipment_id)
"""
