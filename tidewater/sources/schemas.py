"""Declared schemas of the raw procurement and shipment tables.

Reading with a declared schema avoids an inference pass over the data and
makes a drifted source fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}

SHIPMENT_COLUMNS = (
    "shipment_id string, po_number string, route_id string, carrier_id string, "
    "transport_mode string, ship_date date, original_eta date, revised_eta date, "
    "actual_delivery_date date, delay_days int, delay_reason string, "
    "shipment_status string, updated_at timestamp"
)

RAW_SCHEMAS: dict[str, str] = {
    "dim_plant": "plant_id string, plant_name string",
    "dim_carrier": (
        "carrier_id string, carrier_name string, reliability_score double, transit_mode string"
    ),
    "dim_shipping_route": (
        "route_id string, origin_port string, destination_plant string, risk_factor double"
    ),
    "dim_vendor": (
        "vendor_id string, vendor_name string, on_time_delivery_pct double, risk_score double, "
        "avg_lead_time_days double, country string, tier string"
    ),
    "dim_material": (
        "material_id string, material_desc string, criticality string, safety_stock_days int"
    ),
    "fct_purchase_order": (
        "po_number string, vendor_id string, material_id string, plant_id string, "
        "order_date date, delivery_date date, quantity double, unit_price double, "
        "total_value double, currency string, status string"
    ),
    "fct_shipment": SHIPMENT_COLUMNS,
    "shipment_updates": (
        "change_seq bigint, change_type string, shipment_id string, po_number string, "
        "route_id string, carrier_id string, transport_mode string, ship_date date, "
        "original_eta date, revised_eta date, actual_delivery_date date, delay_days int, "
        "delay_reason string, shipment_status string, updated_at timestamp"
    ),
    "fct_shipment_event": (
        "event_id bigint, shipment_id string, event_type string, event_ts timestamp, "
        "received_at timestamp, location string, carrier_id string, remarks string"
    ),
    "fct_goods_receipt": (
        "gr_number string, po_number string, shipment_id string, plant_id string, "
        "receipt_date date, movement_type string, quantity_received double, "
        "quantity_rejected double, storage_location string, posted_at timestamp"
    ),
    "action_entries": (
        "action_id string, recommendation_id string, shipment_id string, po_number string, "
        "action_type string, action_label string, executed_by string, executed_at timestamp, "
        "notes string, cost_impact double, priority string, status string, outcome string"
    ),
    "engine_requests": "request_id bigint, action string, params string, submitted_at timestamp",
}

# Keys whose equal values mark exact copies of one row in the raw exports.
COPY_KEYS: dict[str, str] = {
    "fct_purchase_order": "po_number",
    "fct_shipment": "shipment_id",
    "shipment_updates": "change_seq",
    "fct_shipment_event": "event_id",
    "fct_goods_receipt": "gr_number",
}


def struct_of(columns: str) -> StructType:
    """A schema from ``name type, ...`` text (the simple types above)."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind.lower()], True))
    return StructType(fields)


def schema_of(table: str) -> StructType:
    return struct_of(RAW_SCHEMAS[table])
