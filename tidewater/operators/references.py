"""Check every reference between the tables and list the keys that lead nowhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidewater.operators.lookups import normalised_key
from tidewater.sources.schemas import schema_of
from tidewater.sources.star import Star

# Parent table of each column that refers to one; a parent's key is its first column.
REFERENCES = {
    "dim_shipping_route": {"destination_plant": "dim_plant"},
    "fct_purchase_order": {"plant_id": "dim_plant", "vendor_id": "dim_vendor", "material_id": "dim_material"},
    "fct_shipment": {"route_id": "dim_shipping_route", "carrier_id": "dim_carrier", "po_number": "fct_purchase_order"},
    "fct_shipment_event": {"carrier_id": "dim_carrier", "shipment_id": "fct_shipment"},
    "fct_goods_receipt": {"plant_id": "dim_plant", "po_number": "fct_purchase_order", "shipment_id": "fct_shipment"},
    "action_entries": {"po_number": "fct_purchase_order", "shipment_id": "fct_shipment"},
}

NAMES = {(f"{child}.{column}", parent) for child, columns in REFERENCES.items() for column, parent in columns.items()}
CLASSES = ("null_keys", "matched", "matched_when_cleaned", "broken")

REPORT_SCHEMA = "child_column string, parent_table string, rows_checked bigint, " + ", ".join(f"{c} bigint" for c in CLASSES)


def _use(child_column: str | None, parent: str, key: str) -> Column:
    return F.struct(
        F.lit(child_column).cast("string").alias("child_column"), F.lit(parent).alias("parent_table"), F.col(key).alias("key"))


def _keys(star: Star) -> DataFrame:
    """Number of rows per reference and key, and every parent key as a row without a reference."""
    tables = set(REFERENCES) | {parent for _, parent in NAMES}
    found = None
    for table in sorted(tables):
        columns = REFERENCES.get(table, {})
        rows = star.raw(table).distinct() if table == "action_entries" else star.table(table, [*schema_of(table).names[:1], *columns])
        uses = [_use(f"{table}.{c}", parent, c) for c, parent in columns.items()]
        if table in {parent for _, parent in NAMES}:
            uses.append(_use(None, table, rows.columns[0]))
        part = rows.select(F.inline(F.array(*uses)))
        found = part if found is None else found.unionByName(part)
    return found.groupBy("child_column", "parent_table", "key").agg(F.count("*").alias("n"))


def classified_keys(star: Star) -> DataFrame:
    """Each reference and key with its number of rows and its class.

    Rows are counted per key before anything else, so a key in a tenth of all
    rows is a single row from then on. Children and parents then meet in one
    shuffle by cleaned key, which serves both kinds of match.
    """
    cleaned = Window.partitionBy("parent_table", "cleaned")
    exact = Window.partitionBy("parent_table", "cleaned", "key")
    parent = F.col("child_column").isNull() & F.col("key").isNotNull()
    marked = _keys(star).withColumn("cleaned", normalised_key(F.col("key"))).withColumns({
        "same": F.max(parent).over(exact), "alike": F.max(parent).over(cleaned)})
    return marked.where("child_column IS NOT NULL").select(
        "child_column", "parent_table", "key", "n",
        F.when(F.col("key").isNull(), "null_keys").when(F.col("same"), "matched").when(F.col("alike"), "matched_when_cleaned").otherwise("broken").alias("class"))


def write_reference_check(star: Star, write) -> DataFrame:
    """One row per reference with its rows by class; the broken keys go to ``write`` as a table.

    Both come from the same pass: the rows are summed while the broken keys
    are written.
    """
    seen = Observation("references")
    names = sorted(NAMES)
    sums = [F.coalesce(F.sum(F.when((F.col("child_column") == child) & (F.col("class") == c), F.col("n"))), F.lit(0)).alias(f"{i} {c}")
            for i, (child, _) in enumerate(names) for c in CLASSES]
    write(classified_keys(star).observe(seen, *sums).where("class = 'broken'").drop("class"))
    found = seen.get
    rows = [(child, parent, [found[f"{i} {c}"] for c in CLASSES]) for i, (child, parent) in enumerate(names)]
    return star.spark.createDataFrame([(child, parent, sum(n), *n) for child, parent, n in rows], REPORT_SCHEMA)
