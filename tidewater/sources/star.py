"""Load the procurement star schema and give each table its clean grain.

The raw exports repeat some rows exactly (retries of the extract). A table
whose copies share a key is reduced to one row per key with a keyed
aggregate, which Spark combines map-side before the shuffle, so a hot key
never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.schemas import COPY_KEYS, schema_of

MASTER_TABLES = ("dim_plant", "dim_carrier", "dim_shipping_route", "dim_vendor", "dim_material")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw parquet table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def one_row_per_key(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` where rows with equal keys are exact copies.

    Copies are equal in every column, so a plain DISTINCT over the key and
    the wanted columns keeps exactly one row per key. DISTINCT runs as a
    hash aggregate (partial map-side, then per key), reads only the wanted
    columns, and needs no sort, unlike a keyed first-row pick over text.
    """
    if columns is not None:
        df = df.select(key, *[c for c in columns if c != key])
    return df.distinct()


@dataclass
class Star:
    """Lazily loaded tables of one data set, each at its clean grain."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _unique: set[str] = field(default_factory=set, repr=False)

    def with_table(self, name: str, rows: DataFrame) -> Star:
        """The same tables with ``rows``, which hold no copies, in place of one of them."""
        return Star(self.spark, self.data_dir, {**self._cache, name: rows}, {*self._unique, name})

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """The table with exact copies removed (master tables are already unique).

        ``columns`` limits the result to the key and those columns, read and
        deduplicated without the others.
        """
        df = self.raw(name)
        key = COPY_KEYS.get(name)
        if key and name not in self._unique:
            return one_row_per_key(df, key, columns)
        return df if columns is None else df.select(*dict.fromkeys([*([key] if key else []), *columns]))

    def view(self, name: str) -> DataFrame:
        """The table with exact copies removed, for callers that use only some columns.

        One row is picked per key, so Spark reads the key and the columns in use,
        where a DISTINCT would read and compare them all.
        """
        key = COPY_KEYS.get(name)
        return self.raw(name).dropDuplicates([key]) if key else self.raw(name)

    def shipment_columns(self, *columns: str) -> DataFrame:
        return self.table("fct_shipment", list(columns))

    def order_columns(self, *columns: str) -> DataFrame:
        return self.table("fct_purchase_order", list(columns))

    @property
    def shipments(self) -> DataFrame:
        return self.table("fct_shipment")

    @property
    def orders(self) -> DataFrame:
        return self.table("fct_purchase_order")

    @property
    def vendors(self) -> DataFrame:
        return self.raw("dim_vendor")

    @property
    def materials(self) -> DataFrame:
        return self.raw("dim_material")

    @property
    def plants(self) -> DataFrame:
        return self.raw("dim_plant")

    @property
    def carriers(self) -> DataFrame:
        return self.raw("dim_carrier")

    @property
    def routes(self) -> DataFrame:
        return self.raw("dim_shipping_route")


def load_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(spark, data_dir)
