"""Raw inputs of a table folder and the shared, materialised order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelrisk.operators.orders import RawInputs, build_order_table
from parcelrisk.session import derived_path, fingerprint
from parcelrisk.sources.store import latest_version, write_version
from parcelrisk.sources.tables import read_csv_table, read_table, table_path

ORDER_TABLE_INPUTS = [
    "shop_orders",
    "shop_customers",
    "order_items",
    "products",
    "category_translation",
    "sellers",
    "order_reviews",
    "order_payments",
    "geolocation",
]

# Bumped when the order table's definition changes, so older materialisations are not reused.
ORDER_TABLE_REVISION = 1


def raw_inputs(spark: SparkSession, tables_dir: str, csv: bool = False) -> RawInputs:
    """The nine raw tables of ``tables_dir``, bound by column name; with ``csv``, from ``<name>.csv`` exports."""
    def read(name: str) -> DataFrame:
        if csv:
            return read_csv_table(spark, f"{tables_dir.rstrip('/')}/{name}.csv", name)
        return read_table(spark, tables_dir, name)

    return RawInputs(
        orders=read("shop_orders"),
        customers=read("shop_customers"),
        items=read("order_items"),
        products=read("products"),
        translation=read("category_translation"),
        sellers=read("sellers"),
        reviews=read("order_reviews"),
        payments=read("order_payments"),
        geolocation=read("geolocation"),
    )


def order_table_location(spark: SparkSession, tables_dir: str) -> str:
    """Where the order table built from ``tables_dir`` is materialised."""
    key = fingerprint(spark, [table_path(tables_dir, n) for n in ORDER_TABLE_INPUTS], ORDER_TABLE_REVISION)
    return derived_path(spark, "order-table", key)


def order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table of ``tables_dir``: built and written once, then read from Parquet.

    Reading the written table cuts the lineage of the nine-table build, so a
    lost executor re-reads Parquet instead of recomputing the joins.
    """
    location = order_table_location(spark, tables_dir)
    path = latest_version(spark, location)
    if path is None:
        path = write_version(build_order_table(raw_inputs(spark, tables_dir)), location)
    return spark.read.parquet(path)
