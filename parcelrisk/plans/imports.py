"""Import of the raw tables from CSV exports, with a profile to check what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parcelrisk.operators.profile import column_profile
from parcelrisk.plans.build import run_build
from parcelrisk.plans.inputs import ORDER_TABLE_INPUTS
from parcelrisk.sources.store import new_version_path
from parcelrisk.sources.tables import import_csv_table, table_path


def run_import(spark: SparkSession, exports_dir: str, output_location: str) -> DataFrame:
    """Import ``<name>.csv`` of all nine tables and build the order table from them; return the profile of every column.

    Under ``output_location``, ``raw/`` gets the imported tables as Parquet and ``orders/`` the order
    table, each as a new version that replaces the one before. Every export is read once.
    """
    raw = new_version_path(f"{output_location.rstrip('/')}/raw")
    for name in ORDER_TABLE_INPUTS:
        import_csv_table(spark, f"{exports_dir.rstrip('/')}/{name}.csv", name).write.parquet(table_path(raw, name))
    run_build(spark, raw, f"{output_location.rstrip('/')}/orders")
    return reduce(DataFrame.unionByName, [column_profile(spark.read.parquet(table_path(raw, name)), name) for name in ORDER_TABLE_INPUTS])
