"""Report writers: CSV with a header in rank order, JSON records, a metrics JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_report(df: DataFrame, path: str, order_by: str = "rank") -> None:
    """Write a small report as one headed CSV file, sorted by ``order_by``.

    Reports here have one row per category or feature slot, so a single sorted
    partition is cheap and keeps the file in rank order.
    """
    df.coalesce(1).sortWithinPartitions(order_by).write.mode("errorifexists").option("header", True).csv(path)


def write_json_records(df: DataFrame, path: str, order_by: str | None = "rank") -> None:
    """Write rows as JSON lines, sorted by ``order_by`` when given."""
    ordered = df.coalesce(1).sortWithinPartitions(order_by) if order_by else df
    ordered.write.mode("errorifexists").json(path)
