"""Checks of raw tables before a build: the values of each column, and rows without a partner in another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: ``table_name``, ``column_name``, ``row_count``, ``null_count``, ``distinct_count``.

    Values are counted one by one before they are counted per column, so a frequent value is combined
    where it stands. Text is compared exactly. A table without rows has zeros.
    """
    # Adding zero makes -0.0 and 0.0 the same text, as they are the same number.
    texts = {f.name: (F.col(f"`{f.name}`") + 0.0 if f.dataType.typeName() == "double" else F.col(f"`{f.name}`")).cast("string") for f in table.schema}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), text.alias("value")) for c, text in texts.items()])).alias("p")
    counts = table.select(pairs).groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    columns = table.sparkSession.createDataFrame([(name, c) for c in table.columns], "table_name string, column_name string")
    numbers = ["row_count", "null_count", "distinct_count"]
    return columns.join(found, "column_name", "left").na.fill(0, numbers).select("table_name", "column_name", *numbers)


def key_coverage(table: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """One row: ``row_count`` of ``table``, its ``null_keys``, and rows ``unmatched`` in ``other``.

    Rows are counted per key before the tables meet, so neither a frequent key nor repeats in ``other`` multiply rows.
    """
    counts = table.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    known = other.select(F.col(other_key).alias("_key"), F.lit(True).alias("known")).distinct()
    joined = counts.join(known, "_key", "left")

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    missing = F.col("_key").isNull()
    return joined.agg(rows(F.lit(True)).alias("row_count"), rows(missing).alias("null_keys"), rows(~missing & F.col("known").isNull()).alias("unmatched"))
