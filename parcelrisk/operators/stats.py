"""Medians, exact or from sketches, and modes of many columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.operators.ranks import grouped_exact_median


def _long_format(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_kv")
    ).select("_kv.feature", "_kv.value")


def _all_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _pos int")


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``feature`` and the exact ``median`` of its non-null values (null if none).

    All columns are handled in one pass over a (feature, value) long format.
    """
    medians = grouped_exact_median(_long_format(df, columns), ["feature"], "value")
    return (
        F.broadcast(_all_features(df, columns))
        .join(medians, "feature", "left")
        .orderBy("_pos")
        .select("feature", "median")
    )


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 1_000) -> DataFrame:
    """One row per column: a median within a rank error of ``1 / accuracy`` (an actual value of the column)."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns])
    stacked = row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("median")) for c in columns])).alias("_kv")
    ).select("_kv.feature", "_kv.median")
    return stacked


def grouped_approx_median(
    values: DataFrame, keys: Sequence[str], value: str, accuracy: int = 1_000, name: str = "median"
) -> DataFrame:
    """Per-group median within a rank error of ``1 / accuracy``; the sketch merge has bounded memory."""
    return (
        values.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias(name))
    )


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: its most frequent non-null value, ties to the smallest in code-point order.

    Counts are taken per (column, value), so a dominant value is combined map-side
    and never gathered into one task.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_kv")
    ).select("_kv.feature", "_kv.value")
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").count()
    best = counts.groupBy("feature").agg(
        F.min_by("value", F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))).alias("mode")
    )
    return F.broadcast(_all_features(df, columns)).join(best, "feature", "left").orderBy("_pos").select("feature", "mode")
