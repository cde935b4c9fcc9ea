"""How far the values of model features have moved between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.columns import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from parcelrisk.operators.ranks import with_all_sums_below

# Decimals to which numbers are rounded, so that the same amount from two sources is one value.
PLACES = 6


def value_counts(past: DataFrame, recent: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``feature``, ``value`` and how often it stands in ``past`` and in ``recent``; nulls are left out."""
    def counted(df: DataFrame, side: str) -> DataFrame:
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns]))
        pairs = df.select(values.alias("v")).select("v.feature", (F.round("v.value", PLACES) if kind == "double" else F.col("v.value")).alias("value"))
        counts = pairs.where("value is not null").groupBy("feature", "value").count()
        return counts.select("feature", "value", *[(F.col("count") if s == side else F.lit(0).cast("long")).alias(s) for s in ("past", "recent")])

    both = counted(past, "past").unionByName(counted(recent, "recent"))
    return both.groupBy("feature", "value").agg(F.sum("past").alias("past"), F.sum("recent").alias("recent"))


def feature_drift(past: DataFrame, recent: DataFrame) -> DataFrame:
    """Per model feature: ``past_values`` and ``recent_values`` (non-null), and ``drift`` from 0 (equal shares) to 1.

    For numbers, drift is the largest gap between the two cumulative shares (the Kolmogorov-Smirnov
    distance); for text, half the summed gaps between the shares of each value (the total variation
    distance). It is null where a side has no value.
    """
    numbers = with_all_sums_below(value_counts(past, recent, NUMERIC_FEATURES, "double"), ["feature"], "value", ["past", "recent"])
    up_to = [F.try_divide(F.col(f"below_{s}") + F.col(s), F.col(f"total_{s}")) for s in ("past", "recent")]
    numeric = numbers.groupBy("feature").agg(F.max("total_past").alias("past_values"), F.max("total_recent").alias("recent_values"), F.max(F.abs(up_to[0] - up_to[1])).alias("drift"))

    texts = value_counts(past, recent, CATEGORICAL_FEATURES, "string")
    totals = texts.groupBy("feature").agg(F.sum("past").alias("past_values"), F.sum("recent").alias("recent_values"))
    # One row per feature, so at most four rows are broadcast.
    shares = texts.join(F.broadcast(totals), "feature")
    gap = F.abs(F.try_divide("past", "past_values") - F.try_divide("recent", "recent_values"))
    text = shares.groupBy("feature", "past_values", "recent_values").agg((F.sum(gap) / 2).alias("drift"))

    every = past.sparkSession.createDataFrame([(c,) for c in FEATURES], "feature string")
    found = every.join(numeric.unionByName(text), "feature", "left")
    # Sums of fractions may end a little above 1.
    drift = F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift"))
    return found.fillna(0, ["past_values", "recent_values"]).select("feature", "past_values", "recent_values", drift.alias("drift"))
