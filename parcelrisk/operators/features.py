"""Model features: imputation, baselines for partial requests, route distances, one-hot slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.columns import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, UNKNOWN
from parcelrisk.operators.ranks import grouped_exact_median
from parcelrisk.operators.stats import exact_medians, grouped_approx_median, modes


def feature_frame(table: DataFrame) -> DataFrame:
    """Order id, the sixteen features (numerics as doubles) and the label, gaps not yet filled."""
    return table.select(
        "order_id",
        *[F.col(c) for c in CATEGORICAL_FEATURES],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        F.col(LABEL).cast("int").alias(LABEL),
    )


def medians_as_dict(medians: DataFrame) -> dict[str, float | None]:
    """Collect a (feature, median) table of a fixed feature list into a dict."""
    return {row["feature"]: row["median"] for row in medians.collect()}


def impute(features: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill categoricals with 'unknown' and each numeric with its median."""
    filled = {c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in CATEGORICAL_FEATURES}
    filled.update({c: F.coalesce(F.col(c), F.lit(medians.get(c)).cast("double")) for c in NUMERIC_FEATURES})
    return features.withColumns(filled)


def imputation_medians(table: DataFrame) -> DataFrame:
    """Exact median of each numeric feature over the order table (one pass for all twelve)."""
    return exact_medians(feature_frame(table), NUMERIC_FEATURES)


def imputed_features(table: DataFrame) -> DataFrame:
    """Sixteen filled features and the label per order."""
    features = feature_frame(table)
    return impute(features, medians_as_dict(exact_medians(features, NUMERIC_FEATURES)))


def baseline_values(features: DataFrame, medians: dict[str, float | None] | None = None) -> DataFrame:
    """Default per feature: mode of each categorical (ties to the smallest), median of each numeric.

    ``medians`` are those of ``features``, if they are known already.

    Gaps in categoricals count as 'unknown'. Gaps in numerics need no filling: with their median
    put in, the median stays the same.
    """
    text = modes(impute(features, {}), CATEGORICAL_FEATURES).select(
        "feature", F.col("mode").alias("text_value"), F.lit(None).cast("double").alias("number_value")
    )
    if medians is None:
        medians = medians_as_dict(exact_medians(features, NUMERIC_FEATURES))
    numbers = [(c, None, medians[c]) for c in NUMERIC_FEATURES]
    return text.unionByName(features.sparkSession.createDataFrame(numbers, text.schema))


def route_distance(table: DataFrame, exact: bool = True) -> DataFrame:
    """Median unimputed distance per directed (seller state, customer state) route.

    A hot route is ranked across many tasks (see ``ranks``).
    """
    routes = table.where(
        F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull() & F.col("distance_deg").isNotNull()
    ).select("seller_state", "customer_state", "distance_deg")
    keys = ["seller_state", "customer_state"]
    if exact:
        return grouped_exact_median(routes, keys, "distance_deg", name="median_distance")
    return grouped_approx_median(routes, keys, "distance_deg", name="median_distance")
