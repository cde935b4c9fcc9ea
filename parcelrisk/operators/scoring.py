"""Completing partial requests, what-if scenario grids and risk scoring with a saved bundle.

Scoring is row-wise: a join with the small route table, the baseline values as
literals, and the pipeline's transform. The same code serves batch and streaming
inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.columns import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from parcelrisk.functions.risk import risk_level, round_half_even
from parcelrisk.operators.models import late_probability
from parcelrisk.sources.bundle import Bundle

ROUTE_KEYS = ["seller_state", "customer_state"]


REQUEST_KEYS = ("request_id", "received_at")


def complete_requests(
    requests: DataFrame, baseline: dict[str, object], routes: DataFrame, keep: tuple[str, ...] = REQUEST_KEYS
) -> DataFrame:
    """The sixteen model features per request: given values first, then route median, then baseline.

    Each field defaults on its own (a given total price leaves the average price
    and payment value at their defaults); a given 0 is a value. ``routes`` is
    (seller_state, customer_state, median_distance).
    """
    route = routes.select(*ROUTE_KEYS, F.col("median_distance").alias("_route_distance"))
    joined = requests.join(route, ROUTE_KEYS, "left")

    def default(feature: str):
        return F.lit(baseline.get(feature))

    values = {
        "payment_type": F.coalesce(F.col("payment_type"), default("payment_type").cast("string")),
        "distance_deg": F.coalesce(F.col("distance_deg"), F.col("_route_distance"), default("distance_deg").cast("double")),
    }
    for feature in NUMERIC_FEATURES:
        if feature != "distance_deg":
            values[feature] = F.coalesce(F.col(feature).cast("double"), default(feature).cast("double"))
    return joined.select(
        *keep, *[F.col(c) for c in CATEGORICAL_FEATURES[:3]], *[values[c].alias(c) for c in ["payment_type", *NUMERIC_FEATURES]]
    )


def scenario_grid(domains: DataFrame, routes: DataFrame, baseline: dict[str, object], partitions: int) -> DataFrame:
    """Every combination of the four categorical domains with default amounts.

    ``domains`` is (feature, value) as from the value-domain report. The grid is
    generated by exploding the domain lists: the state pairs first, spread over
    ``partitions`` tasks, then categories and payment types inside each task.
    Distance is the route median, else the baseline median; price and freight are
    baseline totals with the averages set to the totals and payment value to
    their sum.
    """
    lists = domains.groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("values"))
    row = lists.agg(*[F.max(F.when(F.col("feature") == c, F.col("values"))).alias(c) for c in CATEGORICAL_FEATURES])
    pairs = row.select(
        F.explode("seller_state").alias("seller_state"), "customer_state", "category", "payment_type"
    ).select("seller_state", F.explode("customer_state").alias("customer_state"), "category", "payment_type")
    pairs = pairs.repartition(partitions)
    grid = pairs.select(
        *ROUTE_KEYS, F.explode("category").alias("category"), "payment_type"
    ).select(*ROUTE_KEYS, "category", F.explode("payment_type").alias("payment_type"))

    def base(feature: str):
        return F.lit(baseline.get(feature)).cast("double")

    route = routes.select(*ROUTE_KEYS, F.col("median_distance").alias("_route_distance"))
    grid = grid.join(route, ROUTE_KEYS, "left")
    price, freight = base("total_price"), base("total_freight")
    return grid.select(
        *CATEGORICAL_FEATURES,
        F.coalesce(F.col("_route_distance"), base("distance_deg")).alias("distance_deg"),
        price.alias("total_price"),
        price.alias("avg_price"),
        freight.alias("total_freight"),
        freight.alias("avg_freight"),
        base("item_count").alias("item_count"),
        base("payment_installments").alias("payment_installments"),
        (price + freight).alias("payment_value"),
        base("payment_count").alias("payment_count"),
        base("approval_time_hours").alias("approval_time_hours"),
        base("purchase_month").alias("purchase_month"),
        base("purchase_dayofweek").alias("purchase_dayofweek"),
    )


def score(rows: DataFrame, bundle: Bundle, keep: tuple[str, ...] | list[str], round_places: int | None = 4) -> DataFrame:
    """``keep`` columns plus delay_probability, risk_level (on the unrounded value) and model name."""
    scored = late_probability(bundle.model, rows.select(*keep, *[c for c in FEATURES if c not in keep]))
    p = F.col("probability")
    shown = round_half_even(p, round_places) if round_places is not None else p
    return scored.select(*keep, shown.alias("delay_probability"), risk_level(p).alias("risk_level"), F.lit(bundle.model_name).alias("model"))


def explain(rows: DataFrame, bundle: Bundle, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """For each row and feature: ``delay_probability``, and the ``effect`` that the feature's value has on it.

    The effect is what the probability loses when only this feature gets its baseline value. A row is
    scored once as it is and once per feature, all in the task that holds it.
    """
    scored = late_probability(bundle.model, rows.select(*keep, *FEATURES)).withColumnRenamed("probability", "delay_probability")
    versions = scored.withColumn("feature", F.explode(F.array(*[F.lit(c) for c in FEATURES])))
    usual = {c: F.when(F.col("feature") == c, F.lit(bundle.baseline.get(c)).cast(scored.schema[c].dataType)).otherwise(F.col(c)) for c in FEATURES}
    changed = late_probability(bundle.model, versions.withColumns(usual))
    return changed.select(*keep, "feature", "delay_probability", (F.col("delay_probability") - F.col("probability")).alias("effect"))


def unseen_values(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """Values of the categorical features in ``requests`` that ``domains`` (``feature``, ``value``) lacks, with the number of requests."""
    given = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES])).alias("g")
    counts = requests.select(given).where("g.value is not null").groupBy("g.feature", "g.value").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(domains, ["feature", "value"], "left_anti")
