"""Exact ranks and medians of groups of any size.

Spark's exact ``median`` merges every distinct value of a group in one task, so a
group holding a third of the rows (one hot route, the whole table for a global
median) becomes one huge task. Here the distinct values are counted first and then
sorted into ranges, as for a global sort. A rank is what the ranges before hold plus
a running sum inside its own range, so a hot group is spread over as many tasks as
its values need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrisk.session import checkpointed


def with_all_sums_below(counts: DataFrame, keys: Sequence[str], value: str, amounts: Sequence[str]) -> DataFrame:
    """Add ``below_<amount>`` and ``total_<amount>``: the group's sums of each amount over smaller values, and over all values.

    ``counts`` has one row per group and value. Groups with a null key are left out.
    """
    # A row's range must stay the same for both uses below, also when a task runs again.
    placed = checkpointed(counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()))
    group, inside = Window.partitionBy(*keys), Window.partitionBy(*keys, "_range").orderBy(value)
    ranges = placed.groupBy(*keys, "_range").agg(*[F.sum(a).alias(f"_held_{a}") for a in amounts])
    before = [(F.sum(f"_held_{a}").over(group.orderBy("_range")) - F.col(f"_held_{a}")).alias(f"_before_{a}") for a in amounts]
    totals = [F.sum(f"_held_{a}").over(group).alias(f"total_{a}") for a in amounts]
    below = {f"below_{a}": F.col(f"_before_{a}") + F.sum(a).over(inside) - F.col(a) for a in amounts}
    joined = placed.join(ranges.select(*keys, "_range", *before, *totals), [*keys, "_range"])
    return joined.withColumns(below).drop("_range", *[f"_before_{a}" for a in amounts])


def with_sums_below(counts: DataFrame, keys: Sequence[str], value: str, amount: str) -> DataFrame:
    """``with_all_sums_below`` for one amount, with the sums named ``below`` and ``total``."""
    return with_all_sums_below(counts, keys, value, [amount]).withColumnsRenamed({f"below_{amount}": "below", f"total_{amount}": "total"})


def values_at_ranks(values: DataFrame, keys: Sequence[str], value: str, ranks: Callable[[Column], list[Column]]) -> DataFrame:
    """Exact values at given ranks of each group's ascending non-null ``value``.

    ``ranks`` maps the group's row count to 0-based rank expressions. The result has the
    ``keys``, ``n`` (non-null count) and, for each rank i, ``value_i`` (the value at that
    rank) and ``below_i`` (how many values are strictly smaller).
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_sums_below(counts, keys, "_v", "_c").withColumnRenamed("total", "n")
    picks = []
    for i, rank in enumerate(ranks(F.col("n"))):
        hit = (F.col("below") <= rank) & (rank < F.col("below") + F.col("_c"))
        picks += [F.max(F.when(hit, F.col("_v"))).alias(f"value_{i}"), F.max(F.when(hit, F.col("below"))).alias(f"below_{i}")]
    return ranked.groupBy(*keys, "n").agg(*picks)


def grouped_exact_median(values: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two middle ones."""
    picked = values_at_ranks(values, keys, value, lambda n: [F.floor((n - 1) / 2), F.floor(n / 2)])
    middle = (F.col("value_0").cast("double") + F.col("value_1").cast("double")) / 2
    return picked.select(*keys, middle.alias(name))


def grouped_exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """``keys``, ``n`` and one column for each of ``quantiles`` (name: share), interpolated between neighbouring values."""
    def position(q: float) -> Column:
        return F.lit(q) * (F.col("n") - 1)

    shares = list(quantiles.values())
    picked = values_at_ranks(values, keys, value, lambda n: [edge(position(q)) for q in shares for edge in (F.floor, F.ceil)])
    found = []
    for i, (name, q) in enumerate(quantiles.items()):
        low, high = F.col(f"value_{2 * i}").cast("double"), F.col(f"value_{2 * i + 1}").cast("double")
        found.append((low + (high - low) * (position(q) - F.floor(position(q)))).alias(name))
    return picked.select(*keys, "n", *found)
