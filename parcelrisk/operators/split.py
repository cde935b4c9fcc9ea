"""Exact stratified hold-out split and balanced class weights.

``randomSplit`` and ``sampleBy`` give only approximately sized samples, and a
window partitioned by the label would run in two tasks. Instead every order
gets a seeded 64-bit hash of its id; within each class the orders with the
smallest (hash, id) up to the class quota form the test set. The quota-th hash
is found with the distributed order statistic of ``ranks``, so the selection is
exact, repeatable for any partitioning, and never gathers a class in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelrisk.columns import LABEL, SPLIT_SEED, TEST_FRACTION
from parcelrisk.operators.ranks import values_at_ranks


def split_quotas(n: int, n_pos: int, test_fraction: float = TEST_FRACTION) -> tuple[int, int]:
    """(test rows, late test rows): ceil(fraction * n) and round(n_pos * n_test / n), halves to even."""
    n_test = math.ceil(test_fraction * n) if n else 0
    test_pos = round(n_pos * n_test / n) if n else 0
    return n_test, test_pos


def class_counts(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """(rows, rows with label 1) of ``df``; a two-row aggregate fetched to the driver."""
    counts = {row[label]: row["count"] for row in df.groupBy(label).count().collect()}
    return sum(counts.values()), counts.get(1, 0)


def stratified_split(
    df: DataFrame,
    key: str = "order_id",
    label: str = LABEL,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """``key`` and ``is_test`` for every row: exactly the class quotas are test rows."""
    n, n_pos = class_counts(df, label)
    n_test, test_pos = split_quotas(n, n_pos, test_fraction)
    quota = {1: test_pos, 0: n_test - test_pos}

    hashed = df.select(key, F.col(label).cast("int").alias(label), F.xxhash64(F.lit(seed), F.col(key)).alias("_h"))

    def ranks(_n):
        return [F.when(F.col(label) == 1, F.lit(quota[1] - 1)).otherwise(F.lit(quota[0] - 1))]

    cut = values_at_ranks(hashed, [label], "_h", ranks).select(
        label, F.col("value_0").alias("_cut"), F.col("below_0").alias("_below")
    )
    cut = cut.withColumn("_need", F.when(F.col(label) == 1, F.lit(quota[1])).otherwise(F.lit(quota[0])) - F.col("_below"))
    tagged = hashed.join(F.broadcast(cut), label, "left")

    # Rows strictly below the cut hash are in; rows on the cut hash (a 64-bit tie) are taken by id.
    clear = tagged.where(F.col("_cut").isNull() | (F.col("_h") != F.col("_cut"))).select(
        key, F.coalesce(F.col("_h") < F.col("_cut"), F.lit(False)).alias("is_test")
    )
    tied = tagged.where(F.col("_h") == F.col("_cut"))
    tied = tied.select(
        key, (F.row_number().over(Window.partitionBy(label).orderBy(key)) <= F.col("_need")).alias("is_test")
    )
    return clear.unionByName(tied)


def training_counts(n: int, n_pos: int, test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Training rows with label 0 and 1 that the stratified split leaves of ``n`` rows, ``n_pos`` of them with label 1."""
    n_test, test_pos = split_quotas(n, n_pos, test_fraction)
    return {0: (n - n_pos) - (n_test - test_pos), 1: n_pos - test_pos}


def class_weights(counts: dict[int, int]) -> dict[int, float | None]:
    """The balanced weight total / (2 * rows) of each class; None for a class without rows."""
    return {label: sum(counts.values()) / (2 * rows) if rows else None for label, rows in counts.items()}


def latest_split(df: DataFrame, time: str, key: str = "order_id", test_fraction: float = TEST_FRACTION) -> DataFrame:
    """``df`` with ``is_test`` for the latest ceil(fraction * rows) rows by ``time``, ties by ``key``; rows without a time are left out.

    The first test row is found by exact ranks: its time among the counts of distinct times, then its
    key among the rows of that time. No step sorts all rows in one task.
    """
    timed = df.where(F.col(time).isNotNull())
    n = timed.count()
    if not n:
        return timed.withColumn("is_test", F.lit(False))
    first = n - math.ceil(test_fraction * n)
    at = values_at_ranks(timed, [], time, lambda _: [F.lit(first)]).first()
    tied = timed.where(F.col(time) == F.lit(at["value_0"]))
    from_key = values_at_ranks(tied, [], key, lambda _: [F.lit(first - at["below_0"])]).first()["value_0"]
    later = (F.col(time) > F.lit(at["value_0"])) | ((F.col(time) == F.lit(at["value_0"])) & (F.col(key) >= F.lit(from_key)))
    return timed.withColumn("is_test", later)
