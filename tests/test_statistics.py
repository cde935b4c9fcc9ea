"""Order statistics, the split and ROC AUC against brute-force answers on small inputs built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelrisk.columns import NUMERIC_FEATURES
from parcelrisk.operators.features import baseline_values
from parcelrisk.operators.metrics import auc_of_counts, exact_roc_auc
from parcelrisk.operators.ranks import grouped_exact_median, grouped_exact_quantiles
from parcelrisk.operators.split import class_weights, latest_split, split_quotas, stratified_split, training_counts
from parcelrisk.operators.stats import exact_medians, grouped_approx_median, modes


@pytest.fixture(params=["true", "false"], ids=["one range", "several ranges"])
def ranges(spark, request):
    """Small inputs fit one sorted range; without coalescing they are cut into several, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def _grouped_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    # One hot group holds most rows; others are small, one has a single value, one only nulls.
    for _ in range(3000):
        rows.append(("hot", float(rng.randint(0, 400))))
    for g in range(20):
        for _ in range(rng.randint(1, 12)):
            rows.append((f"g{g}", rng.choice([1.5, 2.0, 2.0, 7.25, -3.0, None])))
    rows.append(("single", 42.0))
    rows.append(("empty", None))
    return rows


def test_grouped_exact_median_matches_numpy(spark, ranges):
    rows = _grouped_rows()
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in grouped_exact_median(df, ["k"], "v").collect()}
    expected = {}
    for k in {k for k, _ in rows}:
        values = [v for kk, v in rows if kk == k and v is not None]
        if values:
            expected[k] = float(np.median(values))
    assert {k: v for k, v in got.items() if v is not None} == pytest.approx(expected)


def test_medians_of_large_and_small_groups(spark, ranges):
    values = np.random.default_rng(5).normal(size=120_010)
    groups = np.where(np.arange(len(values)) < 120_000, "large", "small")
    df = spark.createDataFrame(pd.DataFrame({"k": groups, "v": values}))
    got = {r["k"]: r["median"] for r in grouped_exact_median(df, ["k"], "v").collect()}
    assert got == {"large": np.median(values[:120_000]), "small": np.median(values[120_000:])}


def test_exact_medians_of_columns(spark, ranges):
    rows = [(float(i % 17), None if i % 5 == 0 else float(i), None) for i in range(501)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {r["feature"]: r["median"] for r in exact_medians(df, ["a", "b", "c"]).collect()}
    assert got["a"] == float(np.median([r[0] for r in rows]))
    assert got["b"] == float(np.median([r[1] for r in rows if r[1] is not None]))
    assert got["c"] is None


def test_approx_median_within_rank_error(spark):
    rows = _grouped_rows()
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in grouped_approx_median(df, ["k"], "v", accuracy=1_000).collect()}
    hot = sorted(v for k, v in rows if k == "hot")
    rank_low = sum(1 for v in hot if v < got["hot"]) / len(hot)
    rank_high = sum(1 for v in hot if v <= got["hot"]) / len(hot)
    assert rank_low - 0.01 <= 0.5 <= rank_high + 0.01


def test_modes_break_ties_to_smallest(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("b", None), ("a", "y"), (None, "y")], "p string, q string")
    got = {r["feature"]: r["mode"] for r in modes(df, ["p", "q"]).collect()}
    assert got == {"p": "a", "q": "x"}


def test_stratified_split_is_exact_and_repeatable(spark, ranges):
    rng = random.Random(3)
    rows = [(f"o{i:05d}", 1 if rng.random() < 0.07 else 0) for i in range(4001)]
    df = spark.createDataFrame(rows, "order_id string, is_late int")
    first = {r["order_id"]: r["is_test"] for r in stratified_split(df).collect()}
    second = {r["order_id"]: r["is_test"] for r in stratified_split(df).collect()}
    assert first == second and len(first) == len(rows)
    n_pos = sum(y for _, y in rows)
    n_test, test_pos = split_quotas(len(rows), n_pos)
    assert n_test == math.ceil(0.2 * len(rows))
    assert sum(first.values()) == n_test
    assert sum(1 for o, y in rows if y == 1 and first[o]) == test_pos


def test_roc_auc_matches_pair_count(spark, ranges):
    rng = random.Random(11)
    rows = [(round(rng.random(), 2), 1 if rng.random() < 0.3 else 0) for _ in range(700)]
    rows += [(None, 1), (0.5, None)]
    df = spark.createDataFrame(rows, "s double, is_late int")
    got = exact_roc_auc(df, "s").first()["roc_auc"]
    pos = [s for s, y in rows if y == 1 and s is not None]
    neg = [s for s, y in rows if y == 0 and s is not None]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)


def test_roc_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "s double, is_late int")
    assert exact_roc_auc(df, "s").first()["roc_auc"] is None


def test_roc_auc_of_more_pairs_than_a_long_holds(spark):
    many = 5_000_000_000
    counts = [(0.2, 0, many, 0), (0.5, many, many, many)]
    df = spark.createDataFrame(counts, "_s double, _pos long, _neg long, below long")
    assert auc_of_counts(df).first()["roc_auc"] == pytest.approx(0.75)


def test_latest_rows_are_held_out_with_ties_by_key(spark, ranges):
    times = [f"2018-01-{d:02d} 10:00:00" for d in (5, 3, 3, 3, 3, 1, 2)]
    rows = [(f"o{i}", t) for i, t in enumerate(times)] + [("none", None)]
    df = spark.createDataFrame(rows, "order_id string, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    split = {r["order_id"]: r["is_test"] for r in latest_split(df, "t", test_fraction=0.4).collect()}
    assert {k for k, held_out in split.items() if held_out} == {"o0", "o3", "o4"} and len(split) == 7
    assert latest_split(df.where("t is null"), "t").count() == 0


def test_quantiles_lie_between_neighbours(spark, ranges):
    df = spark.createDataFrame([("a", v) for v in (4, 1, 3, 2)] + [("b", 7), ("a", None)], "k string, v int")
    found = {r["k"]: tuple(r)[1:] for r in grouped_exact_quantiles(df, ["k"], "v", {"half": 0.5, "most": 0.9}).collect()}
    assert found == {"a": (4, 2.5, pytest.approx(3.7)), "b": (1, 7, 7)}


def test_weights_of_classes():
    assert class_weights(training_counts(100, 10)) == {0: 80 / 144, 1: 5.0}
    assert class_weights({0: 4, 1: 0}) == {0: 0.5, 1: None}


def test_baselines_are_modes_and_medians(spark):
    numbers = [f"cast({i} + id as double) {c}" for i, c in enumerate(NUMERIC_FEATURES)]
    features = spark.range(3).selectExpr("if(id = 0, 'RJ', 'SP') seller_state", "cast(null as string) customer_state", "'toys' category", "cast(id as string) payment_type", *numbers)
    found = {r["feature"]: r["text_value"] or r["number_value"] for r in baseline_values(features).collect()}
    assert found == {"seller_state": "SP", "customer_state": "unknown", "category": "toys", "payment_type": "0"} | {c: i + 1.0 for i, c in enumerate(NUMERIC_FEATURES)}
