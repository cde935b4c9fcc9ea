"""Training, batch scoring and the scoring streams on a small model: the stream equals batch scoring."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelrisk.columns import FEATURES
from parcelrisk.operators.models import GRADIENT_BOOSTING, RANDOM_FOREST, ModelSettings, best_model, classifiers
from parcelrisk.operators.scoring import REQUEST_KEYS, complete_requests, explain, score, unseen_values
from parcelrisk.plans import scoring
from parcelrisk.plans.inputs import order_table
from parcelrisk.plans.scoring import run_batch_scoring
from parcelrisk.plans.training import backtest, run_training
from parcelrisk.sources.bundle import load_bundle
from parcelrisk.sources.requests import parse_requests, valid_requests
from parcelrisk.streaming.scoring import StreamOutputs, read_output, run_until_caught_up, start_scoring_streams

SMALL = ModelSettings(forest_trees=3, forest_depth=3, forest_min_rows_per_leaf=5, boosting_rounds=3, boosting_depth=2)


@pytest.fixture(scope="module")
def bundle_path(spark, data_root):
    table = order_table(spark, os.path.join(data_root, "sf0.001"))
    return run_training(spark, table, tempfile.mkdtemp(prefix="bundle-test-"), SMALL)


def _made_up_requests(spark):
    # Scoring requests made up for the test: valid, partial, invalid and repeated ones.
    payloads = [
        {"seller_state": "SP", "customer_state": "RJ", "product_category_name_english": "toys", "total_price": 80},
        {"seller_state": "SP", "customer_state": "SP", "product_category_name_english": "unknown"},
        {"seller_state": "XX", "customer_state": "YY", "product_category_name_english": "never_seen", "purchase_month": "7"},
        {"seller_state": 5, "customer_state": "RJ", "product_category_name_english": "toys"},
    ]
    rows = [(i, json.dumps(p)) for i, p in enumerate(payloads)] + [(9, "{broken"), (0, json.dumps(payloads[0]))]
    return spark.createDataFrame(rows, "request_id long, payload string").select(
        "request_id",
        F.lit("2024-05-01 10:00:00").cast("timestamp_ntz").alias("sent_at"),
        F.lit("2024-05-01 10:00:01").cast("timestamp_ntz").alias("received_at"),
        "payload",
    )


def test_bundle_and_reports(spark, bundle_path):
    bundle = load_bundle(spark, bundle_path)
    assert bundle.model_name in (RANDOM_FOREST, GRADIENT_BOOSTING)
    comparison = spark.read.parquet(f"{bundle_path}/comparison")
    assert comparison.count() == 2


def test_written_metrics_follow_from_the_test_predictions(spark, bundle_path):
    chosen = spark.read.parquet(f"{bundle_path}/comparison").where("chosen").collect()
    assert len(chosen) == 1
    rows = [(r["probability"], r["is_late"]) for r in spark.read.parquet(f"{bundle_path}/test_predictions").collect()]
    hits = sum(y for p, y in rows if p > 0.5)
    alerts, late = sum(p > 0.5 for p, _ in rows), sum(y for _, y in rows)
    assert chosen[0]["precision"] == pytest.approx(hits / alerts if alerts else 0)
    assert chosen[0]["recall"] == pytest.approx(hits / late)
    wins = sum((p > q) + 0.5 * (p == q) for p, y in rows for q, z in rows if y and not z)
    assert chosen[0]["roc_auc"] == pytest.approx(wins / (late * (len(rows) - late)))


def test_importance_report_is_ranked(spark, bundle_path):
    path = f"{bundle_path}/reports/feature_importance"
    rows = spark.read.csv(path, header=True, schema="rank int, feature string, importance double").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r["importance"], r["feature"]))
    assert all(r["feature"].startswith(("cat__", "num__")) for r in rows)


def test_best_model_has_the_highest_f1_and_ties_go_to_the_first():
    assert best_model({"a": {"f1": 0.2}, "b": {"f1": 0.3}}) == "b"
    assert best_model({"a": {"f1": 0.3}, "b": {"f1": 0.3}}) == "a"


def test_batch_scoring_writes_records_and_rejects(spark, bundle_path):
    paths = run_batch_scoring(spark, _made_up_requests(spark), bundle_path, tempfile.mkdtemp(prefix="scores-test-"))
    records = spark.read.json(paths["scores"]).collect()
    assert sorted(r["request_id"] for r in records) == [0, 0, 1, 2]
    assert all(0 <= r["delay_probability"] <= 1 for r in records)
    assert sorted(r["request_id"] for r in spark.read.parquet(paths["rejects"]).collect()) == [3, 9]


def test_stream_equals_batch(spark, bundle_path):
    bundle = load_bundle(spark, bundle_path)
    requests = _made_up_requests(spark)
    folder = tempfile.mkdtemp(prefix="requests-test-")
    requests.coalesce(2).write.mode("overwrite").parquet(f"{folder}/risk_requests.parquet")

    batch = score(complete_requests(valid_requests(parse_requests(requests)), bundle.baseline, bundle.routes), bundle, REQUEST_KEYS)
    outputs = StreamOutputs(tempfile.mkdtemp(prefix="streams-test-"))
    run_until_caught_up(start_scoring_streams(spark, f"{folder}/risk_requests.parquet", bundle, outputs))
    schema = "request_id bigint, received_at timestamp_ntz, delay_probability double, risk_level string, model string"
    streamed = read_output(spark, outputs, "scores", schema)

    def rows(df):
        return sorted(tuple(r) for r in df.select("request_id", "delay_probability", "risk_level", "model").collect())

    assert rows(streamed) == rows(batch)
    assert len(rows(batch)) == 4
    rejects = read_output(spark, outputs, "rejects", "request_id bigint, received_at timestamp_ntz, payload string, reject_reason string")
    assert sorted(r["request_id"] for r in rejects.collect()) == [3, 9]
    assert rows(read_output(spark, outputs, "alerts", schema)) == [r for r in rows(batch) if r[2] != "low"]

    # Running again resumes from the checkpoints: nothing is scored twice.
    run_until_caught_up(start_scoring_streams(spark, f"{folder}/risk_requests.parquet", bundle, outputs))
    assert rows(read_output(spark, outputs, "scores", schema)) == rows(batch)


def test_written_metrics_document(spark, bundle_path, data_root):
    document = spark.read.json(f"{bundle_path}/reports/metrics").first()
    orders = order_table(spark, os.path.join(data_root, "sf0.001"))
    late = orders.where("is_late = 1").count()
    balance = document["target_balance"]
    assert (balance["orders"], balance["late_count"], balance["on_time_count"]) == (orders.count(), late, orders.count() - late)
    comparison = {r["model"]: r for r in spark.read.parquet(f"{bundle_path}/comparison").collect()}
    assert comparison[document["best_model"]]["chosen"]
    assert all(document["models"][name]["f1"] == row["f1"] for name, row in comparison.items())


def test_explained_effects_are_differences_to_the_baseline(spark, bundle_path):
    bundle = load_bundle(spark, bundle_path)
    requests = complete_requests(valid_requests(parse_requests(_made_up_requests(spark))), bundle.baseline, bundle.routes)
    rows = explain(requests, bundle, REQUEST_KEYS).collect()
    assert len(rows) == 4 * len(FEATURES)
    given = {r["request_id"]: r.asDict() for r in requests.collect()}
    scores = {r["request_id"]: r["delay_probability"] for r in score(requests, bundle, REQUEST_KEYS, None).collect()}
    for r in rows:
        assert r["delay_probability"] == scores[r["request_id"]]
        if given[r["request_id"]][r["feature"]] == bundle.baseline[r["feature"]]:
            assert r["effect"] == 0
    # One effect computed the long way round.
    usual = requests.where("request_id = 2").withColumn("purchase_month", F.lit(bundle.baseline["purchase_month"]))
    without = score(usual, bundle, REQUEST_KEYS, None).first()["delay_probability"]
    assert [r["effect"] for r in rows if r["request_id"] == 2 and r["feature"] == "purchase_month"] == [pytest.approx(scores[2] - without)]


def test_unseen_values_of_requests(spark):
    requests = valid_requests(parse_requests(_made_up_requests(spark)))
    domains = spark.createDataFrame([("customer_state", "SP"), ("customer_state", "RJ"), ("seller_state", "SP"), ("category", "toys")], "feature string, value string")
    found = sorted(map(tuple, unseen_values(requests, domains).collect()))
    assert found == [("category", "never_seen", 1), ("category", "unknown", 1), ("customer_state", "YY", 1), ("seller_state", "XX", 1)]


def test_open_orders_are_those_on_their_way(spark, bundle_path, data_root, monkeypatch):
    monkeypatch.setattr(scoring, "ensure_bundle", lambda *_: bundle_path)
    tables = os.path.join(data_root, "sf0.001")
    found = scoring.score_open_orders(spark, tables).collect()
    orders = order_table(spark, tables).where("delivered_ts is null").collect()
    assert {r["order_id"] for r in found} == {r["order_id"] for r in orders if r["order_status"] not in ("canceled", "unavailable")}
    assert found and all(r["risk_level"] == ("high" if r["delay_probability"] >= 0.61005 else r["risk_level"]) for r in found)


def test_candidates_are_set_as_documented():
    forest, boosting = classifiers(ModelSettings()).values()
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getMinInstancesPerNode(), forest.getWeightCol()) == (80, 10, 20, "weight")
    assert (boosting.getMaxIter(), boosting.getStepSize(), boosting.getMaxDepth(), boosting.getWeightCol()) == (80, 0.07, 3, "weight")


def test_models_hold_up_on_later_orders(spark, data_root):
    table = order_table(spark, os.path.join(data_root, "sf0.01"))
    found = {r["model"]: r for r in backtest(table).collect()}
    assert set(found) == {RANDOM_FOREST, GRADIENT_BOOSTING}
    times = sorted((r["purchase_ts"], r["order_id"], r["is_late"]) for r in table.where("purchase_ts is not null").collect())
    latest = times[-math.ceil(0.2 * len(times)) :]
    for r in found.values():
        assert (r["train_orders"], r["test_orders"], r["late_test_orders"]) == (len(times) - len(latest), len(latest), sum(t[2] for t in latest))
        assert r["late_test_orders"] >= 30 and 0.6 <= r["roc_auc"] <= 1
