"""Scoring queries: request validation and completion, batch risk scores, what-if scenarios, open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.operators import features as feats
from parcelrisk.operators import reports
from parcelrisk.operators.drift import feature_drift
from parcelrisk.operators.scoring import REQUEST_KEYS, complete_requests as complete, explain, scenario_grid as grid_of, score, unseen_values
from parcelrisk.plans.inputs import order_table
from parcelrisk.plans.training import ensure_bundle
from parcelrisk.sources.bundle import load_bundle
from parcelrisk.sources.requests import parse_requests, rejects, valid_requests, validation_report
from parcelrisk.sources.sinks import write_json_records
from parcelrisk.sources.store import new_version_path
from parcelrisk.sources.tables import read_table

# Order statuses that will never be delivered, so are not followed up.
CLOSED_STATUSES = ["canceled", "unavailable"]


def table_lookups(table: DataFrame) -> tuple[dict[str, object], DataFrame]:
    """Baseline values (as a dict) and the route table of an order table."""
    baseline = {}
    for row in feats.baseline_values(feats.feature_frame(table)).collect():
        baseline[row["feature"]] = row["text_value"] if row["text_value"] is not None else row["number_value"]
    return baseline, feats.route_distance(table)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request row: valid or not, with a reason for rejects."""
    return validation_report(parse_requests(read_table(spark, tables_dir, "risk_requests")))


def request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid requests with payload and reason (the batch quarantine)."""
    return rejects(parse_requests(read_table(spark, tables_dir, "risk_requests")))


def complete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen model features of every valid request, gaps filled from routes and baselines."""
    baseline, routes = table_lookups(order_table(spark, tables_dir))
    requests = valid_requests(parse_requests(read_table(spark, tables_dir, "risk_requests")))
    return complete(requests, baseline, routes)


def delay_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk score of every valid request with the saved model: probability (4 places), band, model."""
    bundle = load_bundle(spark, ensure_bundle(spark, tables_dir))
    requests = valid_requests(parse_requests(read_table(spark, tables_dir, "risk_requests")))
    return score(complete(requests, bundle.baseline, bundle.routes), bundle, REQUEST_KEYS)


def run_batch_scoring(spark: SparkSession, requests: DataFrame, bundle_path: str, output_location: str) -> dict[str, str]:
    """Score a batch of raw requests: JSON score records and a quarantine of rejects, as new versions."""
    bundle = load_bundle(spark, bundle_path)
    parsed = parse_requests(requests)
    scores = score(complete(valid_requests(parsed), bundle.baseline, bundle.routes), bundle, REQUEST_KEYS)
    base = new_version_path(output_location)
    write_json_records(scores, f"{base}/scores", order_by=None)
    rejects(parsed).write.parquet(f"{base}/rejects")
    return {"scores": f"{base}/scores", "rejects": f"{base}/rejects"}


def scenario_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if inputs for every seller state, customer state, category and payment type combination."""
    table = order_table(spark, tables_dir)
    baseline, routes = table_lookups(table)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return grid_of(reports.value_domains(table), routes, baseline, partitions)


def scenario_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded risk of every what-if scenario with the saved model."""
    bundle = load_bundle(spark, ensure_bundle(spark, tables_dir))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scenarios = grid_of(reports.value_domains(order_table(spark, tables_dir)), bundle.routes, bundle.baseline, partitions)
    return score(scenarios, bundle, ["seller_state", "customer_state", "category", "payment_type"], None)


def score_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of every order not yet delivered (and not closed), for proactive follow-up."""
    bundle = load_bundle(spark, ensure_bundle(spark, tables_dir))
    is_open = F.col("delivered_ts").isNull() & ~F.col("order_status").isin(CLOSED_STATUSES)
    open_orders = feats.feature_frame(order_table(spark, tables_dir).where(is_open))
    # The bundle's baselines of the numeric features are the medians of this order table.
    return score(feats.impute(open_orders, bundle.baseline), bundle, ["order_id"])


def explain_delay_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid request and feature: how much its value raises or lowers the risk against the usual value."""
    bundle = load_bundle(spark, ensure_bundle(spark, tables_dir))
    requests = valid_requests(parse_requests(read_table(spark, tables_dir, "risk_requests")))
    return explain(complete(requests, bundle.baseline, bundle.routes), bundle, REQUEST_KEYS)


def unseen_request_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States, categories and payment types of valid requests that no past order has."""
    requests = valid_requests(parse_requests(read_table(spark, tables_dir, "risk_requests")))
    return unseen_values(requests, reports.value_domains(order_table(spark, tables_dir)))


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model feature: how far the values that requests give have moved from past orders, to tell when to retrain."""
    requests = valid_requests(parse_requests(read_table(spark, tables_dir, "risk_requests")))
    found = feature_drift(order_table(spark, tables_dir), requests)
    return found.withColumnsRenamed({"past_values": "order_values", "recent_values": "request_values"})
