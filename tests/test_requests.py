"""Request validation and completion on payloads made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from parcelrisk.operators.scoring import complete_requests
from parcelrisk.sources.requests import parse_requests, rejects, valid_requests

GOOD = {"seller_state": "SP", "customer_state": "RJ", "product_category_name_english": "toys"}


def _requests(spark, payloads):
    rows = [(i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id long, payload string").withColumn(
        "received_at", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    )


def test_reasons(spark):
    payloads = [
        json.dumps(GOOD),
        None,
        "{not json",
        "[1, 2]",
        json.dumps({**GOOD, "seller_state": None}),
        json.dumps({k: v for k, v in GOOD.items() if k != "customer_state"}),
        json.dumps({**GOOD, "payment_type": 3}),
        json.dumps({**GOOD, "total_price": "12.50", "item_count": 2, "payment_type": None}),
        json.dumps({**GOOD, "total_price": "12,50"}),
        json.dumps({**GOOD, "avg_freight": True}),
        json.dumps({**GOOD, "extra": {"nested": 1}}),
    ]
    parsed = parse_requests(_requests(spark, payloads)).orderBy("request_id").collect()
    reasons = [r["reject_reason"] for r in parsed]
    assert reasons == [
        None,
        "payload is null",
        "payload is not valid JSON",
        "payload is not a JSON object",
        "seller_state is missing or not a string",
        "customer_state is missing or not a string",
        "payment_type is not a string",
        None,
        "total_price is not a number",
        "avg_freight is not a number",
        None,
    ]
    assert [r["is_valid"] for r in parsed] == [r is None for r in reasons]
    assert parsed[7]["total_price"] == 12.5 and parsed[7]["item_count"] == 2.0


def test_rejects_keep_payload(spark):
    out = rejects(parse_requests(_requests(spark, ["{not json", json.dumps(GOOD)]))).collect()
    assert [(r["payload"], r["reject_reason"]) for r in out] == [("{not json", "payload is not valid JSON")]


def test_completion_prefers_given_then_route_then_baseline(spark):
    payloads = [
        json.dumps({**GOOD, "approx_distance": 0, "total_price": 99.0}),
        json.dumps(GOOD),
        json.dumps({**GOOD, "seller_state": "AM"}),
    ]
    requests = valid_requests(parse_requests(_requests(spark, payloads)))
    routes = spark.createDataFrame([("SP", "RJ", 3.5)], "seller_state string, customer_state string, median_distance double")
    baseline = {"payment_type": "credit_card", "distance_deg": 9.0, "total_price": 50.0, "avg_price": 40.0}
    out = {r["request_id"]: r for r in complete_requests(requests, baseline, routes).collect()}
    assert out[0]["distance_deg"] == 0.0 and out[0]["total_price"] == 99.0 and out[0]["avg_price"] == 40.0
    assert out[1]["distance_deg"] == 3.5 and out[1]["payment_type"] == "credit_card"
    assert out[2]["distance_deg"] == 9.0


def test_payload_is_one_whole_object(spark):
    good = json.dumps(GOOD)
    payloads = [good + " garbage", good + good, good + "}", good + "]", " " + good + "\n", good[:-1] + ', "x": 1, "x": 2}', json.dumps({**GOOD, "avg_price": "12.5\n"})]
    parsed = parse_requests(_requests(spark, payloads)).orderBy("request_id").collect()
    assert [r["is_valid"] for r in parsed] == [False, False, False, False, True, True, False]


def test_filter_does_not_repeat_the_parse(spark):
    plan = valid_requests(parse_requests(_requests(spark, ["{}"])))._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan and not any("parse" in line.lower() for line in plan.splitlines() if "Filter" in line)
