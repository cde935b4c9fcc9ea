"""Past late rates, drift and learnt promises on a few orders made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelrisk.columns import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from parcelrisk.operators.drift import feature_drift
from parcelrisk.operators.history import delay_history
from parcelrisk.operators.promises import promise_backtest


def orders(spark, rows, schema):
    table = spark.createDataFrame(rows, schema)
    return table.withColumns({c: F.col(c).cast("timestamp_ntz") for c in table.columns if c.endswith("_ts")})


def test_history_counts_only_what_was_delivered_before_the_purchase(spark):
    rows = [
        ("first", "2018-01-01", "2018-01-05", 1, 1, "s", "SP", "RJ"),
        ("same moment", "2018-01-05", "2018-01-09", 0, 0, "s", "SP", "RJ"),
        ("after", "2018-01-06", None, None, 0, "s", "SP", None),
        ("other seller", "2018-01-10", "2018-01-20", 0, 0, "t", "SP", "RJ"),
        ("backwards", "2018-02-01", "2018-01-01", -9, 0, "u", "MG", "MG"),
        ("unknown", "2018-03-01", "2018-03-02", 0, 0, None, None, "RJ"),
        ("untimed", None, "2018-01-02", 2, 1, "t", "BA", "BA"),
    ]
    schema = "order_id string, purchase_ts string, delivered_ts string, delay_days long, is_late int, seller_id string, seller_state string, customer_state string"
    table = orders(spark, rows, schema)
    assert {r[0]: tuple(r)[1:] for r in delay_history(table).collect()} == {
        "first": (0, None, 0, None),
        "same moment": (0, None, 0, None),
        "after": (1, 1.0, 0, None),
        "other seller": (1, 1.0, 2, 0.5),
        "backwards": (0, None, 0, None),
        "unknown": (0, None, 0, None),
        "untimed": (0, None, 0, None),
    }
    assert delay_history(table.limit(0)).count() == 0


def test_drift_of_numbers_and_text(spark):
    schema = ", ".join([f"{c} string" for c in CATEGORICAL_FEATURES] + [f"{c} double" for c in NUMERIC_FEATURES])

    def rows(*given):
        return spark.createDataFrame([tuple(g.get(c) for c in FEATURES) for g in given], schema)

    past = rows({"seller_state": "SP", "category": "a", "item_count": 1.0, "avg_price": 0.1 + 0.2}, {"seller_state": "RJ", "category": "b", "item_count": 2.0}, {"item_count": 3.0}, {"item_count": 4.0})
    recent = rows({"seller_state": "SP", "category": "A", "item_count": 2.0, "avg_price": 0.3}, {"item_count": 9.0, "payment_value": 0.0})
    found = {r[0]: tuple(r)[1:] for r in feature_drift(past, recent).collect()}
    assert set(found) == set(FEATURES)
    assert found["seller_state"] == (2, 1, 0.5)
    assert found["category"] == (2, 1, 1.0)
    # At 4 all past orders are counted, and half of the recent ones.
    assert found["item_count"] == (4, 2, 0.5)
    assert found["avg_price"] == (1, 1, 0.0)
    assert found["payment_value"] == (0, 1, None)
    assert found["payment_type"] == (0, 0, None)
    assert {r[3] for r in feature_drift(past, recent.limit(0)).collect()} == {None}


def test_promises_come_from_orders_that_had_arrived(spark):
    # Eight earlier orders of one route took 1 to 8 days; the ninth had not arrived when the first later order was purchased.
    earlier = [(f"e{d}", "2018-01-01", f"2018-01-0{d + 1}", "2018-01-31", 0, "SP", "RJ") for d in range(1, 9)]
    earlier += [("open", "2018-01-02", "2018-03-01", "2018-01-31", 1, "SP", "RJ")]
    later = [("l1", "2018-02-01", "2018-02-10", "2018-02-11", 0, "SP", "RJ"), ("l2", "2018-02-02", "2018-02-10", "2018-02-22", 0, None, "RJ"), ("l3", "2018-02-03", None, "2018-02-22", 0, "SP", "RJ")]
    schema = "order_id string, purchase_ts string, delivered_ts string, estimated_ts string, is_late int, seller_state string, customer_state string"
    table = orders(spark, earlier + later, schema)
    # Nine tenths of eight orders are 7.2, so the eighth counts; half of them arrived within four days.
    assert tuple(promise_backtest(table, min_orders=1).first()) == ("RJ", 2, 0.0, 15.0, 0.5, 8.0)
    assert tuple(promise_backtest(table, kept_percent=50).first())[4:] == (1.0, 4.0)
    nothing_known = promise_backtest(table.where("order_id in ('open', 'l1')")).first()
    assert tuple(nothing_known) == ("RJ", 1, 0.0, pytest.approx(10), None, None)
    assert promise_backtest(table.limit(0)).count() == 0
