"""The order table of a few orders made up for the test and exported as CSV, and other results written out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelrisk.functions.risk import risk_level
from parcelrisk.operators.metrics import with_rates
from parcelrisk.operators.profile import key_coverage
from parcelrisk.operators.reports import repeat_customer_delay, seller_handover_report, top_risk_categories
from parcelrisk.operators.scoring import scenario_grid
from parcelrisk.operators.stats import modes
from parcelrisk.plans.build import run_build
from parcelrisk.plans.inputs import ORDER_TABLE_INPUTS, order_table, order_table_location
from parcelrisk.plans.reports import run_rankings
from parcelrisk.sources.sinks import write_json_records

ESTIMATE = "2018-01-20 00:00:00"
TABLES = {
    "shop_orders": f"""order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
early,c1,delivered,2018-01-01 10:00:00,2018-01-01 12:30:00,,2018-01-18 23:00:00,{ESTIMATE}
hour,c1,delivered,2018-01-01 10:00:00,NA,,2018-01-19 23:00:00,{ESTIMATE}
same,c1,delivered,2018-01-01 10:00:00,,,2018-01-20 23:00:00,{ESTIMATE}
late,c1,delivered,2018-01-07 10:00:00,,,2018-01-21 00:00:00,{ESTIMATE}
lost,gone,shipped,2018-01-01 10:00:00,,,2018-02-30 08:15:00,{ESTIMATE}
empty,c1,canceled,2018-01-01 10:00:00,,,,{ESTIMATE}
""",
    "shop_customers": "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,u1,100,Town,SP\n",
    "order_items": """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
early,3,raw,s2,,,1
early,2,raw,s2,,50,2
early,1,named,s1,,50,3
hour,1,raw,s1,,10,1
same,1,blank,s2,,10,1
late,1,unheard,s1,,10,1
lost,1,named,s1,,NA,
lost,2,named,s1,,,
""",
    "products": "product_id,product_category_name\nnamed,brinquedos\nraw,novidades\nblank,\n",
    "sellers": "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,200,Port,RJ\ns2,300,Hill,MG\n",
    "order_reviews": "review_id,order_id,review_score,comment\n1,early,1,\"two\nlines and \"\"quotes\"\"\"\n2,hour,2,\n3,same,3,\n4,late,4,\n",
    "order_payments": "order_id,payment_sequential,payment_type,payment_installments,payment_value\nearly,1,boleto,1,106\n",
    "geolocation": "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng\n100,0,0\n200,3,4\n",
    "category_translation": "\ufeffproduct_category_name,product_category_name_english\nbrinquedos,toys\n",
}


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name, text in TABLES.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return run_build(spark, str(folder), str(folder / "orders"), csv=True)


@pytest.fixture(scope="module")
def orders(spark, build):
    return {r["order_id"]: r for r in spark.read.parquet(build["path"]).collect()}


def test_build_summary(build):
    assert (build["rows"], build["columns"], build["late_orders"], build["on_time_orders"]) == (5, 37, 1, 4)


def test_days_and_labels(orders):
    # An order without lines has no row.
    found = {k: (r["delay_days"], r["is_late"]) for k, r in orders.items()}
    assert found == {"early": (-2, 0), "hour": (-1, 0), "same": (0, 0), "late": (1, 1), "lost": (None, 0)}
    assert orders["early"]["approval_time_hours"] == 2.5
    assert (orders["early"]["purchase_dayofweek"], orders["late"]["purchase_dayofweek"]) == (0, 6)


def test_lines_and_categories(orders):
    early, lost = orders["early"], orders["lost"]
    assert (early["item_count"], early["total_price"], early["avg_price"], early["seller_id"]) == (3, 100, 50, "s1")
    assert (lost["item_count"], lost["total_price"], lost["avg_price"]) == (2, 0, None)
    assert [orders[k]["category"] for k in ("early", "hour", "same", "late")] == ["toys", "novidades", "unknown", "unknown"]


def test_gaps_and_distances(orders):
    assert (orders["lost"]["review_score"], orders["lost"]["review_count"], orders["lost"]["customer_state"]) == (2.5, 0, None)
    late = orders["late"]
    assert (late["payment_type"], late["payment_value"], late["payment_count"]) == ("unknown", None, None)
    assert (late["distance_deg"], orders["same"]["distance_deg"]) == (5, None)


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.30996,), (0.31,), (0.6099,), (0.61,)], "p double")
    assert [r[0] for r in df.select(risk_level(F.col("p"))).collect()] == ["low", "medium", "medium", "high"]


def test_rates_of_known_counts(spark):
    row = with_rates(spark.createDataFrame([(815, 4880, 492, 13547)], "tp long, fp long, fn long, tn long")).first()
    assert (row["precision"], row["recall"], row["f1"]) == pytest.approx((0.143108, 0.623565, 0.232791), abs=1e-6)


def test_mode_tie(spark):
    df = spark.createDataFrame([(c,) for c in "babac"], "v string")
    assert modes(df, ["v"]).first()["mode"] == "a"


def test_scenario_amounts(spark):
    values = [("seller_state", "SP"), ("customer_state", "RJ"), ("category", "toys"), ("payment_type", "boleto")]
    domains = spark.createDataFrame(values, "feature string, value string")
    routes = spark.createDataFrame([], "seller_state string, customer_state string, median_distance double")
    row = scenario_grid(domains, routes, {"total_price": 100.0, "total_freight": 20.0, "distance_deg": 7.0}, 1).first()
    assert (row["total_price"], row["avg_price"], row["total_freight"], row["avg_freight"]) == (100, 100, 20, 20)
    assert (row["payment_value"], row["distance_deg"]) == (120, 7)


def test_ranking_needs_thirty_orders_and_is_written_in_order(spark, tmp_path):
    rows = [("few", 1, 5.0)] * 29 + [("late", 1, 2.0)] * 30 + [("on time", 0, 4.0)] * 30
    ranking = top_risk_categories(spark.createDataFrame(rows, "category string, is_late int, review_score double"))
    write_json_records(ranking, str(tmp_path / "ranking"))
    (file,) = (tmp_path / "ranking").glob("*.json")
    assert file.read_text().splitlines() == [
        '{"rank":1,"category":"late","late_rate":1.0,"orders":30,"avg_review_score":2.0}',
        '{"rank":2,"category":"on time","late_rate":0.0,"orders":30,"avg_review_score":4.0}',
    ]


def test_rankings_job_writes_both_rankings(spark, data_root, tmp_path):
    path = run_rankings(spark, f"{data_root}/sf0.001", str(tmp_path), limit=1)
    assert [r["rank"] for r in spark.read.json(f"{path}/top_risk_categories").collect()] == [1]
    assert spark.read.json(f"{path}/low_satisfaction_categories").count() > 0


def test_first_and_repeat_orders(spark):
    rows = [("a", "2018-01-02", "u", 1, 2.0), ("b", "2018-01-01", "u", 0, 4.0), ("c", "2018-01-03", "u", 0, 5.0), ("d", "2018-01-01", "v", 1, 1.0), ("e", None, "v", 1, 1.0)]
    orders = spark.createDataFrame(rows, "order_id string, purchase_ts string, customer_unique_id string, is_late int, review_score double")
    found = {r["order_kind"]: tuple(r)[1:] for r in repeat_customer_delay(orders).collect()}
    assert found == {"first": (2, 0.5, 2.5, 0.0, 1.0), "repeat": (2, 0.5, 3.5, 1.0, 0.0)}
    assert repeat_customer_delay(orders.where("order_id = 'd'")).count() == 1


def test_handovers_after_the_earliest_limit(spark):
    orders = spark.createDataFrame([("a", "2018-01-05 10:00:00", 1), ("b", "2018-01-05 10:00:00", 0), ("c", None, 1)], "order_id string, carrier_ts string, is_late int")
    orders = orders.withColumn("carrier_ts", F.col("carrier_ts").cast("timestamp_ntz"))
    limits = [("a", "s", "2018-01-09 10:00:00"), ("a", "s", "2018-01-05 09:59:59"), ("b", "s", "2018-01-05 10:00:00"), ("b", "t", "N/A"), ("c", "s", "2018-01-01 00:00:00")]
    items = spark.createDataFrame(limits, "order_id string, seller_id string, shipping_limit_date string")
    assert [tuple(r) for r in seller_handover_report(orders, items, min_orders=1).collect()] == [("s", 2, 1, 0.5, 1, 1)]
    assert seller_handover_report(orders, items, min_orders=3).count() == 0


def test_rows_without_partner(spark):
    left = spark.createDataFrame([("a",), ("a",), ("A",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("a",), (None,)], "j string")
    assert tuple(key_coverage(left, "k", right, "j").first()) == (4, 1, 1)
    assert tuple(key_coverage(left.limit(0), "k", right, "j").first()) == (0, 0, 0)


def test_order_table_is_rebuilt_when_an_input_file_is_replaced(spark, data_root, tmp_path):
    for name in ORDER_TABLE_INPUTS:
        # The orders lie in a subfolder, as partitioned tables do.
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.write.parquet(str(tmp_path / f"{name}.parquet" / ("year=2018" if name == "shop_orders" else "")), mode="append")
    before = order_table(spark, str(tmp_path)).count()
    assert order_table_location(spark, str(tmp_path)) == order_table_location(spark, str(tmp_path))
    few = spark.read.parquet(f"{data_root}/sf0.001/shop_orders.parquet").limit(20)
    few.write.parquet(str(tmp_path / "shop_orders.parquet" / "year=2018"), mode="overwrite")
    assert order_table(spark, str(tmp_path)).count() <= 20 < before
