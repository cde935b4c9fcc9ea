"""Build job and the queries on its intermediate results.

``run_build`` reads the nine raw tables, writes the labelled order table as a
new Parquet version and returns its summary. The query functions expose the
intermediate steps (parsed times, labels, rollups, main line and payment,
centroids, coordinates, distances) as DataFrames of their own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.operators.items import enrich_items, item_totals, main_items, product_categories, rollup_items
from parcelrisk.operators.locations import great_circle, zip_centroids
from parcelrisk.operators.orders import (
    build_order_table as build_table,
    fill_reviews,
    orders_with_items,
    parse_milestones,
    review_fill_value as fill_value_of,
    with_delivery_labels,
    with_purchase_calendar,
)
from parcelrisk.operators.payments import rollup_payments
from parcelrisk.operators.reports import label_balance
from parcelrisk.operators.reviews import rollup_reviews
from parcelrisk.plans.inputs import order_table, raw_inputs
from parcelrisk.sources.store import write_version
from parcelrisk.sources.tables import read_table

log = logging.getLogger(__name__)


def run_build(spark: SparkSession, tables_dir: str, output_location: str, csv: bool = False) -> dict:
    """Build the order table from ``tables_dir`` (Parquet, or CSV exports with ``csv``) and write it as the newest version at ``output_location``.

    Returns the build summary: rows, columns, late and on-time counts, late rate.
    """
    path = write_version(build_table(raw_inputs(spark, tables_dir, csv)), output_location)
    table = spark.read.parquet(path)
    balance = label_balance(table).first().asDict()
    summary = {
        "path": path,
        "rows": balance["orders"],
        "columns": len(table.columns),
        "late_orders": balance["late_orders"],
        "on_time_orders": balance["on_time_orders"],
        "late_rate": balance["late_rate"],
    }
    log.info("order table written: %s", summary)
    return summary


def build_order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled 37-column order table, one row per order with at least one line."""
    return order_table(spark, tables_dir)


def parse_order_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: the five milestones parsed to zone-less timestamps, unreadable text as null."""
    parsed = parse_milestones(read_table(spark, tables_dir, "shop_orders"))
    return parsed.select("order_id", "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts", "estimated_ts")


def delivery_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: floored whole-day delay, late label and approval hours."""
    labelled = with_delivery_labels(parse_milestones(read_table(spark, tables_dir, "shop_orders")))
    return labelled.select("order_id", "delay_days", "is_late", "approval_time_hours")


def purchase_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: purchase month and weekday (Monday 0)."""
    dated = with_purchase_calendar(parse_milestones(read_table(spark, tables_dir, "shop_orders")))
    return dated.select("order_id", "purchase_month", "purchase_dayofweek")


def category_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: English category, else raw code, else 'unknown'."""
    return product_categories(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "category_translation"))


def item_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with display category and seller location."""
    raw = raw_inputs(spark, tables_dir)
    return enrich_items(raw.items, raw.products, raw.translation, raw.sellers)


def item_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order in the lines table: line count and price and freight totals and means."""
    return item_totals(rollup_items(read_table(spark, tables_dir, "order_items")))


def main_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order in the lines table: seller, seller location and category of the dearest line."""
    raw = raw_inputs(spark, tables_dir)
    return main_items(rollup_items(raw.items), raw.products, raw.translation, raw.sellers)


def review_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed order: mean score and review count."""
    return rollup_reviews(read_table(spark, tables_dir, "order_reviews"))


def review_fill_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the exact median review score used to fill unreviewed orders."""
    orders = orders_with_items(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_items"))
    return fill_value_of(orders, rollup_reviews(read_table(spark, tables_dir, "order_reviews")))


def filled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order-table order: review score (median-filled) and review count (0 without reviews)."""
    orders = orders_with_items(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_items"))
    reviews = rollup_reviews(read_table(spark, tables_dir, "order_reviews"))
    fill = fill_value_of(orders, reviews).first()["fill_value"]
    joined = orders.select("order_id").join(reviews, "order_id", "left")
    joined = joined.withColumn("review_count", F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint"))
    return fill_reviews(joined, fill).select("order_id", "review_score", "review_count")


def payment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paid order: most installments, total value and payment count."""
    rolled = rollup_payments(read_table(spark, tables_dir, "order_payments"))
    return rolled.select("order_id", "payment_installments", "payment_value", "payment_count")


def main_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paid order: type of the largest payment."""
    return rollup_payments(read_table(spark, tables_dir, "order_payments")).select("order_id", "payment_type")


def zip_centroids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zip prefix: mean latitude and longitude of its points."""
    return zip_centroids(read_table(spark, tables_dir, "geolocation"))


def order_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order-table order: customer and main-seller coordinates."""
    return order_table(spark, tables_dir).select("order_id", "customer_lat", "customer_lng", "seller_lat", "seller_lng")


def order_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order-table order: Euclidean distance in degrees between customer and main seller."""
    return order_table(spark, tables_dir).select("order_id", "distance_deg")


def haversine_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order-table order: great-circle distance in kilometres between customer and main seller."""
    return great_circle(order_table(spark, tables_dir))


# DuckDB reference SQL over the raw tables registered as views under their names.

TIMESTAMP_SQL = r"TRY_CAST(regexp_extract({c}, '^\s*(\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}})\s*$', 1) AS TIMESTAMP)"

PARSED_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
  {TIMESTAMP_SQL.format(c="order_purchase_timestamp")} AS purchase_ts,
  {TIMESTAMP_SQL.format(c="order_approved_at")} AS approved_ts,
  {TIMESTAMP_SQL.format(c="order_delivered_carrier_date")} AS carrier_ts,
  {TIMESTAMP_SQL.format(c="order_delivered_customer_date")} AS delivered_ts,
  {TIMESTAMP_SQL.format(c="order_estimated_delivery_date")} AS estimated_ts
FROM shop_orders
"""

LABELLED_ORDERS_SQL = f"""
SELECT *,
  CASE WHEN delay_days > 0 THEN 1 ELSE 0 END AS is_late,
  date_diff('microsecond', purchase_ts, approved_ts) / 3600000000.0 AS approval_time_hours,
  CAST(month(purchase_ts) AS INTEGER) AS purchase_month,
  CAST(isodow(purchase_ts) - 1 AS INTEGER) AS purchase_dayofweek
FROM (
  SELECT *, CAST(floor(date_diff('microsecond', estimated_ts, delivered_ts) / 86400000000.0) AS BIGINT) AS delay_days
  FROM ({PARSED_ORDERS_SQL})
)
"""

PRODUCT_CATEGORIES_SQL = """
SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

ITEM_ROLLUP_SQL = """
SELECT order_id, count(*) AS item_count,
  coalesce(sum(price), 0) AS total_price, avg(price) AS avg_price,
  coalesce(sum(freight_value), 0) AS total_freight, avg(freight_value) AS avg_freight
FROM order_items GROUP BY order_id
"""

ITEM_ENRICHMENT_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
  coalesce(pc.category, 'unknown') AS category, s.seller_state, s.seller_zip_code_prefix
FROM order_items i
LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) pc ON i.product_id = pc.product_id
LEFT JOIN sellers s ON i.seller_id = s.seller_id
"""

MAIN_ITEM_SQL = f"""
SELECT order_id, seller_id, seller_state, seller_zip_code_prefix, category FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
    ORDER BY price DESC NULLS LAST, order_item_id, product_id, seller_id) AS rn
  FROM ({ITEM_ENRICHMENT_SQL})
) WHERE rn = 1
"""

REVIEW_ROLLUP_SQL = """
SELECT order_id, avg(review_score) AS review_score, count(review_id) AS review_count
FROM order_reviews GROUP BY order_id
"""

PAYMENT_ROLLUP_SQL = """
SELECT order_id, max(payment_installments) AS payment_installments,
  sum(payment_value) AS payment_value, count(*) AS payment_count
FROM order_payments GROUP BY order_id
"""

MAIN_PAYMENT_SQL = """
SELECT order_id, payment_type FROM (
  SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id
    ORDER BY payment_value DESC NULLS LAST, payment_sequential, payment_type) AS rn
  FROM order_payments
) WHERE rn = 1
"""

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM geolocation GROUP BY geolocation_zip_code_prefix
"""

REVIEW_FILL_VALUE_SQL = f"""
SELECT median(r.review_score) AS fill_value
FROM shop_orders o
JOIN (SELECT DISTINCT order_id FROM order_items) i ON o.order_id = i.order_id
JOIN ({REVIEW_ROLLUP_SQL}) r ON o.order_id = r.order_id
"""

FILLED_REVIEWS_SQL = f"""
SELECT o.order_id,
  coalesce(r.review_score, (SELECT fill_value FROM ({REVIEW_FILL_VALUE_SQL}))) AS review_score,
  coalesce(r.review_count, 0) AS review_count
FROM shop_orders o
JOIN (SELECT DISTINCT order_id FROM order_items) i ON o.order_id = i.order_id
LEFT JOIN ({REVIEW_ROLLUP_SQL}) r ON o.order_id = r.order_id
"""

ORDER_TABLE_SQL = f"""
WITH o AS ({LABELLED_ORDERS_SQL}),
ir AS ({ITEM_ROLLUP_SQL}),
mi AS ({MAIN_ITEM_SQL}),
rr AS ({REVIEW_ROLLUP_SQL}),
pr AS ({PAYMENT_ROLLUP_SQL}),
mp AS ({MAIN_PAYMENT_SQL}),
g AS ({ZIP_CENTROIDS_SQL}),
fill AS (SELECT median(rr.review_score) AS v FROM o JOIN ir ON o.order_id = ir.order_id JOIN rr ON o.order_id = rr.order_id),
t AS (
  SELECT o.order_id, o.customer_id, o.order_status,
    o.purchase_ts, o.approved_ts, o.carrier_ts, o.delivered_ts, o.estimated_ts,
    o.delay_days, CAST(o.is_late AS INTEGER) AS is_late, o.approval_time_hours,
    c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
    ir.item_count, ir.total_price, ir.avg_price, ir.total_freight, ir.avg_freight,
    mi.seller_id, mi.seller_state, mi.seller_zip_code_prefix, coalesce(mi.category, 'unknown') AS category,
    coalesce(rr.review_score, (SELECT v FROM fill)) AS review_score,
    coalesce(rr.review_count, 0) AS review_count,
    pr.payment_installments, pr.payment_value, pr.payment_count,
    coalesce(mp.payment_type, 'unknown') AS payment_type,
    gc.lat AS customer_lat, gc.lng AS customer_lng, gs.lat AS seller_lat, gs.lng AS seller_lng,
    o.purchase_month, o.purchase_dayofweek
  FROM o
  JOIN ir ON o.order_id = ir.order_id
  LEFT JOIN mi ON o.order_id = mi.order_id
  LEFT JOIN rr ON o.order_id = rr.order_id
  LEFT JOIN pr ON o.order_id = pr.order_id
  LEFT JOIN mp ON o.order_id = mp.order_id
  LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN g gc ON c.customer_zip_code_prefix = gc.zip_code_prefix
  LEFT JOIN g gs ON mi.seller_zip_code_prefix = gs.zip_code_prefix
)
SELECT order_id, customer_id, order_status, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts,
  delay_days, is_late, approval_time_hours, customer_unique_id, customer_zip_code_prefix, customer_city,
  customer_state, item_count, total_price, avg_price, total_freight, avg_freight, seller_id, seller_state,
  seller_zip_code_prefix, category, review_score, review_count, payment_installments, payment_value,
  payment_count, payment_type, customer_lat, customer_lng, seller_lat, seller_lng,
  sqrt((seller_lat - customer_lat) ^ 2 + (seller_lng - customer_lng) ^ 2) AS distance_deg,
  purchase_month, purchase_dayofweek
FROM t
"""

PARSE_ORDER_TIMESTAMPS_SQL = f"""
SELECT order_id, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts FROM ({PARSED_ORDERS_SQL})
"""

DELIVERY_LABELS_SQL = f"""
SELECT order_id, delay_days, CAST(is_late AS INTEGER) AS is_late, approval_time_hours FROM ({LABELLED_ORDERS_SQL})
"""

PURCHASE_CALENDAR_SQL = f"""
SELECT order_id, purchase_month, purchase_dayofweek FROM ({LABELLED_ORDERS_SQL})
"""

ORDER_LOCATIONS_SQL = f"""
SELECT order_id, customer_lat, customer_lng, seller_lat, seller_lng FROM ({ORDER_TABLE_SQL})
"""

ORDER_DISTANCE_SQL = f"""
SELECT order_id, distance_deg FROM ({ORDER_TABLE_SQL})
"""

HAVERSINE_DISTANCE_SQL = f"""
SELECT order_id,
  2 * 6371.0 * asin(sqrt(
    sin(radians(seller_lat - customer_lat) / 2) ^ 2
    + cos(radians(customer_lat)) * cos(radians(seller_lat)) * sin(radians(seller_lng - customer_lng) / 2) ^ 2
  )) AS distance_km
FROM ({ORDER_TABLE_SQL})
"""
