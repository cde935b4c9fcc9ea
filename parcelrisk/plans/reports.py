"""Reporting queries over the order table: balance, late rates by group, rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.columns import MIN_GROUP_ORDERS
from parcelrisk.operators import promises, reports
from parcelrisk.operators.profile import key_coverage
from parcelrisk.plans.build import ORDER_TABLE_SQL, TIMESTAMP_SQL
from parcelrisk.plans.inputs import order_table
from parcelrisk.sources.sinks import write_json_records
from parcelrisk.sources.store import new_version_path
from parcelrisk.sources.tables import read_table

# Each join of the build: table and key, and the table and key that it looks up.
RELATIONS = [
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_orders", "order_id", "order_items", "order_id"),
    ("shop_orders", "order_id", "order_reviews", "order_id"),
    ("shop_orders", "order_id", "order_payments", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("shop_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
]


def run_rankings(spark: SparkSession, tables_dir: str, output_location: str, limit: int = 10) -> str:
    """Write the ``limit`` riskiest and the lowest-rated categories as JSON records in rank order; return their new folder."""
    path = new_version_path(output_location)
    write_json_records(reports.top_risk_categories(order_table(spark, tables_dir), limit), f"{path}/top_risk_categories")
    write_json_records(low_satisfaction_categories(spark, tables_dir), f"{path}/low_satisfaction_categories")
    return path


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: orders, late and on-time counts and rates."""
    return reports.label_balance(order_table(spark, tables_dir))


def category_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category ranked by historical late rate."""
    return reports.category_risk(order_table(spark, tables_dir))


def top_risk_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten categories with at least 30 orders that are late most often (rounded for display)."""
    return reports.top_risk_categories(order_table(spark, tables_dir))


def low_satisfaction_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 categories with at least 30 orders rated lowest by customers."""
    return reports.low_satisfaction_categories(order_table(spark, tables_dir))


def state_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rate and order count per customer state."""
    return reports.state_delay(order_table(spark, tables_dir))


def category_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, late rate and mean review score for every category."""
    return reports.category_scorecard(order_table(spark, tables_dir))


def value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the four categorical features."""
    return reports.value_domains(order_table(spark, tables_dir))


def route_delay_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rate and order count per directed seller-state to customer-state route."""
    return reports.route_delay_matrix(order_table(spark, tables_dir))


def seller_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rate and mean review score per main seller with at least 30 orders."""
    return reports.seller_delay_report(order_table(spark, tables_dir))


def seller_route_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rate per main seller and customer state beside the route's, to find the sellers behind a slow route."""
    return reports.seller_route_delay(order_table(spark, tables_dir))


def promise_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness and promised days of the given estimates and of promises learnt per route, on later orders."""
    return promises.promise_backtest(order_table(spark, tables_dir))


def monthly_late_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and late rate per purchase year and month."""
    return reports.monthly_late_trend(order_table(spark, tables_dir))


def review_score_by_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review scores of late and on-time orders."""
    return reports.review_score_by_lateness(order_table(spark, tables_dir))


def payment_type_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and late rate per main payment type."""
    return reports.payment_type_delay(order_table(spark, tables_dir))


def undelivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without a usable delivery time, per status."""
    return reports.undelivered_orders(order_table(spark, tables_dir))


def delay_days_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders per whole-day delay."""
    return reports.delay_days_histogram(order_table(spark, tables_dir))


def delivery_time_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of whole days to delivery per customer state, for promising delivery windows."""
    return reports.delivery_time_by_state(order_table(spark, tables_dir))


def repeat_customer_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First against repeat orders, and whether customers return after late and on-time deliveries."""
    return reports.repeat_customer_delay(order_table(spark, tables_dir))


def seller_handover_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late handovers to the carrier per seller, to tell seller from carrier delays."""
    return reports.seller_handover_report(order_table(spark, tables_dir), read_table(spark, tables_dir, "order_items"))


def join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each raw table without a partner in the tables it is joined to, to check before a build."""
    found = []
    for table, key, other, other_key in RELATIONS:
        counts = key_coverage(read_table(spark, tables_dir, table), key, read_table(spark, tables_dir, other), other_key)
        found.append(counts.select(F.lit(table).alias("from_table"), F.lit(other).alias("to_table"), "row_count", "null_keys", "unmatched"))
    return reduce(DataFrame.unionByName, found)


# DuckDB reference SQL; each runs over the order table built by ORDER_TABLE_SQL.

def _over_order_table(body: str) -> str:
    return f"WITH order_table AS ({ORDER_TABLE_SQL})\n{body}"


# Round to the given places on the shortest decimal text of the double, halves to even.
def _round_half_even_sql(expr: str, places: int) -> str:
    return f"CAST(round_even(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


LABEL_BALANCE_SQL = _over_order_table("""
SELECT count(*) AS orders, CAST(sum(is_late) AS BIGINT) AS late_orders,
  count(*) - sum(is_late) AS on_time_orders,
  sum(is_late) / count(*) AS late_rate, (count(*) - sum(is_late)) / count(*) AS on_time_rate
FROM order_table
""")

CATEGORY_RISK_SQL = _over_order_table("""
SELECT category, late_rate, CAST(row_number() OVER (ORDER BY late_rate DESC, category) AS INTEGER) AS rank
FROM (SELECT category, avg(is_late) AS late_rate FROM order_table GROUP BY category)
""")

CATEGORY_SCORECARD_SQL = _over_order_table("""
SELECT category, count(*) AS orders, avg(is_late) AS late_rate, avg(review_score) AS avg_review_score
FROM order_table GROUP BY category
""")

TOP_RISK_CATEGORIES_SQL = _over_order_table(f"""
SELECT rank, category, {_round_half_even_sql("late_rate", 4)} AS late_rate, orders,
  {_round_half_even_sql("avg_review_score", 2)} AS avg_review_score
FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY late_rate DESC, category) AS INTEGER) AS rank
  FROM (SELECT category, count(*) AS orders, avg(is_late) AS late_rate, avg(review_score) AS avg_review_score
        FROM order_table GROUP BY category) WHERE orders >= 30
) WHERE rank <= 10
""")

LOW_SATISFACTION_CATEGORIES_SQL = _over_order_table("""
SELECT rank, category, avg_review_score, late_rate, orders FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY avg_review_score, category) AS INTEGER) AS rank
  FROM (SELECT category, count(*) AS orders, avg(is_late) AS late_rate, avg(review_score) AS avg_review_score
        FROM order_table GROUP BY category) WHERE orders >= 30
) WHERE rank <= 15
""")

STATE_DELAY_SQL = _over_order_table("""
SELECT customer_state, avg(is_late) AS late_rate, count(*) AS orders
FROM order_table WHERE customer_state IS NOT NULL GROUP BY customer_state
""")

VALUE_DOMAINS_SQL = _over_order_table("""
SELECT feature, value FROM (
  SELECT DISTINCT 'seller_state' AS feature, seller_state AS value FROM order_table
  UNION SELECT DISTINCT 'customer_state', customer_state FROM order_table
  UNION SELECT DISTINCT 'category', category FROM order_table
  UNION SELECT DISTINCT 'payment_type', payment_type FROM order_table
) WHERE value IS NOT NULL ORDER BY feature, value
""")

ROUTE_DELAY_MATRIX_SQL = _over_order_table("""
SELECT seller_state, customer_state, count(*) AS orders, avg(is_late) AS late_rate
FROM order_table WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
""")

SELLER_DELAY_REPORT_SQL = _over_order_table("""
SELECT seller_id, max(seller_state) AS seller_state, count(*) AS orders, avg(is_late) AS late_rate,
  avg(review_score) AS avg_review_score
FROM order_table WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) >= 30
""")

SELLER_ROUTE_DELAY_SQL = _over_order_table(f"""
, routes AS (SELECT seller_state, customer_state, avg(is_late) AS route_late_rate FROM order_table GROUP BY ALL)
SELECT s.*, route_late_rate FROM (
  SELECT seller_id, customer_state, max(seller_state) AS seller_state, count(*) AS orders, avg(is_late) AS late_rate
  FROM order_table WHERE seller_id IS NOT NULL AND customer_state IS NOT NULL
  GROUP BY seller_id, customer_state HAVING count(*) >= {MIN_GROUP_ORDERS}
) s LEFT JOIN routes r ON s.seller_state = r.seller_state AND s.customer_state = r.customer_state
""")

PROMISE_BACKTEST_SQL = _over_order_table(f"""
, timed AS (
  SELECT *, floor(epoch(delivered_ts - purchase_ts) / 86400.0) AS days,
    row_number() OVER (ORDER BY purchase_ts DESC, order_id DESC) <= ceil(count(*) OVER () / 5) AS is_test
  FROM order_table WHERE purchase_ts IS NOT NULL
), known AS (
  SELECT * FROM timed WHERE NOT is_test AND delivered_ts < (SELECT min(purchase_ts) FROM timed WHERE is_test)
), routes AS (
  SELECT seller_state, customer_state, quantile_disc(days, 0.9) AS promise FROM known GROUP BY ALL HAVING count(*) >= {MIN_GROUP_ORDERS}
), tested AS (
  SELECT t.*, coalesce(r.promise, (SELECT quantile_disc(days, 0.9) FROM known)) AS promise
  FROM timed t LEFT JOIN routes r ON t.seller_state = r.seller_state AND t.customer_state = r.customer_state WHERE is_test
)
SELECT customer_state, count(*) AS orders, avg(is_late) AS given_late_rate,
  avg(epoch(estimated_ts - purchase_ts) / 86400.0) AS given_days,
  avg(CAST(days > promise AS INTEGER)) AS new_late_rate, avg(promise) AS new_days
FROM tested WHERE delivered_ts IS NOT NULL AND estimated_ts IS NOT NULL AND customer_state IS NOT NULL GROUP BY customer_state
""")

MONTHLY_LATE_TREND_SQL = _over_order_table("""
SELECT CAST(year(purchase_ts) AS INTEGER) AS purchase_year, CAST(month(purchase_ts) AS INTEGER) AS purchase_month,
  count(*) AS orders, CAST(sum(is_late) AS BIGINT) AS late_orders, sum(is_late) / count(*) AS late_rate
FROM order_table WHERE purchase_ts IS NOT NULL GROUP BY 1, 2
""")

REVIEW_SCORE_BY_LATENESS_SQL = _over_order_table("""
SELECT is_late, count(*) AS orders, avg(review_score) AS avg_review_score,
  count(*) FILTER (WHERE review_count > 0) AS reviewed_orders
FROM order_table GROUP BY is_late
""")

PAYMENT_TYPE_DELAY_SQL = _over_order_table("""
SELECT payment_type, count(*) AS orders, avg(is_late) AS late_rate FROM order_table GROUP BY payment_type
""")

UNDELIVERED_ORDERS_SQL = _over_order_table("""
SELECT order_status, count(*) AS undelivered FROM order_table WHERE delivered_ts IS NULL GROUP BY order_status
""")

DELAY_DAYS_HISTOGRAM_SQL = _over_order_table("""
SELECT delay_days, count(*) AS orders FROM order_table WHERE delay_days IS NOT NULL GROUP BY delay_days
""")

DELIVERY_TIME_BY_STATE_SQL = _over_order_table("""
SELECT customer_state, count(*) AS orders, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM (SELECT customer_state, floor(epoch(delivered_ts - purchase_ts) / 86400.0) AS days FROM order_table)
WHERE customer_state IS NOT NULL AND days IS NOT NULL GROUP BY customer_state
""")

REPEAT_CUSTOMER_DELAY_SQL = _over_order_table("""
SELECT CASE WHEN place = 1 THEN 'first' ELSE 'repeat' END AS order_kind, count(*) AS orders, avg(is_late) AS late_rate,
  avg(review_score) AS avg_review_score,
  avg(CAST(followed AS INTEGER)) FILTER (WHERE is_late = 1) AS return_rate_late,
  avg(CAST(followed AS INTEGER)) FILTER (WHERE is_late = 0) AS return_rate_on_time
FROM (
  SELECT is_late, review_score, row_number() OVER w AS place, lead(order_id) OVER w IS NOT NULL AS followed FROM order_table
  WHERE purchase_ts IS NOT NULL AND customer_unique_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id)
) GROUP BY 1
""")

SELLER_HANDOVER_REPORT_SQL = _over_order_table(f"""
, pairs AS (
  SELECT i.seller_id, i.order_id, min({TIMESTAMP_SQL.format(c="i.shipping_limit_date")}) AS limit_ts FROM order_items i GROUP BY i.seller_id, i.order_id
)
SELECT pairs.seller_id, count(*) AS orders, count(*) FILTER (WHERE carrier_ts > limit_ts) AS late_handovers,
  count(*) FILTER (WHERE carrier_ts > limit_ts) / count(*) AS late_handover_rate,
  count(*) FILTER (WHERE is_late = 1) AS late_deliveries,
  count(*) FILTER (WHERE is_late = 1 AND carrier_ts > limit_ts) AS late_after_late_handover
FROM order_table JOIN pairs ON order_table.order_id = pairs.order_id
WHERE carrier_ts IS NOT NULL AND limit_ts IS NOT NULL GROUP BY pairs.seller_id HAVING count(*) >= {MIN_GROUP_ORDERS}
""")

JOIN_COVERAGE_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS from_table, '{other}' AS to_table, count(*) AS row_count, count(*) FILTER (WHERE {key} IS NULL) AS null_keys,"
    f" count(*) FILTER (WHERE {key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {other} o WHERE o.{other_key} = t.{key})) AS unmatched FROM {table} t"
    for table, key, other, other_key in RELATIONS
)
