"""Orders: parsed milestones, delivery labels and the 37-column order table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.columns import ORDER_TABLE_COLUMNS, UNKNOWN
from parcelrisk.functions.time import hours_between, late_flag, monday_weekday, parse_timestamp, whole_days_late
from parcelrisk.operators.items import rollup_items, with_main_line
from parcelrisk.operators.locations import distance_columns, with_coordinates, zip_centroids
from parcelrisk.operators.payments import rollup_payments
from parcelrisk.operators.reviews import rollup_reviews
from parcelrisk.operators.ranks import grouped_exact_median

# Raw milestone text column -> parsed timestamp column.
MILESTONES = {
    "order_purchase_timestamp": "purchase_ts",
    "order_approved_at": "approved_ts",
    "order_delivered_carrier_date": "carrier_ts",
    "order_delivered_customer_date": "delivered_ts",
    "order_estimated_delivery_date": "estimated_ts",
}


def parse_milestones(orders: DataFrame) -> DataFrame:
    """Orders with the five milestone texts parsed; unreadable text becomes null."""
    parsed = [parse_timestamp(F.col(raw)).alias(ts) for raw, ts in MILESTONES.items()]
    return orders.select("order_id", "customer_id", "order_status", *parsed)


def with_delivery_labels(parsed: DataFrame) -> DataFrame:
    """Add ``delay_days`` (floored whole days), ``is_late`` and ``approval_time_hours``."""
    delay = whole_days_late(F.col("delivered_ts"), F.col("estimated_ts"))
    return parsed.withColumns(
        {
            "delay_days": delay,
            "is_late": late_flag(delay),
            "approval_time_hours": hours_between(F.col("purchase_ts"), F.col("approved_ts")),
        }
    )


def with_purchase_calendar(df: DataFrame) -> DataFrame:
    """Add purchase month (1-12) and weekday (Monday 0) from the local purchase time."""
    return df.withColumns(
        {
            "purchase_month": F.month("purchase_ts").cast("int"),
            "purchase_dayofweek": monday_weekday(F.col("purchase_ts")),
        }
    )


def labelled_orders(orders: DataFrame) -> DataFrame:
    """Parsed orders with delivery labels and purchase calendar."""
    return with_purchase_calendar(with_delivery_labels(parse_milestones(orders)))


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that have at least one line (a semi join; the lines are not multiplied in)."""
    return orders.join(items.select("order_id"), "order_id", "left_semi")


def review_fill_value(order_ids: DataFrame, review_rollup: DataFrame) -> DataFrame:
    """One row: exact median of the per-order mean scores over the given orders (null if none)."""
    scores = order_ids.select("order_id").join(review_rollup, "order_id").select(F.lit(0).alias("_g"), "review_score")
    median = grouped_exact_median(scores, ["_g"], "review_score", name="fill_value")
    one = order_ids.sparkSession.range(1).select(F.lit(0).alias("_g"))
    return one.join(median, "_g", "left").select("fill_value")


@dataclass
class RawInputs:
    """The nine raw tables the order table is built from."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    products: DataFrame
    translation: DataFrame
    sellers: DataFrame
    reviews: DataFrame
    payments: DataFrame
    geolocation: DataFrame


def order_table_unfilled(raw: RawInputs) -> DataFrame:
    """The order table before the review-score fill: one row per order with at least one line.

    The order_id joins (items, reviews, payments) are adjacent, so they share
    the order_id partitioning; products, sellers, customers and the two
    zip-centroid lookups follow.
    Every many-side table is reduced to one row per key before it meets orders.
    """
    orders = labelled_orders(raw.orders)
    table = (
        orders.join(rollup_items(raw.items), "order_id", "inner")
        .join(rollup_reviews(raw.reviews), "order_id", "left")
        .join(rollup_payments(raw.payments), "order_id", "left")
    )
    table = with_main_line(table, raw.products, raw.translation, raw.sellers)
    customers = raw.customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )
    table = table.join(customers, "customer_id", "left")
    table = distance_columns(with_coordinates(table, zip_centroids(raw.geolocation)))
    return table.withColumns(
        {
            "payment_type": F.coalesce(F.col("payment_type"), F.lit(UNKNOWN)),
            "review_count": F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint"),
        }
    )


def fill_reviews(table: DataFrame, fill_value: float | None) -> DataFrame:
    """Replace missing review scores with the fill value."""
    return table.withColumn("review_score", F.coalesce(F.col("review_score"), F.lit(fill_value).cast("double")))


def select_order_table(table: DataFrame) -> DataFrame:
    """The 37 order-table columns in order, with their declared types."""
    return table.select(
        *[F.col(c) for c in ORDER_TABLE_COLUMNS[:8]],
        F.col("delay_days").cast("bigint"),
        F.col("is_late").cast("int"),
        F.col("approval_time_hours").cast("double"),
        *[F.col(c) for c in ORDER_TABLE_COLUMNS[11:15]],
        F.col("item_count").cast("bigint"),
        *[F.col(c).cast("double") for c in ("total_price", "avg_price", "total_freight", "avg_freight")],
        "seller_id",
        "seller_state",
        F.col("seller_zip_code_prefix").cast("int"),
        "category",
        F.col("review_score").cast("double"),
        F.col("review_count").cast("bigint"),
        F.col("payment_installments").cast("int"),
        F.col("payment_value").cast("double"),
        F.col("payment_count").cast("bigint"),
        "payment_type",
        *[F.col(c).cast("double") for c in ("customer_lat", "customer_lng", "seller_lat", "seller_lng", "distance_deg")],
        F.col("purchase_month").cast("int"),
        F.col("purchase_dayofweek").cast("int"),
    )


def build_order_table(raw: RawInputs) -> DataFrame:
    """The labelled order table (37 columns), with missing review scores filled by the median.

    The fill value is a one-row aggregate over a narrow plan (orders with lines
    joined to review means); it is fetched as a scalar and applied as a literal,
    so the wide table is computed once.
    """
    with_lines = orders_with_items(raw.orders.select("order_id"), raw.items)
    fill = review_fill_value(with_lines, rollup_reviews(raw.reviews)).first()["fill_value"]
    return select_order_table(fill_reviews(order_table_unfilled(raw), fill))
