"""Reports over the order table: label balance, late rates by group, rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrisk.columns import CATEGORICAL_FEATURES, MIN_GROUP_ORDERS
from parcelrisk.functions.risk import round_half_even
from parcelrisk.functions.time import micros_between, parse_timestamp
from parcelrisk.operators.ranks import grouped_exact_quantiles


def label_balance(table: DataFrame) -> DataFrame:
    """One row: order count, late and on-time counts and rates (undelivered orders count as on time)."""
    counts = table.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("is_late"), F.lit(0)).cast("bigint").alias("late_orders"),
    )
    return counts.select(
        "orders",
        "late_orders",
        (F.col("orders") - F.col("late_orders")).alias("on_time_orders"),
        F.try_divide(F.col("late_orders"), F.col("orders")).alias("late_rate"),
        F.try_divide(F.col("orders") - F.col("late_orders"), F.col("orders")).alias("on_time_rate"),
    )


def _late_stats(with_reviews: bool = False) -> list[Column]:
    stats = [F.count(F.lit(1)).alias("orders"), F.avg("is_late").alias("late_rate")]
    if with_reviews:
        stats.append(F.avg("review_score").alias("avg_review_score"))
    return stats


def category_scorecard(table: DataFrame) -> DataFrame:
    """Per category: order count, late rate and mean (filled) review score, unrounded."""
    return table.groupBy("category").agg(*_late_stats(with_reviews=True))


def _ranked(df: DataFrame, order: list[Column], limit: int | None = None) -> DataFrame:
    # Rankings are over one row per group; the window sorts that small table, and
    # a limit lets Spark keep only the top rows of each task before the final sort.
    if limit is not None:
        if limit < 0:
            raise ValueError("limit must not be negative")
        df = df.orderBy(*order).limit(limit)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def category_risk(table: DataFrame) -> DataFrame:
    """Every category ranked by late rate (descending, ties by name), with no support threshold."""
    rates = table.groupBy("category").agg(F.avg("is_late").alias("late_rate"))
    ranked = _ranked(rates, [F.desc("late_rate"), F.asc("category")])
    return ranked.select("category", "late_rate", "rank").orderBy("rank")


def top_risk_categories(table: DataFrame, limit: int = 10, min_orders: int = MIN_GROUP_ORDERS) -> DataFrame:
    """Categories with at least ``min_orders`` orders, most often late first; rounded after ranking."""
    card = category_scorecard(table).where(F.col("orders") >= min_orders)
    ranked = _ranked(card, [F.desc("late_rate"), F.asc("category")], limit)
    return ranked.select(
        "rank",
        "category",
        round_half_even(F.col("late_rate"), 4).alias("late_rate"),
        "orders",
        round_half_even(F.col("avg_review_score"), 2).alias("avg_review_score"),
    ).orderBy("rank")


def low_satisfaction_categories(table: DataFrame, limit: int = 15, min_orders: int = MIN_GROUP_ORDERS) -> DataFrame:
    """The ``limit`` categories with at least ``min_orders`` orders and the lowest mean review score."""
    card = category_scorecard(table).where(F.col("orders") >= min_orders)
    ranked = _ranked(card, [F.asc("avg_review_score"), F.asc("category")], limit)
    return ranked.select("rank", "category", "avg_review_score", "late_rate", "orders").orderBy("rank")


def state_delay(table: DataFrame) -> DataFrame:
    """Per non-null customer state: late rate and order count."""
    return (
        table.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.avg("is_late").alias("late_rate"), F.count(F.lit(1)).alias("orders"))
    )


def route_delay_matrix(table: DataFrame) -> DataFrame:
    """Per directed (seller state, customer state) route: order count and late rate."""
    return (
        table.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
        .groupBy("seller_state", "customer_state")
        .agg(*_late_stats())
    )


def seller_delay_report(table: DataFrame, min_orders: int = MIN_GROUP_ORDERS) -> DataFrame:
    """Per main seller with at least ``min_orders`` orders: late rate and mean review score."""
    return (
        table.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.first("seller_state", ignorenulls=True).alias("seller_state"),
            *_late_stats(with_reviews=True),
        )
        .where(F.col("orders") >= min_orders)
        .select("seller_id", "seller_state", "orders", "late_rate", "avg_review_score")
    )


def seller_route_delay(table: DataFrame, min_orders: int = MIN_GROUP_ORDERS) -> DataFrame:
    """Per main seller and customer state with at least ``min_orders`` orders: its late rate beside that of the whole route.

    The route's rate covers all orders from the seller's state, this seller's and those of small sellers
    included. Sellers without a known state stay, with a null state and route rate.
    """
    sellers = (
        table.where("seller_id is not null and customer_state is not null")
        .groupBy("seller_id", "customer_state")
        .agg(F.first("seller_state", ignorenulls=True).alias("seller_state"), *_late_stats())
        .where(F.col("orders") >= min_orders)
    )
    routes = route_delay_matrix(table).select("seller_state", "customer_state", F.col("late_rate").alias("route_late_rate"))
    joined = sellers.join(routes, ["seller_state", "customer_state"], "left")
    return joined.select("seller_id", "customer_state", "seller_state", "orders", "late_rate", "route_late_rate")


def monthly_late_trend(table: DataFrame) -> DataFrame:
    """Per purchase (year, month): orders, late orders and late rate."""
    return (
        table.where(F.col("purchase_ts").isNotNull())
        .groupBy(F.year("purchase_ts").cast("int").alias("purchase_year"), F.month("purchase_ts").cast("int").alias("purchase_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("is_late").cast("bigint").alias("late_orders"))
        .withColumn("late_rate", F.col("late_orders") / F.col("orders"))
    )


def review_score_by_lateness(table: DataFrame) -> DataFrame:
    """Per label value: orders, mean filled review score, orders with at least one review."""
    return table.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("avg_review_score"),
        F.count_if(F.col("review_count") > 0).alias("reviewed_orders"),
    )


def payment_type_delay(table: DataFrame) -> DataFrame:
    """Per main payment type ('unknown' without payments): orders and late rate."""
    return table.groupBy("payment_type").agg(*_late_stats())


def undelivered_orders(table: DataFrame) -> DataFrame:
    """Per order status: orders without a usable delivery time (which the label counts as on time)."""
    return table.where(F.col("delivered_ts").isNull()).groupBy("order_status").agg(F.count(F.lit(1)).alias("undelivered"))


def delay_days_histogram(table: DataFrame) -> DataFrame:
    """Per whole-day delay value: number of orders."""
    return table.where(F.col("delay_days").isNotNull()).groupBy("delay_days").agg(F.count(F.lit(1)).alias("orders"))


def value_domains(table: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct non-null values of each categorical feature, sorted by feature then value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
    return (
        table.select(F.explode(pairs).alias("_kv"))
        .select("_kv.feature", "_kv.value")
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("feature", "value")
    )


def delivery_time_by_state(table: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, and the median and 90th percentile of whole days from purchase to delivery."""
    days = F.floor(micros_between(F.col("purchase_ts"), F.col("delivered_ts")) / F.lit(86_400_000_000.0))
    known = table.select("customer_state", days.alias("days")).where("customer_state is not null and days is not null")
    return grouped_exact_quantiles(known, ["customer_state"], "days", {"median_days": 0.5, "p90_days": 0.9}).withColumnRenamed("n", "orders")


def repeat_customer_delay(table: DataFrame) -> DataFrame:
    """Late rate and mean review score of customers' first and repeat orders, and how often another order followed.

    A customer is one row of sums with the earliest and the latest order, so no customer's orders are
    brought together; what is not the first order is a repeat.
    """
    known = table.where("purchase_ts is not null and customer_unique_id is not null")
    order = F.struct("purchase_ts", "order_id", "is_late", "review_score")
    customers = known.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("late"), F.sum("review_score").alias("reviews"), F.min(order).alias("first"), F.max(order).alias("latest")
    )
    again = (F.col("n") > 1).cast("long")
    first = {"orders": F.lit(1), "late": F.col("first.is_late"), "reviews": F.col("first.review_score"), "late_back": again * F.col("first.is_late"), "back": again}
    every = {"orders": F.col("n"), "late": F.col("late"), "reviews": F.col("reviews"), "late_back": F.col("late") - F.col("latest.is_late"), "back": F.col("n") - 1}
    kinds = [("first", first), ("repeat", {c: every[c] - first[c] for c in first})]
    totals = customers.agg(*[F.sum(value).alias(f"{kind}_{c}") for kind, sums in kinds for c, value in sums.items()])
    rows = F.explode(F.array(*[F.struct(F.lit(kind).alias("order_kind"), *[F.col(f"{kind}_{c}").cast("double").alias(c) for c in sums]) for kind, sums in kinds]))
    late, orders = F.col("k.late"), F.col("k.orders")
    return totals.select(rows.alias("k")).where(orders > 0).select(
        "k.order_kind",
        orders.cast("bigint").alias("orders"),
        (late / orders).alias("late_rate"),
        (F.col("k.reviews") / orders).alias("avg_review_score"),
        F.try_divide("k.late_back", late).alias("return_rate_late"),
        F.try_divide(F.col("k.back") - F.col("k.late_back"), orders - late).alias("return_rate_on_time"),
    )


def seller_handover_report(table: DataFrame, items: DataFrame, min_orders: int = MIN_GROUP_ORDERS) -> DataFrame:
    """Per seller with at least ``min_orders`` orders: how many reached the carrier after the shipping limit, and how many late deliveries followed.

    The earliest readable limit of a seller's lines in an order counts. An order with several sellers counts for each.
    """
    limits = items.groupBy("order_id", "seller_id").agg(F.min(parse_timestamp(F.col("shipping_limit_date"))).alias("limit_ts")).where("limit_ts is not null")
    handed = table.where("carrier_ts is not null").select("order_id", "carrier_ts", "is_late").join(limits, "order_id")
    too_late = F.col("carrier_ts") > F.col("limit_ts")
    sellers = handed.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(too_late).alias("late_handovers"),
        F.count_if(F.col("is_late") == 1).alias("late_deliveries"),
        F.count_if(too_late & (F.col("is_late") == 1)).alias("late_after_late_handover"),
    )
    rate = (F.col("late_handovers") / F.col("orders")).alias("late_handover_rate")
    return sellers.where(F.col("orders") >= min_orders).select("seller_id", "orders", "late_handovers", rate, "late_deliveries", "late_after_late_handover")
