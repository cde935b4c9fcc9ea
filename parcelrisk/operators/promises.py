"""Delivery promises learnt from past orders, tested on later ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrisk.columns import MIN_GROUP_ORDERS
from parcelrisk.functions.time import micros_between
from parcelrisk.operators.ranks import values_at_ranks
from parcelrisk.operators.split import latest_split

ROUTE = ["seller_state", "customer_state"]
KEPT_PERCENT = 90
_MICROS_PER_DAY = 86_400_000_000.0


def promised_days(delivered: DataFrame, keys: list[str], kept_percent: int = KEPT_PERCENT) -> DataFrame:
    """Per group: ``n`` orders, and ``promise``, the fewest whole ``days`` within which ``kept_percent`` of them arrived."""
    def rank(n: Column) -> list[Column]:
        # The ceil(percent * n / 100)-th value, counted from 0; whole numbers keep the boundary exact.
        return [F.floor((kept_percent * n - 1) / 100)]

    return values_at_ranks(delivered, keys, "days", rank).select(*keys, "n", F.col("value_0").alias("promise"))


def promise_backtest(table: DataFrame, kept_percent: int = KEPT_PERCENT, min_orders: int = MIN_GROUP_ORDERS) -> DataFrame:
    """Per customer state: lateness and days of the given estimates and of learnt promises, over the latest fifth of orders.

    Promises are learnt per route from earlier orders that had arrived when the first test order was
    purchased. Routes with fewer than ``min_orders`` of these, and orders without a seller state, take the
    promise learnt from all of them. Without any, the columns on new promises are null.
    """
    whole_days = F.floor(micros_between(F.col("purchase_ts"), F.col("delivered_ts")) / F.lit(_MICROS_PER_DAY))
    parts = latest_split(table, "purchase_ts").withColumn("days", whole_days)
    start = parts.where("is_test").agg(F.min("purchase_ts")).first()[0]
    known = parts.where(~F.col("is_test") & (F.col("delivered_ts") < F.lit(start).cast("timestamp_ntz")))
    routes = promised_days(known, ROUTE, kept_percent).where(F.col("n") >= min_orders).select(*ROUTE, F.col("promise").alias("route_promise"))
    general = promised_days(known, [], kept_percent).first()

    later = parts.where("is_test").dropna(subset=["delivered_ts", "estimated_ts", "customer_state"])
    promise = F.coalesce("route_promise", F.lit(general["promise"] if general else None).cast("bigint"))
    tested = later.join(routes, ROUTE, "left").withColumn("promise", promise)
    return tested.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("is_late").alias("given_late_rate"),
        F.avg(micros_between(F.col("purchase_ts"), F.col("estimated_ts")) / F.lit(_MICROS_PER_DAY)).alias("given_days"),
        F.avg((F.col("days") > F.col("promise")).cast("int")).alias("new_late_rate"),
        F.avg("promise").alias("new_days"),
    )
