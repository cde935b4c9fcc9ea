"""What was known about a seller or a route at the moment of each purchase.

Features for a model must not look into the future, so an order may only count those whose
delivery came before its own purchase. Deliveries and purchases are put on one time line per
group and summed up to each moment, so no order meets its predecessors in pairs and a hot
seller or route is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.operators.ranks import with_all_sums_below

GROUPS = {"seller": ["seller_id"], "route": ["seller_state", "customer_state"]}


def outcomes_before(table: DataFrame, keys: list[str]) -> DataFrame:
    """For each group and moment of purchase: ``past`` orders delivered before it, and how many of them were ``late``.

    Columns: ``keys``, ``purchase_ts``, ``past``, ``late``. Rows with a null key or moment are left out.
    """
    deliveries = table.where("delay_days is not null").select(*keys, F.col("delivered_ts").alias("at"), F.lit(1).alias("n"), F.col("is_late").alias("n_late"), F.lit(False).alias("bought"))
    purchases = table.select(*keys, F.col("purchase_ts").alias("at"), F.lit(0).alias("n"), F.lit(0).alias("n_late"), F.lit(True).alias("bought"))
    line = deliveries.unionByName(purchases).dropna(subset=[*keys, "at"])
    moments = line.groupBy(*keys, "at").agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"), F.max("bought").alias("bought"))
    summed = with_all_sums_below(moments, keys, "at", ["n", "n_late"]).where("bought")
    return summed.select(*keys, F.col("at").alias("purchase_ts"), F.col("below_n").alias("past"), F.col("below_n_late").alias("late"))


def delay_history(table: DataFrame) -> DataFrame:
    """Per order: past orders of its seller and of its route, and their late rates, as known when it was purchased.

    A past order was delivered strictly before the purchase. An order never counts for itself, even if its
    delivery is dated before its purchase. Without past orders, or with a null key or purchase time, the
    count is 0 and the rate null.
    """
    columns = ["order_id", "purchase_ts", "delivered_ts", "delay_days", "is_late", "seller_id", "seller_state", "customer_state"]
    found = table.select(*columns)
    own = F.when(F.col("delay_days").isNotNull() & (F.col("delivered_ts") < F.col("purchase_ts")), 1).otherwise(0)
    features = []
    for name, keys in GROUPS.items():
        known = outcomes_before(table, keys).withColumnsRenamed({"past": f"{name}_past", "late": f"{name}_late"})
        found = found.join(known, [*keys, "purchase_ts"], "left")
        past = F.coalesce(F.col(f"{name}_past") - own, F.lit(0)).cast("bigint")
        late = F.col(f"{name}_late") - own * F.col("is_late")
        features += [past.alias(f"{name}_past_orders"), F.try_divide(late, past).alias(f"{name}_past_late_rate")]
    return found.select("order_id", *features)
