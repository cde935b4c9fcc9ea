"""Payments per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rollup_payments(payments: DataFrame) -> DataFrame:
    """Per order: most installments, total value, payment count and the type of the largest payment.

    The largest payment wins; ties go to the lowest sequence number, then the
    smallest type. Totals and the main type come from one aggregation.
    """
    key = F.struct(
        F.col("payment_value").isNull().alias("no_value"),
        (-F.col("payment_value")).alias("neg_value"),
        F.col("payment_sequential").alias("seq"),
        F.col("payment_type").alias("type"),
    )
    return payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("payment_installments"),
        F.sum("payment_value").alias("payment_value"),
        F.count(F.lit(1)).alias("payment_count"),
        F.min_by("payment_type", key).alias("payment_type"),
    )
