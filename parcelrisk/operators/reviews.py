"""Customer reviews per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rollup_reviews(reviews: DataFrame) -> DataFrame:
    """Per order: mean of the non-null scores and number of rows with a review id.

    Every row counts, repeats and shared review ids included.
    """
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("review_score"),
        F.count("review_id").alias("review_count"),
    )
