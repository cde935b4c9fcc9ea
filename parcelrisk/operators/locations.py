"""Zip-prefix centroids and order coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.functions.geo import degree_distance, haversine_km


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude of every zip prefix over all its points.

    Repeated and far-away points count as given. The aggregation is combined
    map-side, so a prefix holding a large share of the points costs one partial
    row per task.
    """
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )


def with_coordinates(orders: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add customer and seller coordinates from the centroids of their zip prefixes."""
    customer = centroids.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("customer_lat"),
        F.col("lng").alias("customer_lng"),
    )
    seller = centroids.select(
        F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
        F.col("lat").alias("seller_lat"),
        F.col("lng").alias("seller_lng"),
    )
    return orders.join(customer, "customer_zip_code_prefix", "left").join(seller, "seller_zip_code_prefix", "left")


def distance_columns(df: DataFrame) -> DataFrame:
    """Add ``distance_deg`` (Euclidean, in degrees) between customer and seller."""
    return df.withColumn(
        "distance_deg", degree_distance(F.col("customer_lat"), F.col("customer_lng"), F.col("seller_lat"), F.col("seller_lng"))
    )


def great_circle(df: DataFrame) -> DataFrame:
    """Per order: great-circle distance in kilometres between customer and seller."""
    return df.select(
        "order_id",
        haversine_km(F.col("customer_lat"), F.col("customer_lng"), F.col("seller_lat"), F.col("seller_lng")).alias("distance_km"),
    )
