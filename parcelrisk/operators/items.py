"""Order lines: display category, seller location, per-order totals and the main line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrisk.columns import UNKNOWN


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Display category per product: English translation, else the raw code, else 'unknown'."""
    names = translation.select(
        F.col("product_category_name").alias("_raw"), F.col("product_category_name_english").alias("_english")
    )
    joined = products.join(names, products["product_category_name"] == names["_raw"], "left")
    category = F.coalesce(F.col("_english"), F.col("product_category_name"), F.lit(UNKNOWN))
    return joined.select("product_id", category.alias("category"))


def enrich_items(items: DataFrame, products: DataFrame, translation: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every order line with its display category and seller state and zip prefix.

    Lines whose product is unknown get category 'unknown'; lines whose seller is
    unknown keep null seller columns. No line is dropped or repeated (keys of the
    dimension tables are unique).
    """
    categories = product_categories(products, translation)
    seller_geo = sellers.select("seller_id", "seller_state", "seller_zip_code_prefix")
    out = items.join(categories, "product_id", "left").join(seller_geo, "seller_id", "left")
    return out.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        F.coalesce(F.col("category"), F.lit(UNKNOWN)).alias("category"),
        "seller_state",
        "seller_zip_code_prefix",
    )


def _main_line_key() -> Column:
    # Smallest key wins: known price first, dearest first, then lowest line number, product, seller.
    return F.struct(
        F.col("price").isNull().alias("no_price"),
        (-F.col("price")).alias("neg_price"),
        F.col("order_item_id").alias("item"),
        F.col("product_id").alias("product"),
        F.col("seller_id").alias("seller"),
    )


def rollup_items(items: DataFrame) -> DataFrame:
    """Per order: line count, price and freight totals and means, and the main (dearest) line.

    One aggregation (one shuffle on order_id, combined map-side) yields both the
    totals and the main line's product and seller, picked with ``min_by`` over the
    tie-breaking key, so no second pass or join over the lines is needed.
    """
    main = F.min_by(F.struct("product_id", "seller_id"), _main_line_key())
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"),
        F.avg("price").alias("avg_price"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("total_freight"),
        F.avg("freight_value").alias("avg_freight"),
        main.alias("_main"),
    )


def item_totals(rollup: DataFrame) -> DataFrame:
    """The count and money columns of :func:`rollup_items`."""
    return rollup.select("order_id", "item_count", "total_price", "avg_price", "total_freight", "avg_freight")


def with_main_line(rollup: DataFrame, products: DataFrame, translation: DataFrame, sellers: DataFrame) -> DataFrame:
    """A table with the ``_main`` column of :func:`rollup_items`, replaced by the main line's seller, its location and the category.

    The dimension joins run on one row per order instead of one per line.
    """
    categories = product_categories(products, translation)
    seller_geo = sellers.select("seller_id", "seller_state", "seller_zip_code_prefix")
    lines = rollup.select("*", "_main.product_id", "_main.seller_id").drop("_main")
    out = lines.join(categories, "product_id", "left").join(seller_geo, "seller_id", "left")
    return out.withColumn("category", F.coalesce(F.col("category"), F.lit(UNKNOWN))).drop("product_id")


def main_items(rollup: DataFrame, products: DataFrame, translation: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order: seller, seller state and zip prefix, and display category of the main line."""
    mains = with_main_line(rollup.select("order_id", "_main"), products, translation, sellers)
    return mains.select("order_id", "seller_id", "seller_state", "seller_zip_code_prefix", "category")
