"""Raw marketplace tables, bound to declared schemas by column name.

Each table is stored as ``<folder>/<name>.parquet`` (a file or a folder of
files). Readers select the declared columns by name and cast them, so extra
columns in the files are ignored and column order does not matter; Catalyst
prunes the unread columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.sources.exports import read_text_columns

# Declared columns of each raw table: name -> Spark SQL type.
RAW_SCHEMAS: dict[str, dict[str, str]] = {
    "shop_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_approved_at": "string",
        "order_delivered_carrier_date": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "shop_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "int",
        "seller_city": "string",
        "seller_state": "string",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "int",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "risk_requests": {
        "request_id": "bigint",
        "sent_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
}

# Types of the columns that the raw tables have besides the declared ones; an import keeps them too.
FURTHER_COLUMNS = {
    "products": {
        "product_name_length": "int", "product_description_length": "int", "product_photos_qty": "int", "product_weight_g": "int",
        "product_length_cm": "int", "product_height_cm": "int", "product_width_cm": "int",
    },
}

# Text that pandas-style CSV readers treat as missing by default.
CSV_MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def bind(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` by name and cast them to the declared types."""
    schema = RAW_SCHEMAS[name]
    missing = [c for c in schema if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select([F.col(c).cast(t).alias(c) for c, t in schema.items()])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw Parquet table ``name`` from ``folder``, bound to its declared schema."""
    return bind(spark.read.parquet(table_path(folder, name)), name)


def _missing_to_null(column: Column) -> Column:
    return F.when(~column.isin(CSV_MISSING_TOKENS), column)


def import_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """All columns of a headed CSV export of table ``name``, a file or a folder of files of any size.

    Columns bind by header name; quoted fields may hold line breaks and doubled quotes; a leading
    byte-order mark is dropped; the usual missing-value tokens (``NA``, ``N/A``, ``null``, empty text,
    ...) become null; text that does not convert to the column's type becomes null instead of failing
    the job. Columns of no known type stay text.
    """
    raw = read_text_columns(spark, path)
    missing = [c for c in RAW_SCHEMAS[name] if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV for {name} lacks columns {missing}")
    types = RAW_SCHEMAS[name] | FURTHER_COLUMNS.get(name, {})
    return raw.select([_missing_to_null(F.col(f"`{c}`")).try_cast(types.get(c, "string")).alias(c) for c in raw.columns])


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The declared columns of a CSV export of table ``name`` (see ``import_csv_table``)."""
    return bind(import_csv_table(spark, path, name), name)
