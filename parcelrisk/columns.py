"""Names and fixed parameters shared across the library."""

from __future__ import annotations

# Categorical model features, in model order.
CATEGORICAL_FEATURES = ["seller_state", "customer_state", "category", "payment_type"]

# Numeric model features, in model order.
NUMERIC_FEATURES = [
    "distance_deg",
    "total_price",
    "avg_price",
    "total_freight",
    "avg_freight",
    "item_count",
    "payment_installments",
    "payment_value",
    "payment_count",
    "approval_time_hours",
    "purchase_month",
    "purchase_dayofweek",
]

FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
LABEL = "is_late"

# Placeholder for a missing category or payment type.
UNKNOWN = "unknown"

# Risk bands on the model's late probability: high from 0.61, medium from 0.31.
HIGH_RISK_FROM = 0.61
MEDIUM_RISK_FROM = 0.31

# Minimum number of orders for a group to be ranked in the category and seller reports.
MIN_GROUP_ORDERS = 30

# Hold-out share and seed of the stratified split.
TEST_FRACTION = 0.2
SPLIT_SEED = 42

# The 37 columns of the order table, in order.
ORDER_TABLE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "purchase_ts",
    "approved_ts",
    "carrier_ts",
    "delivered_ts",
    "estimated_ts",
    "delay_days",
    "is_late",
    "approval_time_hours",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "item_count",
    "total_price",
    "avg_price",
    "total_freight",
    "avg_freight",
    "seller_id",
    "seller_state",
    "seller_zip_code_prefix",
    "category",
    "review_score",
    "review_count",
    "payment_installments",
    "payment_value",
    "payment_count",
    "payment_type",
    "customer_lat",
    "customer_lng",
    "seller_lat",
    "seller_lng",
    "distance_deg",
    "purchase_month",
    "purchase_dayofweek",
]
