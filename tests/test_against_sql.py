"""Every query that SQL can state, compared with its DuckDB SQL over the same Parquet tables.

Runs on the smallest scale and on the small tables with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from parcelrisk.plans import build, features, reports
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("build_order_table", build.build_order_table, build.ORDER_TABLE_SQL),
    ("parse_order_timestamps", build.parse_order_timestamps, build.PARSE_ORDER_TIMESTAMPS_SQL),
    ("delivery_labels", build.delivery_labels, build.DELIVERY_LABELS_SQL),
    ("purchase_calendar", build.purchase_calendar, build.PURCHASE_CALENDAR_SQL),
    ("category_fallback", build.category_fallback, build.PRODUCT_CATEGORIES_SQL),
    ("item_enrichment", build.item_enrichment, build.ITEM_ENRICHMENT_SQL),
    ("item_rollup", build.item_rollup, build.ITEM_ROLLUP_SQL),
    ("main_item", build.main_item, build.MAIN_ITEM_SQL),
    ("review_rollup", build.review_rollup, build.REVIEW_ROLLUP_SQL),
    ("filled_reviews", build.filled_reviews, build.FILLED_REVIEWS_SQL),
    ("payment_rollup", build.payment_rollup, build.PAYMENT_ROLLUP_SQL),
    ("main_payment", build.main_payment, build.MAIN_PAYMENT_SQL),
    ("zip_centroids", build.zip_centroids_query, build.ZIP_CENTROIDS_SQL),
    ("order_locations", build.order_locations, build.ORDER_LOCATIONS_SQL),
    ("order_distance", build.order_distance, build.ORDER_DISTANCE_SQL),
    ("haversine_distance", build.haversine_distance, build.HAVERSINE_DISTANCE_SQL),
    ("review_fill_value", build.review_fill_value, build.REVIEW_FILL_VALUE_SQL),
    ("imputation_medians", features.imputation_medians, features.IMPUTATION_MEDIANS_SQL),
    ("imputed_features", features.imputed_features, features.IMPUTED_FEATURES_SQL),
    ("route_distance", features.route_distance, features.ROUTE_DISTANCE_SQL),
    ("delay_history_features", features.delay_history_features, features.DELAY_HISTORY_FEATURES_SQL),
    ("classification_metrics", features.classification_metrics, features.CLASSIFICATION_METRICS_SQL),
    ("roc_auc", features.roc_auc, features.ROC_AUC_SQL),
    ("class_weights", features.class_weights, features.CLASS_WEIGHTS_SQL),
    ("label_balance", reports.label_balance, reports.LABEL_BALANCE_SQL),
    ("category_risk", reports.category_risk, reports.CATEGORY_RISK_SQL),
    ("category_scorecard", reports.category_scorecard, reports.CATEGORY_SCORECARD_SQL),
    ("top_risk_categories", reports.top_risk_categories, reports.TOP_RISK_CATEGORIES_SQL),
    ("low_satisfaction_categories", reports.low_satisfaction_categories, reports.LOW_SATISFACTION_CATEGORIES_SQL),
    ("state_delay", reports.state_delay, reports.STATE_DELAY_SQL),
    ("value_domains", reports.value_domains, reports.VALUE_DOMAINS_SQL),
    ("route_delay_matrix", reports.route_delay_matrix, reports.ROUTE_DELAY_MATRIX_SQL),
    ("seller_delay_report", reports.seller_delay_report, reports.SELLER_DELAY_REPORT_SQL),
    ("seller_route_delay", reports.seller_route_delay, reports.SELLER_ROUTE_DELAY_SQL),
    ("promise_backtest", reports.promise_backtest, reports.PROMISE_BACKTEST_SQL),
    ("monthly_late_trend", reports.monthly_late_trend, reports.MONTHLY_LATE_TREND_SQL),
    ("review_score_by_lateness", reports.review_score_by_lateness, reports.REVIEW_SCORE_BY_LATENESS_SQL),
    ("payment_type_delay", reports.payment_type_delay, reports.PAYMENT_TYPE_DELAY_SQL),
    ("delivery_time_by_state", reports.delivery_time_by_state, reports.DELIVERY_TIME_BY_STATE_SQL),
    ("repeat_customer_delay", reports.repeat_customer_delay, reports.REPEAT_CUSTOMER_DELAY_SQL),
    ("seller_handover_report", reports.seller_handover_report, reports.SELLER_HANDOVER_REPORT_SQL),
    ("join_coverage", reports.join_coverage, reports.JOIN_COVERAGE_SQL),
    ("undelivered_orders", reports.undelivered_orders, reports.UNDELIVERED_ORDERS_SQL),
    ("delay_days_histogram", reports.delay_days_histogram, reports.DELAY_DAYS_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, name, query, sql):
    tables_dir = os.path.join(data_root, folder)
    result = query(spark, tables_dir).toPandas()
    assert_same_rows(result, duckdb_frame(tables_dir, sql))
