"""Feature queries: medians, imputed features, baselines, routes, split, weights, encodings, stand-in metrics."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.columns import LABEL, NUMERIC_FEATURES
from parcelrisk.operators import features as feats
from parcelrisk.operators.history import delay_history
from parcelrisk.operators.metrics import classification_metrics as confusion_metrics
from parcelrisk.operators.metrics import exact_roc_auc
from parcelrisk.operators.models import FEATURES_VECTOR, encoding_stages, slot_names
from parcelrisk.operators.orders import orders_with_items
from parcelrisk.operators.reviews import rollup_reviews
from parcelrisk.operators.split import class_counts, training_counts
from parcelrisk.operators.split import class_weights as balanced_weights
from parcelrisk.operators.split import stratified_split as exact_split
from parcelrisk.operators.stats import approx_medians
from parcelrisk.plans.build import ORDER_TABLE_SQL
from parcelrisk.plans.inputs import order_table
from parcelrisk.sources.tables import read_table

# A stand-in late prediction for checking the metric code: predicted late beyond one degree.
STAND_IN_DISTANCE = 1.0


def imputation_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each numeric feature over the order table."""
    return feats.imputation_medians(order_table(spark, tables_dir))


def imputed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen filled features and the label per order."""
    return feats.imputed_features(order_table(spark, tables_dir))


def baseline_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default value per feature for completing partial requests."""
    return feats.baseline_values(feats.feature_frame(order_table(spark, tables_dir)))


def route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median degree distance per directed state route."""
    return feats.route_distance(order_table(spark, tables_dir))


def delay_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rates of each order's seller and route as known when it was purchased, for models that must not look ahead."""
    return delay_history(order_table(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact stratified 20% hold-out, seed 42."""
    return exact_split(order_table(spark, tables_dir).select("order_id", LABEL))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weight per class over the training rows."""
    counts = training_counts(*class_counts(order_table(spark, tables_dir)))
    rows = [(label, counts[label], weight) for label, weight in balanced_weights(counts).items()]
    return spark.createDataFrame(rows, f"{LABEL} int, train_rows long, weight double")


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded features per order, one row per non-zero one-hot slot and per numeric feature.

    The vocabulary is learnt from the training rows of the split; columns are
    order_id, is_test, slot (position in the vector), feature (slot name), value.
    """
    table = order_table(spark, tables_dir)
    imputed = feats.imputed_features(table)
    split = exact_split(table.select("order_id", LABEL))
    rows = imputed.join(split, "order_id")
    encoder = Pipeline(stages=encoding_stages()).fit(rows.where(~F.col("is_test")))
    names = slot_names(encoder)
    first_numeric = len(names) - len(NUMERIC_FEATURES)
    encoded = encoder.transform(rows).select("order_id", "is_test", vector_to_array(FEATURES_VECTOR).alias("_v"))
    exploded = encoded.select("order_id", "is_test", F.posexplode("_v").alias("slot", "value"))
    return exploded.where((F.col("value") != 0) | (F.col("slot") >= first_numeric)).select(
        "order_id",
        "is_test",
        F.col("slot").cast("int").alias("slot"),
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("slot") + 1).alias("feature"),
        "value",
    )


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and late-class precision, recall, F1 of the distance stand-in prediction."""
    imputed = feats.imputed_features(order_table(spark, tables_dir))
    predicted = imputed.withColumn("predicted", (F.col("distance_deg") > STAND_IN_DISTANCE).cast("int"))
    return confusion_metrics(predicted)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of distance as a stand-in late score."""
    return exact_roc_auc(feats.imputed_features(order_table(spark, tables_dir)), "distance_deg")


def approx_imputation_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric feature medians within a 0.1% rank error, from mergeable sketches."""
    return approx_medians(feats.feature_frame(order_table(spark, tables_dir)), NUMERIC_FEATURES)


def approx_route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route median distances within a 0.1% rank error."""
    return feats.route_distance(order_table(spark, tables_dir), exact=False)


def approx_review_fill_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review fill median within a 0.1% rank error."""
    orders = orders_with_items(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_items"))
    scores = orders.select("order_id").join(rollup_reviews(read_table(spark, tables_dir, "order_reviews")), "order_id")
    return scores.agg(F.percentile_approx("review_score", 0.5, 1000).cast("double").alias("fill_value"))


# DuckDB reference SQL over the raw tables.

def _over_order_table(body: str) -> str:
    return f"WITH order_table AS ({ORDER_TABLE_SQL})\n{body}"


_NUMERIC_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS pos, CAST({c} AS DOUBLE) AS value FROM order_table" for i, c in enumerate(NUMERIC_FEATURES)
)

IMPUTATION_MEDIANS_SQL = _over_order_table(f"""
SELECT feature, median(value) AS median FROM (
  {_NUMERIC_UNION}
) GROUP BY feature, pos ORDER BY pos
""")

_MEDIANS = f"SELECT feature, median(value) AS m FROM ({_NUMERIC_UNION}) GROUP BY feature"

IMPUTED_FEATURES_SQL = _over_order_table(f"""
, med AS ({_MEDIANS})
SELECT order_id,
  coalesce(seller_state, 'unknown') AS seller_state, coalesce(customer_state, 'unknown') AS customer_state,
  coalesce(category, 'unknown') AS category, coalesce(payment_type, 'unknown') AS payment_type,
  {", ".join(f"coalesce(CAST({c} AS DOUBLE), (SELECT m FROM med WHERE feature = '{c}')) AS {c}" for c in NUMERIC_FEATURES)},
  is_late
FROM order_table
""")

ROUTE_DISTANCE_SQL = _over_order_table("""
SELECT seller_state, customer_state, median(distance_deg) AS median_distance
FROM order_table
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL AND distance_deg IS NOT NULL
GROUP BY seller_state, customer_state
""")

DELAY_HISTORY_FEATURES_SQL = _over_order_table("""
, past AS (SELECT * FROM order_table WHERE delay_days IS NOT NULL)
SELECT o.order_id, s.seller_past_orders, s.seller_past_late_rate, r.route_past_orders, r.route_past_late_rate
FROM order_table o
JOIN (
  SELECT o.order_id, count(p.order_id) AS seller_past_orders, avg(p.is_late) AS seller_past_late_rate
  FROM order_table o LEFT JOIN past p ON p.seller_id = o.seller_id AND p.delivered_ts < o.purchase_ts AND p.order_id <> o.order_id
  GROUP BY o.order_id
) s ON s.order_id = o.order_id
JOIN (
  SELECT o.order_id, count(p.order_id) AS route_past_orders, avg(p.is_late) AS route_past_late_rate
  FROM order_table o LEFT JOIN past p ON p.seller_state = o.seller_state AND p.customer_state = o.customer_state
    AND p.delivered_ts < o.purchase_ts AND p.order_id <> o.order_id
  GROUP BY o.order_id
) r ON r.order_id = o.order_id
""")

CLASSIFICATION_METRICS_SQL = _over_order_table(f"""
, med AS ({_MEDIANS}),
p AS (
  SELECT CASE WHEN coalesce(distance_deg, (SELECT m FROM med WHERE feature = 'distance_deg')) > 1.0 THEN 1 ELSE 0 END AS predicted,
    is_late FROM order_table
),
c AS (
  SELECT count(*) FILTER (WHERE predicted = 1 AND is_late = 1) AS tp,
    count(*) FILTER (WHERE predicted = 1 AND is_late = 0) AS fp,
    count(*) FILTER (WHERE predicted = 0 AND is_late = 1) AS fn,
    count(*) FILTER (WHERE predicted = 0 AND is_late = 0) AS tn
  FROM p
)
SELECT tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
""")

ROC_AUC_SQL = _over_order_table(f"""
, med AS ({_MEDIANS}),
s AS (SELECT coalesce(distance_deg, (SELECT m FROM med WHERE feature = 'distance_deg')) AS score, is_late FROM order_table),
g AS (SELECT score, sum(is_late) AS pos, sum(1 - is_late) AS neg FROM s GROUP BY score),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc FROM r
""")

CLASS_WEIGHTS_SQL = _over_order_table("""
, q AS (
  SELECT count(*) AS n, sum(is_late) AS n_pos, CAST(ceil(0.2 * count(*)) AS BIGINT) AS n_test FROM order_table
),
q2 AS (SELECT n, n_pos, n_test, CAST(round_even(n_pos * n_test / n, 0) AS BIGINT) AS test_pos FROM q),
t AS (
  SELECT 0 AS is_late, (n - n_pos) - (n_test - test_pos) AS train_rows, n - n_test AS total FROM q2
  UNION ALL SELECT 1, n_pos - test_pos, n - n_test FROM q2
)
SELECT CAST(is_late AS INTEGER) AS is_late, CAST(train_rows AS BIGINT) AS train_rows, total / (2 * train_rows) AS weight
FROM t WHERE train_rows > 0 ORDER BY is_late
""")
