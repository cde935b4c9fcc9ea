"""Training job and the queries on its results.

``run_training`` imputes the features, splits the order table, fits both
class-balanced candidates, evaluates them on the held-out rows, picks the
winner by F1 and writes the bundle with its reports. The bundle of a table
folder is written once under the work folder, keyed by a digest of the order
table and the settings, and reused by the importance, prediction and scoring
queries.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelrisk.columns import LABEL
from parcelrisk.operators import features as feats
from parcelrisk.operators import metrics as mets
from parcelrisk.operators import reports
from parcelrisk.operators.models import (
    WEIGHT,
    Comparison,
    ModelSettings,
    importances,
    late_probability,
    metrics_frame,
    one_task_per_core,
    train_and_compare,
)
from parcelrisk.operators.split import class_counts, class_weights, latest_split, stratified_split, training_counts
from parcelrisk.plans.inputs import order_table, order_table_location
from parcelrisk.session import derived_path, fingerprint
from parcelrisk.sources.bundle import load_bundle, save_bundle
from parcelrisk.sources.sinks import write_csv_report, write_json_records
from parcelrisk.sources.store import latest_version, new_version_path

log = logging.getLogger(__name__)

TOP_IMPORTANCES = 30
# Written last: a bundle version is complete once this part exists.
DONE_MARKER = "done"
SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def _metrics_document(spark: SparkSession, balance: DataFrame, comparison: Comparison) -> DataFrame:
    b = balance.first()
    models = {
        name: (m["precision"], m["recall"], m["f1"], m["roc_auc"]) for name, m in comparison.metrics.items()
    }
    row = [
        (
            (b["late_rate"], b["on_time_rate"], b["late_orders"], b["on_time_orders"], b["orders"]),
            models,
            comparison.chosen,
        )
    ]
    schema = (
        "target_balance struct<late_rate: double, on_time_rate: double, late_count: bigint, on_time_count: bigint, orders: bigint>, "
        "models map<string, struct<precision: double, recall: double, f1: double, roc_auc: double>>, "
        "best_model string"
    )
    return spark.createDataFrame(row, schema)


def ranked_importances(spark: SparkSession, bundle_model, limit: int = TOP_IMPORTANCES) -> DataFrame:
    """Top ``limit`` encoded features by importance, ranked (ties by name)."""
    table = importances(spark, bundle_model)
    order = [F.desc("importance"), F.asc("feature")]
    top = table.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature", "importance")


def _balanced(train: DataFrame, counts: dict[int, int]) -> DataFrame:
    weights = class_weights(counts)
    return train.withColumn(WEIGHT, F.when(F.col(LABEL) == 1, F.lit(weights[1])).otherwise(F.lit(weights[0])))


def backtest(table: DataFrame, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Train both candidates on earlier purchases and measure them on the latest fifth: one row per candidate.

    Nothing is learnt from the test orders: medians, vocabulary and class weights come from the training
    orders alone. No bundle is written. ``table`` needs orders with a purchase time.
    """
    spark = table.sparkSession
    parts = latest_split(table, "purchase_ts").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        earlier, later = parts.where(~F.col("is_test")), parts.where(F.col("is_test"))
        medians = feats.medians_as_dict(feats.imputation_medians(earlier))
        train, test = (feats.impute(feats.feature_frame(rows), medians) for rows in (earlier, later))
        n, n_late = class_counts(earlier)
        comparison = train_and_compare(_balanced(train, {0: n - n_late, 1: n_late}), test, settings)
        counts = class_counts(later)
    finally:
        parts.unpersist()
    rates = ["precision", "recall", "f1", "roc_auc"]
    rows = [(name, n, *counts, *(found[r] for r in rates)) for name, found in comparison.metrics.items()]
    return spark.createDataFrame(rows, "model string, train_orders long, test_orders long, late_test_orders long, " + ", ".join(f"{r} double" for r in rates))


def run_training(spark: SparkSession, table: DataFrame, output_location: str, settings: ModelSettings = ModelSettings()) -> str:
    """Train, compare and save a bundle as a new version under ``output_location``; return its path."""
    path = new_version_path(output_location)
    features = feats.feature_frame(table)
    medians = feats.medians_as_dict(feats.imputation_medians(table))
    imputed = feats.impute(features, medians)
    split_path = f"{path}/split"
    stratified_split(table.select("order_id", LABEL)).write.parquet(split_path)
    split = spark.read.parquet(split_path)

    rows = imputed.join(split, "order_id")
    train = _balanced(rows.where(~F.col("is_test")), training_counts(*class_counts(table)))
    test = one_task_per_core(rows.where(F.col("is_test"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        comparison = train_and_compare(train, test, settings)
        chosen = comparison.models[comparison.chosen]
        predictions = late_probability(chosen, test).select(
            "order_id", "probability", (F.col("probability") > 0.5).cast("int").alias("predicted"), LABEL
        )
        predictions.write.parquet(f"{path}/test_predictions")
    finally:
        test.unpersist()

    baseline = feats.baseline_values(features, medians)
    routes = feats.route_distance(table)
    save_bundle(spark, path, chosen, comparison.chosen, baseline, routes)
    metrics_frame(spark, comparison).coalesce(1).write.parquet(f"{path}/comparison")
    write_json_records(_metrics_document(spark, reports.label_balance(table), comparison), f"{path}/reports/metrics", order_by=None)
    write_csv_report(ranked_importances(spark, chosen), f"{path}/reports/feature_importance")
    write_csv_report(reports.category_risk(table), f"{path}/reports/category_risk")
    spark.createDataFrame([(comparison.chosen,)], "model string").coalesce(1).write.parquet(f"{path}/{DONE_MARKER}")
    log.info("bundle written to %s; chosen %s; metrics %s", path, comparison.chosen, comparison.metrics)
    return path


def bundle_location(spark: SparkSession, tables_dir: str, settings: ModelSettings = ModelSettings()) -> str:
    """Where the bundle trained on ``tables_dir`` with ``settings`` is kept."""
    table_location = order_table_location(spark, tables_dir)
    table_path = latest_version(spark, table_location) or table_location
    return derived_path(spark, "bundle", fingerprint(spark, [], table_path, settings.key()))


def ensure_bundle(spark: SparkSession, tables_dir: str, settings: ModelSettings = ModelSettings()) -> str:
    """Path of a complete bundle for ``tables_dir``, training one first if none exists."""
    table = order_table(spark, tables_dir)
    location = bundle_location(spark, tables_dir, settings)
    path = latest_version(spark, location, marker=DONE_MARKER)
    if path is None:
        path = run_training(spark, table, location, settings)
    return path


def train_delay_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per candidate: test precision, recall, F1, ROC AUC and whether it was chosen."""
    return spark.read.parquet(f"{ensure_bundle(spark, tables_dir)}/comparison")


def backtest_delay_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well both candidates, trained on earlier purchases, find the late ones of the latest fifth."""
    return backtest(order_table(spark, tables_dir))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 most important encoded features of the chosen model."""
    bundle = load_bundle(spark, ensure_bundle(spark, tables_dir))
    return ranked_importances(spark, bundle.model)


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every held-out order: chosen model's P(late), predicted class and label."""
    return spark.read.parquet(f"{ensure_bundle(spark, tables_dir)}/test_predictions")


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts, precision, recall and F1 of the chosen model at thresholds 0.05 to 0.95."""
    return mets.threshold_sweep(test_predictions(spark, tables_dir), SWEEP_THRESHOLDS)


def band_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out orders and late rate per risk band."""
    return mets.band_outcomes(test_predictions(spark, tables_dir))
