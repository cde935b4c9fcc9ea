"""Classification metrics for the late class: confusion counts, precision, recall, F1, exact ROC AUC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrisk.columns import LABEL
from parcelrisk.functions.risk import risk_level
from parcelrisk.operators.ranks import with_sums_below


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(predicted: Column, label: Column) -> list[Column]:
    """Aggregate expressions for tp, fp, fn, tn of a 0/1 prediction against a 0/1 label."""
    return [
        F.count_if((predicted == 1) & (label == 1)).alias("tp"),
        F.count_if((predicted == 1) & (label == 0)).alias("fp"),
        F.count_if((predicted == 0) & (label == 1)).alias("fn"),
        F.count_if((predicted == 0) & (label == 0)).alias("tn"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of the positive class; each 0 when its denominator is 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns(
        {
            "precision": _ratio(tp, tp + fp),
            "recall": _ratio(tp, tp + fn),
            "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def classification_metrics(df: DataFrame, predicted: str = "predicted", label: str = LABEL) -> DataFrame:
    """One row: tp, fp, fn, tn, precision, recall, f1 (late is the positive class, nothing averaged)."""
    return with_rates(df.agg(*confusion(F.col(predicted), F.col(label))))


def exact_roc_auc(df: DataFrame, score: str, label: str = LABEL) -> DataFrame:
    """One row: exact area under the ROC curve, ties counted half; null when a class is empty.

    AUC = sum over positives of (negatives scoring lower + half the negatives
    scoring equal) / (positives * negatives), from the class counts of each distinct score.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(F.col(score).cast("double").alias("_s"), F.col(label).cast("int").alias("_y"))
    per_score = rows.groupBy("_s").agg(F.sum("_y").alias("_pos"), F.sum(1 - F.col("_y")).alias("_neg"))
    return auc_of_counts(with_sums_below(per_score, [], "_s", "_neg"))


def auc_of_counts(per_score: DataFrame) -> DataFrame:
    """The area from ``_pos``, ``_neg`` and ``below`` (negatives scoring lower) of each distinct score."""
    # As doubles: the products of two counts outgrow a long.
    wins = F.col("_pos").cast("double") * (F.col("below") + 0.5 * F.col("_neg"))
    totals = per_score.agg(F.sum(wins).alias("_w"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    pairs = F.col("_p").cast("double") * F.col("_n")
    return totals.select(F.when(pairs > 0, F.col("_w") / pairs).alias("roc_auc"))


def threshold_sweep(predictions: DataFrame, thresholds: list[float], probability: str = "probability", label: str = LABEL) -> DataFrame:
    """Per threshold: alerts (probability above it), precision, recall and F1 of the late class.

    All thresholds are counted in one pass: one set of conditional counts per threshold.
    """
    p, y = F.col(probability), F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        hit = p > F.lit(t)
        aggs += [
            F.count_if(hit).alias(f"a{i}"),
            F.count_if(hit & (y == 1)).alias(f"tp{i}"),
            F.count_if(~hit & (y == 1)).alias(f"fn{i}"),
        ]
    row = predictions.agg(*aggs)
    per = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"a{i}").alias("alerts"),
                F.col(f"tp{i}").alias("tp"),
                (F.col(f"a{i}") - F.col(f"tp{i}")).alias("fp"),
                F.col(f"fn{i}").alias("fn"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    long = row.select(F.explode(per).alias("_r")).select("_r.*")
    return with_rates(long).select("threshold", "alerts", "precision", "recall", "f1")


def band_outcomes(predictions: DataFrame, probability: str = "probability", label: str = LABEL) -> DataFrame:
    """Per risk band present: orders, late orders and late rate."""
    return (
        predictions.groupBy(risk_level(F.col(probability)).alias("risk_level"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col(label) == 1).alias("late_orders"))
        .withColumn("late_rate", F.col("late_orders") / F.col("orders"))
    )
