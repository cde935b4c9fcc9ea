"""Class-balanced tree models on MLlib: feature encoding, training, comparison, importances.

Both candidates share one encoding: the four categoricals are indexed in
alphabetical order of the training vocabulary and one-hot encoded with the
unseen slot dropped (a value absent from training encodes as all zeros), and
the twelve numerics follow unscaled. MLlib grows each tree level as one
distributed job over the cached training rows; only split statistics reach the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.columns import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, SPLIT_SEED
from parcelrisk.operators.metrics import classification_metrics, exact_roc_auc

FEATURES_VECTOR = "features"
WEIGHT = "weight"

# Candidate order matters: an F1 tie goes to the first candidate.
RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"


@dataclass
class ModelSettings:
    """Hyperparameters of the two candidates."""

    forest_trees: int = 80
    forest_depth: int = 10
    forest_min_rows_per_leaf: int = 20
    boosting_rounds: int = 80
    boosting_rate: float = 0.07
    boosting_depth: int = 3
    seed: int = SPLIT_SEED

    def key(self) -> tuple:
        return tuple(sorted(self.__dict__.items()))


def encoding_stages(categorical: list[str] = CATEGORICAL_FEATURES, numeric: list[str] = NUMERIC_FEATURES) -> list:
    """Indexer, one-hot encoder and assembler producing the ``features`` vector."""
    indexed = [f"{c}__index" for c in categorical]
    encoded = [f"{c}__onehot" for c in categorical]
    return [
        StringIndexer(inputCols=categorical, outputCols=indexed, stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=encoded + numeric, outputCol=FEATURES_VECTOR, handleInvalid="keep"),
    ]


def classifiers(settings: ModelSettings) -> dict:
    """The two unfitted classifiers over the encoded ``features`` vector, in tie-break order.

    The forest keeps each row's node in every tree, so that a row does not walk down all trees again
    at each level. Its few levels need no checkpoint of these nodes.
    """
    forest = RandomForestClassifier(
        featuresCol=FEATURES_VECTOR,
        labelCol=LABEL,
        weightCol=WEIGHT,
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        minInstancesPerNode=settings.forest_min_rows_per_leaf,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        checkpointInterval=-1,
        seed=settings.seed,
    )
    boosting = GBTClassifier(
        featuresCol=FEATURES_VECTOR,
        labelCol=LABEL,
        weightCol=WEIGHT,
        maxIter=settings.boosting_rounds,
        stepSize=settings.boosting_rate,
        maxDepth=settings.boosting_depth,
        seed=settings.seed,
    )
    return {RANDOM_FOREST: forest, GRADIENT_BOOSTING: boosting}


def late_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probability`` = P(late) as a double (the vector column is dropped)."""
    scored = model.transform(rows)
    extra = [c for c in scored.columns if c not in rows.columns]
    return scored.withColumn("_p", vector_to_array("probability")[1]).drop(*extra).withColumnRenamed("_p", "probability")


def evaluate(model: PipelineModel, test: DataFrame) -> dict[str, float]:
    """Test-row precision, recall and F1 at P(late) > 0.5, and exact ROC AUC."""
    scored = late_probability(model, test).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    scored = scored.select("probability", "predicted", LABEL).persist()
    try:
        rates = classification_metrics(scored).first()
        auc = exact_roc_auc(scored, "probability").first()["roc_auc"]
    finally:
        scored.unpersist()
    return {"precision": rates["precision"], "recall": rates["recall"], "f1": rates["f1"], "roc_auc": auc}


@dataclass
class Comparison:
    """Fitted candidates, their test metrics and the chosen one."""

    models: dict[str, PipelineModel]
    metrics: dict[str, dict[str, float]]
    chosen: str = field(default="")


def best_model(metrics: dict[str, dict[str, float]]) -> str:
    """The name with the highest F1; among equals, the first."""
    return max(metrics, key=lambda name: metrics[name]["f1"])


def one_task_per_core(rows: DataFrame) -> DataFrame:
    """``rows`` in at most as many partitions as the cluster has cores, for data that is cached and read hundreds of times.

    A cached table keeps all shuffle partitions of its plan, however small. The trees grow in some
    five hundred stages, and in each of them every partition costs a task with statistics of its own.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def train_and_compare(train: DataFrame, test: DataFrame, settings: ModelSettings) -> Comparison:
    """Fit each candidate on the weighted training rows, evaluate on the test rows, choose by F1.

    The encoding is fitted once and the encoded training vectors are cached, so
    both learners read the same cached rows instead of re-deriving them.
    """
    models, metrics = {}, {}
    encoding = Pipeline(stages=encoding_stages()).fit(train)
    encoded = one_task_per_core(encoding.transform(train).select(FEATURES_VECTOR, LABEL, WEIGHT)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, learner in classifiers(settings).items():
            models[name] = PipelineModel(stages=[*encoding.stages, learner.fit(encoded)])
            metrics[name] = evaluate(models[name], test)
    finally:
        encoded.unpersist()
    return Comparison(models=models, metrics=metrics, chosen=best_model(metrics))


def metrics_frame(spark: SparkSession, comparison: Comparison) -> DataFrame:
    """One row per candidate: model, precision, recall, f1, roc_auc, chosen."""
    rows = [
        (name, m["precision"], m["recall"], m["f1"], m["roc_auc"], name == comparison.chosen)
        for name, m in comparison.metrics.items()
    ]
    return spark.createDataFrame(
        rows, "model string, precision double, recall double, f1 double, roc_auc double, chosen boolean"
    )


def slot_names(model: PipelineModel, categorical: list[str] = CATEGORICAL_FEATURES, numeric: list[str] = NUMERIC_FEATURES) -> list[str]:
    """Names of the encoded slots: ``cat__<column>_<value>`` per one-hot slot, then ``num__<column>``."""
    indexer = model.stages[0]
    names = []
    for column, labels in zip(categorical, indexer.labelsArray):
        names += [f"cat__{column}_{value}" for value in labels]
    return names + [f"num__{c}" for c in numeric]


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Per encoded slot: the model's impurity importance (empty when the model has none)."""
    estimator = model.stages[-1]
    vector = getattr(estimator, "featureImportances", None)
    names = slot_names(model)
    rows = [] if vector is None else [(n, float(v)) for n, v in zip(names, vector.toArray())]
    return spark.createDataFrame(rows, "feature string, importance double")
