"""Model bundle: everything scoring needs, saved as one folder of Spark-written parts.

Layout under the bundle folder:

* ``model/``     - the chosen fitted ``PipelineModel`` (encoding and classifier)
* ``manifest/``  - one row: model name, feature lists, route count
* ``baseline/``  - default value per feature (mode or median)
* ``routes/``    - median distance per (seller state, customer state)
* ``split/``, ``comparison/``, ``test_predictions/`` - training results
* ``reports/``   - metrics JSON, top importances CSV, category risk CSV
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from parcelrisk.columns import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES


@dataclass
class Bundle:
    """A loaded model bundle."""

    path: str
    model: PipelineModel
    model_name: str
    baseline: dict[str, object]
    routes: DataFrame


def save_bundle(
    spark: SparkSession, path: str, model: PipelineModel, model_name: str, baseline: DataFrame, routes: DataFrame
) -> None:
    """Write the model, baseline, routes and manifest under ``path`` (a new folder)."""
    model.save(f"{path}/model")
    baseline.coalesce(1).write.mode("errorifexists").parquet(f"{path}/baseline")
    routes.write.mode("errorifexists").parquet(f"{path}/routes")
    manifest = spark.createDataFrame(
        [(model_name, FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES)],
        "model string, features array<string>, categorical array<string>, numeric array<string>",
    )
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{path}/manifest")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle written by :func:`save_bundle`."""
    manifest = spark.read.parquet(f"{path}/manifest").first()
    baseline = {}
    for row in spark.read.parquet(f"{path}/baseline").collect():
        baseline[row["feature"]] = row["text_value"] if row["text_value"] is not None else row["number_value"]
    return Bundle(
        path=path,
        model=PipelineModel.load(f"{path}/model"),
        model_name=manifest["model"],
        baseline=baseline,
        routes=spark.read.parquet(f"{path}/routes"),
    )
