"""The shared feature encoding: slots learnt from training rows, unseen values as all zeros."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from parcelrisk.columns import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from parcelrisk.operators.models import FEATURES_VECTOR, WEIGHT, ModelSettings, classifiers, encoding_stages, slot_names, train_and_compare


def _rows(spark, values):
    numbers = {c: 1.0 for c in NUMERIC_FEATURES}
    rows = [{**dict(zip(CATEGORICAL_FEATURES, v)), **numbers} for v in values]
    schema = ", ".join([f"{c} string" for c in CATEGORICAL_FEATURES] + [f"{c} double" for c in NUMERIC_FEATURES])
    return spark.createDataFrame([tuple(r[c] for c in [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES]) for r in rows], schema)


def test_unseen_values_encode_as_zeros(spark):
    train = _rows(spark, [("SP", "RJ", "toys", "boleto"), ("MG", "SP", "bed", "credit_card")])
    model = Pipeline(stages=encoding_stages()).fit(train)
    names = slot_names(model)
    assert len(names) == 2 * len(CATEGORICAL_FEATURES) + len(NUMERIC_FEATURES)
    assert names[:2] == [f"cat__{CATEGORICAL_FEATURES[0]}_MG", f"cat__{CATEGORICAL_FEATURES[0]}_SP"]

    fresh = _rows(spark, [("AM", "RJ", "never_seen", "voucher")])
    vector = model.transform(fresh).select(vector_to_array(FEATURES_VECTOR).alias("v")).first()["v"]
    assert len(vector) == len(names)
    by_name = dict(zip(names, vector))
    assert all(by_name[n] == 0.0 for n in names if n.startswith(f"cat__{CATEGORICAL_FEATURES[0]}_"))
    assert by_name[f"cat__{CATEGORICAL_FEATURES[1]}_RJ"] == 1.0
    assert sum(vector[: 2 * len(CATEGORICAL_FEATURES)]) == 1.0


def test_trees_learn_from_one_partition_per_core(spark, monkeypatch):
    learnt_from, fit = [], RandomForestClassifier.fit

    def noted(learner, rows):
        learnt_from.append(rows.rdd.getNumPartitions())
        return fit(learner, rows)

    monkeypatch.setattr(RandomForestClassifier, "fit", noted)
    cores = spark.sparkContext.defaultParallelism
    rows = _rows(spark, [("SP", "RJ", "toys", "boleto"), ("MG", "SP", "bed", "credit_card")] * 10)
    rows = rows.withColumns({LABEL: (F.col("category") == "toys").cast("int"), WEIGHT: F.lit(1.0)}).repartition(3 * cores)
    settings = ModelSettings(forest_trees=1, forest_depth=1, forest_min_rows_per_leaf=1, boosting_rounds=1, boosting_depth=1)
    assert train_and_compare(rows, rows, settings).metrics["random_forest"]["f1"] == 1.0
    assert learnt_from == [cores]


def test_forest_keeps_the_nodes_of_rows_and_grows_the_same_trees(spark):
    rows = _rows(spark, [(s, c, "toys", "boleto") for s in ("SP", "RJ", "MG") for c in ("SP", "AM")] * 10)
    rows = rows.withColumns({LABEL: (F.col("seller_state") == F.col("customer_state")).cast("int"), WEIGHT: F.lit(1.0)})
    encoded = Pipeline(stages=encoding_stages()).fit(rows).transform(rows).coalesce(1).cache()
    forest = classifiers(ModelSettings(forest_trees=3, forest_depth=4, forest_min_rows_per_leaf=1))["random_forest"]
    assert forest.getCacheNodeIds()
    walked = forest.copy().setCacheNodeIds(False).fit(encoded)
    assert forest.fit(encoded).toDebugString.split("\n", 1)[1] == walked.toDebugString.split("\n", 1)[1]
