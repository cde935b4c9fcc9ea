"""Toxicity scores by logistic regression, learnt with the FTRL-proximal rule.

Each feature has its own learning rate, which falls as its gradients add up, and a weight other
than zero only once its evidence exceeds the L1 penalty. So the model stays small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from parcelrisk.llm.ngrams import BITS, LinearModel, fit, sigmoid

RATE = 2.0
RATE_OFFSET = 1.0
L1 = 5.0
L2 = 0.0
PASSES = 4
THRESHOLD = 0.5


def learn(features: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and constant of the logistic model; the constant is a feature of every text without penalty."""
    pull, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    penalty = np.full((1 << BITS) + 1, L1)
    penalty[-1] = 0

    def weights(at):
        beyond = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - penalty[at], 0)
        return -beyond / ((RATE_OFFSET + np.sqrt(squares[at])) / RATE + L2)

    order = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in order.permutation(len(labels)):
            at = np.append(features[i], 1 << BITS)
            now = weights(at)
            error = sigmoid(now.sum()) - labels[i]
            grown = squares[at] + error**2
            pull[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * now
            squares[at] = grown
    final = weights(np.arange((1 << BITS) + 1))
    return final[:-1], float(final[-1])


def toxicity_model(documents: DataFrame, labels: DataFrame) -> LinearModel:
    """A model of the texts that ``labels`` (``doc_id``, ``label``) calls toxic (1) or not (0)."""
    return fit(documents, labels, learn, lower=True, levelled=False)


def drop_toxic(documents: DataFrame, model: LinearModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more; all columns stay, and so do rows with a null id."""
    rejected = model.score(documents).where(f"score >= {threshold}").select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(*documents.columns)
