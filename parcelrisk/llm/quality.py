"""Quality scores by a support vector machine on naive Bayes features.

Each n-gram counts with the logarithm of how much more often good texts hold it than bad ones.
A linear model with hinge loss is then fitted by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from parcelrisk.llm.ngrams import BITS, LinearModel, fit

SMOOTHING = 1.0
COST = 1.0
PASSES = 15
# Of the logistic curve that turns a margin into a score: a text at the margin of 1 scores 0.95.
STEEPNESS = 3.0


def learn(features: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and constant; their sum for a text is above zero if the text is rather good."""
    if len(set(labels)) < 2:
        return np.zeros(1 << BITS), (6.0 if labels.sum() else -6.0) if len(labels) else 0.0
    ratio = np.zeros(1 << BITS)
    for label, sign in ((1, 1), (0, -1)):
        held = np.zeros(1 << BITS)
        for i in np.flatnonzero(labels == label):
            held[features[i]] += 1
        ratio += sign * np.log((held + SMOOTHING) / ((labels == label).sum() + 2 * SMOOTHING))

    # By the root of their number, or long texts would outweigh all others.
    values = [(ratio[f] / np.sqrt(max(1, len(f)))).astype(np.float32) for f in features]
    signs, duals = 2 * labels - 1, np.zeros(len(labels))
    # Errors on the rarer class cost as much in all as those on the other.
    most = COST * len(labels) / (2 * np.where(labels == 1, labels.sum(), len(labels) - labels.sum()))
    weights, constant, order = np.zeros(1 << BITS), 0.0, np.random.default_rng(3)
    for _ in range(PASSES):
        for i in order.permutation(len(labels)):
            gradient = signs[i] * (weights[features[i]] @ values[i] + constant) - 1
            dual = min(max(duals[i] - gradient / (values[i] @ values[i] + 1), 0), most[i])
            step, duals[i] = (dual - duals[i]) * signs[i], dual
            weights[features[i]] += step * values[i]
            constant += step
    return weights * ratio * STEEPNESS, constant * STEEPNESS


def quality_model(documents: DataFrame, labels: DataFrame) -> LinearModel:
    """A model of the texts that ``labels`` (``doc_id``, ``label``) calls good (1) or bad (0)."""
    return fit(documents, labels, learn, lower=False, levelled=True)
