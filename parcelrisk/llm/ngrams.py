"""Hashed n-gram indicators of texts, and linear models over them.

Features are extracted where the texts are stored. One task fits a model on those of a bounded sample
of labelled rows. The model then scores any number of texts, again where they are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 20
# Most labelled rows that a model is fitted on.
TRAINING_ROWS = 20_000
STEM_BYTES = 4
BYTES_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 200

_RNG = np.random.default_rng(17)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
# 0: white space and control characters, 1: letters and digits, 2: marks.
_KIND = np.array([0 if b <= 32 or b == 127 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], dtype=np.uint8)


def _codes_between(prefix: np.ndarray, back: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (prefix[end] - prefix[start]) * back[start]


def indicators(texts: list[bytes], bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: the texts' numbers, ascending, and the features in 0 to 2**bits - 1.

    Tokens are runs of letters and digits, or of other marks. Features are tokens, their first
    bytes, pairs of neighbours, and pairs with one token between.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    kind = _KIND[data]
    change = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    start, end = change[:-1], change[1:]
    start, end = start[kind[start] > 0], end[kind[start] > 0]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, start, side="right").astype(np.uint64)

    power = np.cumprod(np.full(len(data) + 1, _STEP))
    back = np.cumprod(np.full(len(data) + 1, _STEP_BACK))
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * power[:-1])])
    token = _codes_between(prefix, back, start, end)
    stem = _codes_between(prefix, back, start, np.minimum(end, start + STEM_BYTES))
    parts = [(owner, token + np.uint64(1)), (owner, stem * np.uint64(3) + np.uint64(2))]
    for gap in (1, 2):
        same = owner[:-gap] == owner[gap:]
        parts.append((owner[gap:][same], (token[:-gap] * np.uint64(2 * gap + 3) + token[gap:])[same]))
    owner, code = (np.concatenate(p) for p in zip(*parts))
    code = (code ^ (code >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    both = np.unique(owner << np.uint64(bits) | code >> np.uint64(64 - bits))
    return (both >> np.uint64(bits)).astype(np.int64), (both & np.uint64((1 << bits) - 1)).astype(np.int32)


def per_text(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The features of each text, computed for about a megabyte of texts at a time."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= BYTES_AT_ONCE):
            size += len(texts[last])
            last += 1
        owner, feature = indicators(texts[first:last])
        yield from np.split(feature, np.searchsorted(owner, np.arange(1, last - first)))
        first = last


@dataclass
class LinearModel:
    """Weights of the features, a constant, whether A-Z count as lower case, and whether to level out lengths."""

    weights: np.ndarray
    constant: float
    lower: bool
    levelled: bool

    def margin(self, features: np.ndarray) -> float:
        """The log-odds of label 1; with ``levelled``, the weights' sum is divided by the root of their number."""
        size = np.sqrt(max(1, len(features))) if self.levelled else 1.0
        return self.weights[features].sum() / size + self.constant

    def score(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every row; a null text counts as empty. Other columns are ignored."""
        shared = documents.sparkSession.sparkContext.broadcast(self)

        def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            for batch in rows:
                texts = [encoded(t.as_py(), model.lower) for t in batch.column("text")]
                margins = np.array([model.margin(f) for f in per_text(texts)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(margins), pa.float64())], ["doc_id", "score"])

        kind = documents.schema["doc_id"].dataType.simpleString()
        return documents.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, score double")


def encoded(text: str | None, lower: bool) -> bytes:
    """UTF-8 of a text, with A-Z in lower case if asked for."""
    data = (text or "").encode()
    return data.lower() if lower else data


def sigmoid(x):
    """The logistic function, safe for large arguments."""
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


Learner = Callable[[list[np.ndarray], np.ndarray], tuple[np.ndarray, float]]


def fit(documents: DataFrame, labels: DataFrame, learner: Learner, lower: bool, levelled: bool, training_rows: int = TRAINING_ROWS) -> LinearModel:
    """Fit ``learner`` on the texts that ``labels`` (``doc_id``, ``label`` 0 or 1) marks.

    With more than ``training_rows`` labels, about that many are taken, chosen by a hash of the id.
    Null labels are left out. Without any label every text scores 0.5.
    """
    known = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("long").alias("label"))
    share = training_rows / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                features = list(per_text([encoded(t.as_py(), lower) for t in part.column("text")]))
                columns = [part.column("doc_id"), part.column("label"), pa.array(features, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, features = [], [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            labels += batch.column("label").to_pylist()
            lists = batch.column("features")
            features += np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths())[:-1])
        # Rows arrive in any order; the model must not depend on it.
        order = sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], len(features[i])))
        weights, constant = learner([features[i] for i in order], np.array([labels[i] for i in order], dtype=np.int64))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(weights[used], constant))], ["feature", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    features = rows.mapInArrow(extract, f"doc_id {kind}, label long, features array<int>")
    # At most 2**BITS rows, whatever the size of the corpus.
    learnt = features.repartition(1).mapInArrow(train, "feature long, weight double").toPandas()
    weights, constant = np.zeros(1 << BITS, dtype=np.float32), 0.0
    used = learnt[learnt["feature"] >= 0]
    weights[used["feature"]] = used["weight"]
    if len(learnt):
        constant = float(learnt.loc[learnt["feature"] < 0, "weight"].iloc[0])
    return LinearModel(weights, constant, lower, levelled)
