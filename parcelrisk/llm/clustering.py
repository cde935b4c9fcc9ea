"""Exact centroid clustering of whole-number vectors, with a PCA-rotated filter.

The principal directions of all vectors give a rotation. Of each rotated vector the leading
coordinates are stored, and the length of the rest. The squared distance of the leading parts plus
the squared difference of the two lengths is never above the true squared distance, so a centroid
whose bound is above a distance already found is out without a look at the whole vector. The
distances that decide are computed in whole numbers.

Vectors stay in a table. Each task adds up its own vectors by centroid, and only these sums travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.llm.frames import delete, written

LEADING = 12
ROWS_AT_ONCE = 1024
# Room for rounding in the bounds, as a share of the squared lengths.
SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _principal_directions(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthonormal columns, in the order of how much the vectors vary along them."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.c_[_matrix(batch.column("vector")).astype(float), np.ones(batch.num_rows)]
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(list(total))], ["at", "products"])

    sums = vectors.select("vector").mapInArrow(products, "at long, products array<double>")
    sums = sums.select("at", F.posexplode("products").alias("by", "product")).groupBy("at", "by").agg(F.sum("product").alias("product"))
    total = np.zeros((size + 1, size + 1))
    # One row for each pair of components, whatever the number of vectors.
    for at, by, product in sums.collect():
        total[at, by] = product
    n, mean = total[-1, -1], total[-1, :-1] / total[-1, -1]
    return np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))[1][:, ::-1]


class RotatedCentroids:
    """Centroids with the same leading coordinates and rest lengths that are stored for the vectors."""

    def __init__(self, centroids: np.ndarray, rotation: np.ndarray):
        self.centroids, self.rotation = centroids, rotation
        self.lead, self.rest = self.reduced(centroids)

    def reduced(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading rotated coordinates of each vector, and the length of its other part."""
        turned = vectors @ self.rotation
        return turned[:, :LEADING], np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))

    def nearest(self, vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each vector, ties to the smaller one, and the squared distance."""
        bounds = np.stack([((lead - c) ** 2).sum(axis=1) + (rest - r) ** 2 for c, r in zip(self.lead, self.rest)], axis=1)
        lengths = (lead**2).sum(axis=1) + rest**2
        bounds -= SLACK * (lengths[:, None] + (self.lead**2).sum(axis=1) + self.rest**2)
        first = ((vectors - self.centroids[bounds.argmin(axis=1)]) ** 2).sum(axis=1)
        row, centroid = np.nonzero(bounds <= first[:, None])
        distance = ((vectors[row] - self.centroids[centroid]) ** 2).sum(axis=1)
        order = np.lexsort((centroid, distance, row))
        best = order[np.searchsorted(row, np.arange(len(vectors)))]
        return centroid[best], distance[best]


def _by_slices(work: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            vectors = _matrix(part.column("vector"))
            yield part, vectors, *work(vectors, _matrix(part.column("lead")), part.column("rest").to_numpy())


def _moved(stored: DataFrame, now: RotatedCentroids) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    k, size = now.centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), dtype=np.int64)
        for _, vectors, cluster, _ in _by_slices(now.nearest, batches):
            order = np.argsort(cluster, kind="stable")
            used, first = np.unique(cluster[order], return_index=True)
            total[used] += np.add.reduceat(np.c_[vectors, np.ones(len(vectors), dtype=np.int64)][order], first)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(list(total))], ["cluster", "sums"])

    found = stored.mapInArrow(sums, "cluster long, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "total"))
    total = np.zeros((k, size + 1), dtype=np.int64)
    # One row for each component of each centroid.
    for cluster, at, value in found.groupBy("cluster", "at").agg(F.sum("total")).collect():
        total[cluster, at] = value
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), now.centroids)


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to the nearest of ``k`` centroids (squared Euclidean distance) after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``vector``: whole numbers within 2**27 of zero, all vectors of one
    length; other columns are ignored. The centroids start as the ``k`` vectors with the smallest
    SHA-256 of ``<seed>:<vec_id>``, as lower-case hex; equal ids go by their vectors. In each round
    every vector goes to the nearest centroid, ties to the smaller number, and each centroid moves to
    the floor of its vectors' mean; one without vectors stays.

    Returns ``vec_id``, ``cluster`` and ``distance`` of every row, repeated rows included, and the final
    centroids. Fewer than ``k`` vectors give fewer centroids, none give no rows.
    """
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), F.col("vector")]
    start = np.array([r["vector"] for r in vectors.orderBy(*order).limit(k).select("vector").collect()], dtype=np.int64)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not len(start):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), start

    now = RotatedCentroids(start, _principal_directions(vectors, start.shape[1]))

    def reduce(batches: Iterator[pa.RecordBatch], rotated=now) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotated.reduced(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(lead)), pa.array(rest)], [*batch.schema.names, "lead", "rest"])

    stored = written(vectors.select("vec_id", "vector").mapInArrow(reduce, f"vec_id {kind}, vector array<long>, lead array<double>, rest double"), "rotated")
    for _ in range(rounds):
        now = RotatedCentroids(_moved(stored.select("vector", "lead", "rest"), now), now.rotation)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, found, distance in _by_slices(now.nearest, batches):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = written(stored.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    delete(stored)
    return assigned, now.centroids
