"""Exact top-k inner products with vector-approximation files.

Vectors are stored in blocks, each with a coarse copy of one cell number per component. For a block
of queries the coarse copy is scanned for the highest and lowest score that each vector can have.
Exact vectors are then read in the order of their upper bounds, until the k-th best score found is
above all bounds left. Each pair of blocks gives at most k rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8_000
QUERY_ROWS = 1_000
CELLS = 16
READ_AT_ONCE = 32


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(256 * x); without vectors that are null or hold nulls, NaN or infinities."""
    x = F.col("embedding")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(x.isNotNull() & sound & F.col("vec_id").isNotNull()).select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * 256)).alias("vector"))


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """For each query its ``k`` best vectors as (query id, vector id, score), ties to the smaller id."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    # Of equal vectors only the k + 1 with the smallest ids can be among the best: the query itself may be one.
    new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
    rank = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    ids, vectors = ids[rank <= k], vectors[rank <= k]

    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.maximum(1, -(-(high - low + 1) // CELLS))
    cells = (vectors - low) // width
    floor, ceiling = (low + cells * width).astype(float), (low + (cells + 1) * width - 1).astype(float)
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    upper = up @ ceiling.T + down @ floor.T
    for q, bounds in enumerate(upper):
        found: list[tuple[int, int]] = []
        visit = np.lexsort((ids, -bounds))
        for first in range(0, len(visit), READ_AT_ONCE):
            if len(found) == k and -found[-1][0] > bounds[visit[first]]:
                break
            at = visit[first : first + READ_AT_ONCE]
            scores = vectors[at] @ queries[q]
            found = sorted(found + [(-int(s), int(i)) for s, i in zip(scores, ids[at]) if i != query_ids[q]])[:k]
        yield from ((int(query_ids[q]), i, -s) for s, i in found)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best ``vectors`` for each of ``queries``.

    Both tables have ``vec_id`` and ``vector`` (whole numbers, all of one length). A query is not
    compared with the row of its own id; fewer rows than ``k`` give fewer results. Repeated rows count each.
    """
    def blocks(df: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        n = max(1, ceil(df.count() / rows))
        numbered = df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return numbered.groupBy(name).agg(F.collect_list(F.struct("vec_id", "vector")).alias(f"{name}_rows")), n

    stored, _ = blocks(vectors, BLOCK_ROWS, "stored")
    asked, n = blocks(queries, QUERY_ROWS, "asked")
    pairs = stored.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).join(asked, "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def arrays(rows):
            return np.array(rows.field("vec_id")), np.array(rows.field("vector").flatten()).reshape(len(rows), -1)

        for batch in batches:
            for stored_rows, asked_rows in zip(batch.column("stored_rows"), batch.column("asked_rows")):
                found = list(best_in_block(*arrays(stored_rows.values), *arrays(asked_rows.values), k))
                columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    found = pairs.repartition(F.col("asked"), F.hash("stored")).select("stored_rows", "asked_rows").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
