"""Centroid clustering against a plain version of the same rules."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from parcelrisk.llm.clustering import RotatedCentroids, cluster
from parcelrisk.llm.queries import vector_clusters


def plain(rows: list[tuple[int, list[int]]], k: int, rounds: int, seed: int):
    start = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [c for _, c in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for _, v in rows if nearest(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


def frame(spark, rows):
    return spark.createDataFrame([(v, i, "x") for i, v in rows], "vector array<long>, vec_id long, cluster string")


def test_equals_plain_version(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (5, 20))
    rows = [(i, (centres[i % 5] + rng.integers(-60, 60, 20)).tolist()) for i in range(400)]
    # A third of the rows are one vector, and one id stands on two rows.
    rows += [(1000 + i, rows[0][1]) for i in range(200)] + [(7, rows[3][1])]
    assigned, centroids = cluster(frame(spark, rows).repartition(5), 9, 4, seed=2)
    expected, expected_centroids = plain(rows, 9, 4, 2)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert centroids.tolist() == expected_centroids


def test_ties_go_to_the_smaller_number_and_empty_centroids_stay(spark):
    rows = [(i, [5, 5]) for i in range(6)]
    assigned, centroids = cluster(frame(spark, rows), 3, 2, seed=0)
    assert {(r["cluster"], r["distance"]) for r in assigned.collect()} == {(0, 0)}
    assert centroids.tolist() == [[5, 5]] * 3


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_vectors_than_centroids(spark, count):
    assigned, centroids = cluster(frame(spark, [(i, [i, 9 * i]) for i in range(count)]), 5, 2, seed=1)
    assert (assigned.count(), len(centroids)) == (count, count)
    assert assigned.columns == ["vec_id", "cluster", "distance"]


def test_bounds_rule_out_most_centroids_but_never_the_nearest():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-100, 100, (500, 30)) * np.r_[np.full(10, 20), np.ones(20, dtype=int)]
    centroids = vectors[:25]
    rotated = RotatedCentroids(centroids, np.eye(30))
    found, distance = rotated.nearest(vectors, *rotated.reduced(vectors))
    true = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (found == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()


def test_query_on_embeddings_with_nulls(spark, tmp_path):
    rows = [(i, [float((i * j) % 7) / 7 for j in range(64)]) for i in range(60)]
    rows += [(100, None), (101, [0.5] * 63), (102, [None] + [0.5] * 63), (103, [float("nan")] * 64), (104, [float("inf")] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    out = vector_clusters(spark, str(tmp_path)).collect()
    whole = [(i, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, v in rows[:60]]
    expected, centroids = plain(whole, 40, 5, 2)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in out) == expected
    assert {r["inertia"] for r in out} == {sum(d for _, _, d in expected)}
    for r in out:
        assert r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
