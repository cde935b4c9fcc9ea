"""The best vectors against a sort of all scores."""

from __future__ import annotations

import random

from parcelrisk.llm.vector_search import top_k, whole_vectors


def test_results_equal_a_full_sort(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.3, rng.random()]) for _ in range(4)]) for i in range(300)]
    rows += [(i, [0.9, 0.9, 0.9, 0.9]) for i in range(300, 360)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4)]
    vectors = whole_vectors(spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<float>, score int"))
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert sorted(whole) == [i for i, _ in rows]
    expected = []
    for q in range(0, 360, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    found = top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    assert sorted(map(tuple, found)) == expected
    assert top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0
