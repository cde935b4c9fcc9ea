"""Fingerprints against a bit-by-bit count, links and components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from parcelrisk.llm.components import connected_components
from parcelrisk.llm.simhash import fingerprints, keep_one_of_each, near_duplicates, near_links

# Made-up texts, odd ones included.
TEXTS = ["A b c d e", "a  B\tc d\x0be", "", None, "  ", "one", "One two", "É é a b c", "x " * 30_000, "a b c d e f g h i j k"]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def _roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def _signed(n):
    return n - (1 << 64) if n >> 63 else n


def test_fingerprints_count_every_bit(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: r.fingerprint for r in fingerprints(docs).collect()}
    assert found == {i: _signed(_fingerprint(t)) for i, t in enumerate(TEXTS)}


def test_components_equal_those_of_all_pairs(spark):
    rng, codes = random.Random(5), set()
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 8, 30])):
            codes.add(_signed(code))
            for _ in range(rng.choice([1, 2, 2, 3])):
                code ^= 1 << rng.randrange(64)
    for bits in (1, 2):
        expected = _roots(sorted(codes), lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= bits)
        table = spark.createDataFrame([(c,) for c in codes], "fingerprint long")
        found = {r.node: r.root for r in connected_components(near_links(table, bits)).collect()}
        assert {c: found.get(c, c) for c in codes} == expected


def test_rows_share_the_smallest_id(spark):
    rows = [(7, "a b c d"), (3, "A b c d"), (9, ""), (8, None), (3, "A b c d"), (None, "a b c d"), (4, "q r s t u v")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, component_id string")
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(0, 3), (3, 3), (3, 3), (4, 4), (7, 3), (8, 8), (9, 8)]
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(docs).collect()) == [0, 3, 3, 4, 8]
    assert near_duplicates(docs.limit(0)).count() == 0
