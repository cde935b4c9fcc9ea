"""Removed bytes against a search for every string in every earlier document."""

from __future__ import annotations

import hashlib

from parcelrisk.llm import suffix_dedup
from parcelrisk.llm.suffix_dedup import drop_repeated_bytes

# Made-up texts: overlaps, a repeated id, strings that repeat only within one document, and odd ones.
TEXTS = [
    (1, "the quick brown fox jumps over the lazy dog"),
    (2, "a quick brown fox jumps and a lazy dog sleeps; quick brown fox"),
    (3, "éé quick brown éé fox jumps over éé"),
    (4, "abababababababab"),
    (4, "xx abababababababab"),
    (5, "babababababa the lazy dog"),
    (6, ""),
    (7, None),
    (8, "z" * 20_000),
    (9, "z" * 300 + "y"),
]


def test_bytes_equal_a_full_search(spark, monkeypatch):
    size = 9
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, pos int")
    expected = []
    for doc, text in TEXTS:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - size + 1):
            if any(other < doc and data[i : i + size] in (t or "").encode() for other, t in TEXTS):
                gone.update(range(i, i + size))
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        expected.append((doc, len(data), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    for places in (100, 1 << 20):
        monkeypatch.setattr(suffix_dedup, "PLACES_AT_ONCE", places)
        found = drop_repeated_bytes(docs, size).drop("kept").collect()
        assert sorted(map(tuple, found)) == sorted(expected)
    assert drop_repeated_bytes(docs.limit(0)).count() == 0


def test_names_are_shuffled_once(spark, tmp_path):
    spark.createDataFrame([(1, 10), (2, 10), (2, 20), (3, 20)], "doc_id long, name long").write.parquet(str(tmp_path / "names"))
    found = suffix_dedup._held_earlier(spark.read.parquet(str(tmp_path / "names")))
    assert sorted(map(tuple, found.collect())) == [(2, 10), (3, 20)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
