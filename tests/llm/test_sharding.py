"""Shards are even in bytes, whole and gapless, whatever share of the rows one text has."""

from __future__ import annotations

from collections import defaultdict

from parcelrisk.llm.sharding import shard


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "copy " * 20 if i % 3 == 0 else f"text {i} " * (i % 40)) for i in range(6000)] + [(9000, None), (9001, ""), (9002, "é" * 5000)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, slot string")
    found = shard(docs, 7).select("doc_id", "size", "shard", "slot", "text").collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i, t or "") for i, t in rows)
    assert all(r["size"] == 8 + len((r.text or "").encode()) for r in found)
    slots, sizes, copies = defaultdict(list), defaultdict(int), set()
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        copies |= {r.shard} if (r.text or "").startswith("copy") else set()
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / 7
    assert max(abs(s - mean) for s in sizes.values()) <= 10_008
    assert copies == set(range(min(copies), max(copies) + 1))


def test_few_rows(spark):
    schema = "doc_id long, text string"
    assert shard(spark.createDataFrame([], schema), 3).count() == 0
    assert sorted(r.slot for r in shard(spark.createDataFrame([(1, "a")] * 4, schema), 3).collect()) == [0, 1, 2, 3]
