"""Benchmark windows in documents, against a plain search over all positions."""

from __future__ import annotations

import re

from parcelrisk.llm.decontamination import contamination, covered_words, remove_contaminated
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made-up items: a long one, one shorter than a window, a repeated one, one without words and a null.
ITEMS = [
    (1, "one two three four five six seven eight nine ten eleven"),
    (2, "Short ITEM here"),
    (3, "one two three four five six seven eight nine ten"),
    (4, "..."),
    (5, None),
]
DOCS = [
    (1, "x One, two three-four five six seven eight nine ten eleven y"),
    (2, "a short item here and a SHORT item   here again"),
    (3, "one two three four five six seven eight nine"),
    (4, ""),
    (5, None),
    (6, "ÉCOLE short item élan here"),
    (7, "short item here " * 3000),
    (2, "the same id with another text"),
    (1, "x One, two three-four five six seven eight nine ten eleven y"),
]


def _tokens(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _expected(text):
    words, hit, items = _tokens(text), set(), set()
    for item, wording in ITEMS:
        w = _tokens(wording)
        n = min(len(w), 10)
        for window in [w[i : i + n] for i in range(len(w) - n + 1)] if w else []:
            for i in range(len(words) - n + 1):
                if words[i : i + n] == window:
                    hit.update(range(i, i + n))
                    items.add(item)
    return len(words), len(hit), tuple(sorted(items))


def test_matches_equal_a_search_over_all_positions(spark):
    docs = spark.createDataFrame([(i, t, "other") for i, t in DOCS], "doc_id long, text string, item_id string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = contamination(docs, items).select("doc_id", "n_words", covered_words(F.col("spans")), F.sort_array("item_ids")).collect()
    assert sorted((r[0], r[1], r[2], tuple(r[3])) for r in rows) == sorted((i, *_expected(t)) for i, t in set(DOCS))


def test_only_contaminated_documents_go(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in DOCS], "doc_id long, text string, source string")
    kept = remove_contaminated(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert {tuple(r.spans) for r in contamination(docs, items.limit(0)).collect()} == {()}
