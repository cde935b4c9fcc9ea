"""Benchmark decontamination: find and remove training documents that hold benchmark wording.

The benchmark's word windows are a small table that every executor gets whole; the documents
are read once and never shuffled as text. Only matching windows and one row for each document
leave the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrisk.llm.frames import ascii_lower, words, written

WINDOW_WORDS = 10
# Windows broadcast at once, about 150 bytes each; a larger benchmark is looked for in several such blocks.
WINDOWS_PER_BLOCK = 200_000


def _code(tokens: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(tokens, start + k) for k in range(length)])


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of each item: ``item_id``, its ``length`` in words, and its ``wording``.

    A window is ``size`` consecutive words. An item of fewer words is one window; an item
    without words, null included, has none.
    """
    split = items.select("item_id", words(ascii_lower(F.col("text"))).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(size))
    return (
        split.select("item_id", "w", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("w") - length + 1)).alias("start"))
        .select("item_id", "length", F.array_join(F.slice("w", F.col("start"), F.col("length")), " ").alias("wording"))
        .distinct()
    )


def contamination(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Find the benchmark windows that occur in each document.

    Returns ``doc_id``, ``text_code`` (a hash of the text), ``n_words``, ``spans`` (array of the
    start and length of matching windows, in words from 0) and ``item_ids`` (array of the items
    they come from). A document without a match, without words or with a null text has empty
    arrays. Rows that repeat both id and text give one row; rows that share only the id give one
    each. A-Z match in either case. Other columns of both tables are ignored.
    """
    windows = written(benchmark_windows(items, size), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    blocks = 1 + windows.count() // WINDOWS_PER_BLOCK
    tokens = F.split("wording", " ")
    coded = windows.withColumn(
        "code", reduce(lambda other, n: F.when(F.col("length") == n, _code(tokens, F.lit(0), n)).otherwise(other), lengths, F.lit(None).cast("long"))
    )
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_code"), words(ascii_lower(F.col("text"))).alias("w"))
    # Start -1 matches nothing and keeps a row of every document.
    at = texts.select("*", F.explode(F.sequence(F.lit(-1), F.greatest(F.size("w") - min(lengths, default=size), F.lit(-1)))).alias("start"))
    found = [_matches(at, coded.where(F.pmod(F.xxhash64("wording"), F.lit(blocks)) == b), lengths) for b in range(blocks)]
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id", "text_code")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("item_id").alias("item_ids"))
    )


def _matches(at: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    start = F.col("start")
    if len(lengths) == 1:
        probes = at.withColumn("n", F.lit(lengths[0]))
    else:
        probes = at.select("*", F.explode(F.array(*[F.lit(n) for n in lengths] or [F.lit(0)])).alias("n"))
    code = reduce(lambda other, n: F.when(F.col("n") == n, _code(F.col("w"), start, n)).otherwise(other), lengths, F.lit(None).cast("long"))
    probes = probes.withColumn("probe", F.when((start >= 0) & (start + F.col("n") <= F.size("w")), code))
    # The wording is compared after the join, for equal codes only; as a join key it would be built for every position.
    found = F.col("wording").isNotNull() & (F.array_join(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("n")), " ") == F.col("wording"))
    return (
        probes.join(F.broadcast(windows), (F.col("probe") == F.col("code")) & (F.col("n") == F.col("length")), "left")
        .where((start < 0) | found)
        .select(
            "doc_id", "text_code", F.size("w").alias("n_words"), "item_id",
            F.when(start >= 0, F.struct("start", F.col("n").alias("length"))).alias("span"),
        )
    )


def covered_words(spans: Column) -> Column:
    """How many words lie inside at least one of the ``spans``."""
    inside = F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    return F.size(F.array_distinct(F.flatten(inside)))


def remove_contaminated(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those that hold a window of the benchmark; all columns stay.

    Null and empty texts hold none and stay.
    """
    hit = contamination(documents, items, size).where(F.size("spans") > 0)
    hit = hit.select(F.col("doc_id").alias("_hit_id"), F.col("text_code").alias("_hit_code"))
    same = documents["doc_id"].eqNullSafe(hit["_hit_id"]) & (F.xxhash64(documents["text"]) == hit["_hit_code"])
    return documents.join(hit, same, "left_anti")
