"""Even shards by histogram sort.

Rows are ordered by a hash of their text, then of their id, so equal texts stand together and yet
a large group of copies can be cut anywhere. Boundaries are found by counting the exact bytes
below candidate keys, with finer candidates in each round around the places that are still open.
Then the rows move once. The driver sees only the counts around open boundaries.
"""

from __future__ import annotations

from bisect import bisect_right
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrisk.llm.frames import written

TOLERANCE = 0.001
# Hex digits by which the candidate keys of one round are finer than those of the last.
DIGITS = 3
KEY_DIGITS = 32
PLACES = ["size", "shard", "slot"]


def sort_key() -> Column:
    """32 hex digits that order the rows: the text's hash, then that of id and text."""
    return F.concat(*[F.lpad(F.hex(code), 16, "0") for code in (F.xxhash64("text"), F.xxhash64("text", "doc_id"))])


def boundaries(sizes: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[str]:
    """Keys that cut the rows of ``sizes`` (``key``, ``size``) into ``parts`` stretches of equal bytes.

    Each boundary lies within ``tolerance`` of a part from its place, or at the nearest row. Rows
    equal in id and text cannot be cut apart.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # By prefix: the bytes before it and the places still sought in it.
    searched = {"": (0, [total * i / parts for i in range(1, parts)])} if total else {}
    found: list[str] = []
    depth = 0
    while searched:
        rows = sizes if not depth else sizes.where(F.substring("key", 1, depth).isin(list(searched)))
        depth += DIGITS
        counts: dict[str, list[tuple[str, int]]] = {}
        for prefix, size in rows.groupBy(F.substring("key", 1, depth)).agg(F.sum("size")).collect():
            counts.setdefault(prefix[: depth - DIGITS], []).append((prefix, size))
        finer: dict[str, tuple[float, list[float]]] = {}
        for parent, (before, places) in searched.items():
            below, ends = before, []
            children = sorted(counts[parent])
            for _, size in children:
                ends.append(below := below + size)
            for place in places:
                k = min(bisect_right(ends, place), len(ends) - 1)
                prefix, size = children[k]
                if size <= tolerance * total / parts or depth >= KEY_DIGITS:
                    # "g" follows every hex digit: this key comes after all that share the prefix.
                    found.append(prefix if place - (ends[k] - size) < ends[k] - place else prefix + "g")
                else:
                    finer.setdefault(prefix, (ends[k] - size, []))[1].append(place)
        searched = finer
    return sorted(found)


def shard(documents: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """``documents`` with ``size`` (bytes of the text, plus 8), ``shard`` (from 0) and ``slot`` (gapless, from 0, in each shard).

    Shards are near equal in bytes. Equal texts are in one shard or, where a boundary cuts them,
    in neighbouring ones. A null text has no bytes. Columns that have these names already are replaced.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    # As one struct, so that no column of the documents clashes with those made here.
    sized = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"), size.alias("size"), sort_key().alias("_key"))
    # Several stretches make up a shard, so that numbering its rows takes more than one task.
    each = ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / shards)
    cuts = boundaries(written(sized.select(F.col("_key").alias("key"), "size"), "shard-sizes"), shards * each, tolerance)

    heads = sorted({f"{i:0{DIGITS}X}" for i in range(16**DIGITS)})
    by_head = [(h, bisect_right(cuts, h), [c for c in cuts if c > h and c[:DIGITS] == h]) for h in heads]
    lookup = spark.createDataFrame(by_head, "_head string, _passed int, _cuts array<string>")
    passed = F.col("_passed") + F.size(F.filter("_cuts", lambda c: c <= F.col("_key")))
    placed = sized.withColumn("_head", F.substring("_key", 1, DIGITS)).join(F.broadcast(lookup), "_head").withColumn("_part", passed)

    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    of_shard = Window.partitionBy(F.floor(F.col("_part") / each)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(of_shard), F.lit(0)).alias("_offset"))
    number = F.row_number().over(Window.partitionBy("_part").orderBy("_key"))
    return (
        placed.withColumn("_number", number)
        .join(F.broadcast(offsets), "_part")
        .withColumns({"shard": F.floor(F.col("_part") / each).cast("int"), "slot": F.col("_offset") + F.col("_number") - 1})
        .select(*[F.col(f"doc.`{c}`") for c in documents.columns if c not in PLACES], *PLACES)
    )
