"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at up to two differing bits.

Fingerprints are cut into five segments in a ring. Two that differ in at most two bits have a
start segment from which every chain of one to five segments keeps within its share of the
difference (0, 0, 1, 1 and 2 bits). So a pair agrees on the first two segments and on one of the
next two, and fingerprints alone with these three are pruned at once. The rest must meet in the
other two segments: each offers them as they are and with each single bit turned, and two
fingerprints offer the same value exactly when they are at most two bits apart. Members of a
large group meet at such a value and link to one of them, never to each other in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelrisk.llm.components import connected_components
from parcelrisk.llm.frames import written

SHINGLE_WORDS = 3
MAX_BITS = 2
# First bit and width of the five segments, in ring order.
SEGMENTS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
# For each start and each choice of the third segment: those that agree, the one that may differ in one bit, and the last.
CHAINS = [([i, (i + 1) % 5, (i + third) % 5], (i + 5 - third) % 5, (i + 4) % 5) for i in range(5) for third in (2, 3)]
SHINGLES_AT_ONCE = 100_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned number; 0 for a text without words."""
    # On bytes, lower() turns A-Z alone and split() knows the six ASCII white-space characters.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, n, SHINGLES_AT_ONCE):
        part = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(first, min(n, first + SHINGLES_AT_ONCE))]
        codes = np.array(part, dtype="<u8")
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row; a null text has no words."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            codes = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"])

    narrow = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(batches, f"doc_id {kind}, fingerprint long")


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values at most ``max_bits`` (1 or 2) apart.

    Every link is such a pair itself. Not every pair gets a link, but any two of them are joined
    through a third that is as near to both.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    code = F.col("fingerprint")

    def signed(bits: int) -> int:
        return bits - (1 << 64) if bits >> 63 else bits

    def mask(segments: list[int]) -> int:
        return signed(sum(((1 << SEGMENTS[s][1]) - 1) << SEGMENTS[s][0] for s in segments))

    chains = F.explode(F.array(*[F.struct(F.lit(i).alias("way"), code.bitwiseAND(F.lit(mask(agree))).alias("chain")) for i, (agree, _, _) in enumerate(CHAINS)]))
    chained = codes.select(code, chains.alias("c")).select("fingerprint", "c.way", "c.chain")
    shared = chained.groupBy("way", "chain").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("way", "chain")
    survivors = chained.join(shared, ["way", "chain"], "left_semi")

    def offers(middle: int, last: int) -> Column:
        """The value itself and with a bit turned in the last segment (``near``), or in the middle one."""
        def turned(segment: int, near: bool) -> list[Column]:
            first, width = SEGMENTS[segment]
            return [F.struct(code.bitwiseXOR(F.lit(signed(1 << b))).alias("value"), F.lit(near).alias("near")) for b in range(first, first + width)]

        return F.array(F.struct(code.alias("value"), F.lit(True).alias("near")), *turned(last, max_bits == 2), *turned(middle, False))

    choice = F.when(F.col("way") == 0, offers(*CHAINS[0][1:]))
    for i, (_, middle, last) in enumerate(CHAINS[1:], 1):
        choice = choice.when(F.col("way") == i, offers(middle, last))
    offered = survivors.select("fingerprint", "way", F.explode(choice).alias("o")).select("fingerprint", "way", "o.value", "o.near")
    # Two that both turned a bit in the middle segment have spent more there than their share.
    hubs = offered.groupBy("way", "value").agg(
        F.min(F.when(F.col("near"), code)).alias("hub"), F.count(F.lit(1)).alias("n")
    ).where("hub is not null and n > 1").drop("n")
    links = offered.join(hubs, ["way", "value"]).where(code != F.col("hub"))
    return links.select(code.alias("a"), F.col("hub").alias("b")).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links, of every row.

    Equal fingerprints link, those of texts without words included. A null id counts for no
    component; repeated rows each get their row. Other columns are ignored.
    """
    docs = written(fingerprints(documents, shingle_words), "fingerprints")
    codes = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(codes, max_bits))
    placed = codes.join(groups.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left")
    placed = placed.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return docs.join(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each component, that with the smallest id; all columns stay.

    Rows with a null id stay. Rows that repeat the smallest id all stay.
    """
    later = near_duplicates(documents, shingle_words, max_bits).where("doc_id > component_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti").select(*documents.columns)
