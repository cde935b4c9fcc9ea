"""Removal of byte strings that an earlier document holds, by hashed names of strings.

A name stands for the string that starts at a place: equal strings, equal names. The first names
cover half the wanted length. Every string of the wanted length elects the smallest name within it,
so equal strings elect the same one, and only about one place in thirteen is named to the cluster.
Names that no other place has drop out, and with them nearly all text that occurs once. Around the
others, neighbouring strings with the same elected name form a stretch. Stretches that an earlier
document holds as a whole are settled at once. In the rest the length is doubled: each place joins its
name with the one half a length further on, and these names are compared one by one.

Names are 64-bit hashes, so no step needs a global order of all places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrisk.llm.frames import delete, written

MIN_BYTES = 50
# Strings of a long text that are named at a time.
PLACES_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 16
_BYTE_CODES = np.random.default_rng(50).integers(0, 1 << 64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * _MIX
    return codes ^ (codes >> np.uint64(29))


def _lowest(names: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring names."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        names = np.minimum(names[:-step], names[step:])
        reach += step
    return names


def named_strings(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names of all strings of ``length`` bytes, and the stretches that they form.

    Returns the strings' names by place; the first place of each stretch; its elected name; and the
    name of the stretch as a whole.
    """
    half = (length + 1) // 2
    names, reach = _BYTE_CODES[data], 1
    while reach < half:
        step = min(reach, half - reach)
        # A factor of its own for each reach, so that no two places of a string count alike.
        names = names[:-step] * (_STEP ^ np.uint64(2 * reach)) + (names[step:] ^ (names[step:] >> np.uint64(31)))
        reach += step
    doubled = _mixed(names[: len(data) - length + 1] * _STEP + names[length - half :])
    elected = _lowest(_mixed(names), length - half + 1)
    first = np.flatnonzero(np.concatenate([[True], elected[1:] != elected[:-1]]))
    # Stretches of the same strings have the same sum; their order does not matter.
    whole = _mixed(np.add.reduceat(doubled, first))
    return doubled, first, elected[first], whole


def _pieces(text: str | None, length: int) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    for start in range(0, len(data) - length + 1, PLACES_AT_ONCE):
        yield start, data[start : start + PLACES_AT_ONCE + length - 1]


def _batches(ids: pa.Array, found: Iterator[tuple[np.ndarray, ...]], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of ``doc_id`` and ``columns`` from ``found``: the number of a document in ``ids``, and arrays of names."""
    waiting, rows = [], 0

    def joined() -> pa.RecordBatch:
        owner, *names = (np.concatenate(part) for part in zip(*waiting))
        return pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), *(pa.array(n.view(np.int64)) for n in names)], ["doc_id", *columns])

    for i, *names in found:
        waiting.append((np.full(len(names[0]), i), *names))
        rows += len(names[0])
        if rows >= ROWS_AT_ONCE:
            yield joined()
            waiting, rows = [], 0
    if waiting:
        yield joined()


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``elected`` and ``whole`` of every stretch."""

    def found(texts: pa.Array) -> Iterator[tuple]:
        for i, text in enumerate(texts):
            for _, data in _pieces(text.as_py(), length):
                yield i, *named_strings(data, length)[2:]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield from _batches(batch.column("doc_id"), found(batch.column("text")), ["elected", "whole"])

    return texts.mapInArrow(batches, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, elected long, whole long")


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``name`` of the strings in those stretches that the column ``open`` lists."""

    def found(texts: pa.Array, stretches: pa.Array) -> Iterator[tuple]:
        for i, (text, listed) in enumerate(zip(texts, stretches)):
            wanted = listed.values.to_numpy().view(np.uint64)
            for _, data in _pieces(text.as_py(), length):
                doubled, first, _, whole = named_strings(data, length)
                inside = np.repeat(np.isin(whole, wanted), np.diff(np.append(first, len(doubled))))
                yield i, np.unique(doubled[inside])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield from _batches(batch.column("doc_id"), found(batch.column("text"), batch.column("open")), ["name"])

    return texts.mapInArrow(batches, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, name long")


def _held_earlier(names: DataFrame) -> DataFrame:
    """The rows of ``names`` (``doc_id``, ``name``) whose name a smaller id has too.

    Rows are brought together by name once, and both the grouping and the join read them there.
    """
    names = names.where("doc_id is not null and name is not null").repartition("name")
    origins = names.groupBy("name").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last")).where("origin < last")
    return names.join(origins, "name").where("doc_id > origin").select("doc_id", "name")


def repeated_names(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id`` and ``gone``: the names of stretches and strings that a document with a smaller id holds too."""
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    stretches = _stretches(texts, min_bytes)
    shared = written(stretches.groupBy("elected").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("elected"), "shared-names")
    stretches = written(stretches.join(shared, "elected", "left_semi"), "shared-stretches")
    delete(shared)

    # One document is enough to stand for a stretch; a name with a single stretch is settled.
    kinds = stretches.groupBy("elected", "whole").agg(F.min("doc_id").alias("doc_id"))
    several = kinds.groupBy("elected").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("elected")
    unsettled = kinds.join(several, "elected", "left_semi").groupBy("doc_id").agg(F.collect_list("whole").alias("open"))
    # Each step is written on its own, so the disk never holds the shuffles of two.
    unsettled = written(unsettled, "open-stretches")
    settled = written(_held_earlier(stretches.select("doc_id", F.col("whole").alias("name"))), "repeated-stretches")
    delete(stretches)
    strings = written(_strings(texts.join(unsettled, "doc_id"), min_bytes), "doubled-names")
    delete(unsettled)

    gone = settled.union(_held_earlier(strings))
    repeated = written(gone.groupBy("doc_id").agg(F.collect_set("name").alias("gone")), "repeated-names")
    delete(settled, strings)
    return repeated


def drop_repeated_bytes(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Cut out every byte covered by a string of ``min_bytes`` that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches), ``kept`` (the
    remaining bytes; they may end within a character) and ``kept_sha256``. A null text counts as
    empty. Rows with the same id do not count as earlier than each other, those with a null id as
    no one's. Other columns are ignored. ``min_bytes`` is 2 or more.
    """
    gone = repeated_names(documents, min_bytes)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def removed(text: str | None, names: np.ndarray) -> np.ndarray:
        edges = np.zeros(len((text or "").encode()) + 1, dtype=np.int64)
        for start, data in _pieces(text, min_bytes):
            doubled, first, _, whole = named_strings(data, min_bytes)
            settled = np.repeat(np.isin(whole, names), np.diff(np.append(first, len(doubled))))
            settled[~settled] = np.isin(doubled[~settled], names)
            at = start + np.flatnonzero(settled)
            edges[at] += 1
            edges[at + min_bytes] -= 1
        return np.cumsum(edges)[:-1] > 0

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, names in zip(batch.column("text").to_pylist(), batch.column("gone")):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                cut = removed(text, names.values.to_numpy().view(np.uint64)) if names.is_valid else np.zeros(len(data), dtype=bool)
                kept = data[~cut].tobytes()
                spans = np.count_nonzero(np.diff(cut.astype(np.int8), prepend=0) == 1)
                out.append((len(data), int(cut.sum()), int(spans), kept, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return documents.select("doc_id", "text").join(gone, "doc_id", "left").mapInArrow(
        batches, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
