"""The prefix trie of conversations: which openings they share, and how much text that saves.

A digest names each opening: the XOR of a hash for every turn with its place. So the openings of one
long conversation are computed in ranges, in many tasks. A count-min sketch over the digests then
screens them. An estimate of one proves that no other conversation has the opening, and its node is
made where the row is. Only openings that may be shared are grouped exactly.

Sums over a subtree need no walk through it. A member of a node adds what it repeats of earlier
conversations from there on, which follows from the place where it leaves them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelrisk.llm.frames import bitmap, delete, has_bit, written

WORD = r"[^\x20\x09-\x0D]+"
# Counters in each of the sketch's two rows. The tasks receive one bit for each.
COUNTERS = 1 << 24
VALUES_A_PIECE = 10_000
ROWS_A_BATCH = 2_000


@dataclass
class Trie:
    """``nodes`` of a trie, and where each conversation ends in it.

    A node is named by ``conv_id``, the smallest conversation through it, and ``depth``: its text is
    that conversation's turn at this depth. ``ends`` has ``member_id``, ``conv_id`` and ``depth``.
    """

    nodes: DataFrame
    ends: DataFrame


def _before(rows: DataFrame, total: Callable[[str], Column], columns: list[str]) -> DataFrame:
    """For each range of a conversation, ``total`` of ``columns`` over its earlier ranges."""
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = rows.groupBy("conv_id", "range").agg(*[total(c).alias(c) for c in columns])
    return held.select("conv_id", "range", *[F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and depth from 0: the digests ``a``, ``b`` of the opening and ``up_a``, ``up_b`` of the one above.

    ``words`` are those of the last turn, ``words_before`` those of the turns before it, ``all_words``
    those of the whole conversation; ``last`` marks the opening that is the whole conversation.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("x"), F.xxhash64(F.lit(2), *said).alias("y"),
        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"), F.lit(1).cast("long").alias("turns"),
    )
    order = ["turn", "x", "y"]
    # A row's range must stay the same in all steps below, also when a task runs again.
    rows = written(rows.repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id()), "turns")
    inside = Window.partitionBy("conv_id", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)

    placed = rows.join(_before(rows, F.sum, ["turns", "words"]), ["conv_id", "range"])
    placed = placed.withColumn("depth", F.col("turns_before") + F.sum("turns").over(inside))
    placed = placed.withColumn("words_before", F.col("words_before") + F.sum("words").over(inside) - F.col("words"))
    own = [F.xxhash64("depth", c, F.lit(i)).alias(name) for i, (c, name) in enumerate((("x", "own_a"), ("y", "own_b")))]
    placed = written(placed.select("conv_id", "range", *order, "depth", "words", "words_before", *own), "placed-turns")

    whole = rows.groupBy("conv_id").agg(F.sum("turns").alias("length"), F.sum("words").alias("all_words"))
    if conversations is not None:
        whole = conversations.where("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "full")
    whole = written(whole.na.fill(0, ["length", "all_words"]), "conversations")

    digested = placed.join(_before(placed, F.bit_xor, ["own_a", "own_b"]), ["conv_id", "range"])
    for c in ("a", "b"):
        digested = digested.withColumn(c, F.col(f"own_{c}_before").bitwiseXOR(F.bit_xor(f"own_{c}").over(inside)))
        digested = digested.withColumn(f"up_{c}", F.col(c).bitwiseXOR(F.col(f"own_{c}")))
    zero = F.lit(0).cast("long")
    columns = ["conv_id", "depth", "a", "b", "up_a", "up_b", "words", "words_before"]
    top = whole.select("conv_id", *[zero.alias(c) for c in columns[1:]], "all_words", (F.col("length") == 0).alias("last"))
    below = digested.join(whole, "conv_id").select(*columns, "all_words", (F.col("depth") == F.col("length")).alias("last"))
    found = written(top.unionByName(below), "openings")
    delete(rows, placed, whole)
    return found


def _screened(found: DataFrame) -> DataFrame:
    """``found`` with ``alone`` and ``up_alone``: whether the sketch proves that no other conversation has the opening, or the one above."""
    counters = F.explode(F.array(*[F.pmod(F.col(c), F.lit(COUNTERS)) + i * COUNTERS for i, c in enumerate("ab")])).alias("counter")
    crowded = found.where("depth > 0").select(counters).groupBy("counter").count().where("count > 1").select("counter")
    sketch = found.sparkSession.sparkContext.broadcast(bitmap(crowded, 2 * COUNTERS))

    def is_alone(batch: pa.RecordBatch, names: tuple[str, str], depth: int) -> pa.Array:
        taken = [has_bit(sketch.value, batch.column(n).to_numpy() % COUNTERS + i * COUNTERS) for i, n in enumerate(names)]
        return pa.array(~(taken[0] & taken[1]) & (batch.column("depth").to_numpy() > depth))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [is_alone(batch, ("a", "b"), 0), is_alone(batch, ("up_a", "up_b"), 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *flags], [*batch.schema.names, "alone", "up_alone"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return written(found.mapInArrow(screen, f"{fields}, alone boolean, up_alone boolean"), "screened")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id`` long, ``turn``, ``role``, ``text``).

    Two turns are equal if role and text are; null counts as empty text. Turns go by ``turn``, null
    first; equal ones by a hash of what they say, and repeated rows count each. ``conversations``
    (``conv_id``) may list further ones, which have no turns. Null ids are left out, other columns
    ignored. No conversation gives no nodes.

    Each node has ``conv_id`` and ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` through
    it, ``n_children``, ``n_leaves`` of its subtree (itself, if it has no children) and ``saved_words``:
    those of all turns in its subtree that stand in more than one conversation, but once each.
    """
    found = openings(turns, conversations)
    screened = _screened(found)
    alone, several = screened.where("alone"), screened.where("not alone")

    same = [F.min(c).alias(c) for c in ("conv_id", "up_a", "up_b", "words_before")]
    groups = written(several.groupBy("depth", "a", "b").agg(*same, F.count(F.lit(1)).alias("n_convs"), F.min("last").alias("leaf")), "shared-openings")

    # A conversation is the smallest one from some node on; the words before that node it shares with smaller ones.
    heads = groups.select("conv_id", "words_before", "leaf").unionByName(alone.select("conv_id", "words_before", F.col("last").alias("leaf")))
    heads = written(heads.groupBy("conv_id").agg(F.min("words_before").alias("repeated"), F.max("leaf").cast("long").alias("leaf")), "branches")
    members = several.join(heads, "conv_id", "left")
    sums = members.groupBy("a", "b").agg(
        F.sum(F.greatest(F.coalesce("repeated", "all_words") - F.col("words_before"), F.lit(0))).alias("saved_words"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
    )

    # Nodes whose parent may be shared; below a proven single one the parent is in the same conversation.
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    single = alone.select("conv_id", "depth", "up_a", "up_b", "up_alone", one.alias("n_convs"), F.when(F.col("last"), none).otherwise(one).alias("n_children"), one.alias("n_leaves"), none.alias("saved_words"))
    children = groups.where("depth > 0").select("up_a", "up_b").unionByName(single.where("not up_alone").select("up_a", "up_b"))
    children = children.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    grouped = written(groups.drop("words_before", "leaf").join(sums, ["a", "b"]).join(children, ["a", "b"], "left").na.fill(0, ["n_children"]), "shared-nodes")

    columns = ["n_convs", "n_children", "n_leaves", "saved_words"]
    parents = grouped.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    hanging = grouped.where("depth > 0").select("conv_id", "depth", "up_a", "up_b", *columns).unionByName(single.where("not up_alone").drop("up_alone"))
    nodes = (
        hanging.join(parents, ["up_a", "up_b"]).select("conv_id", "depth", "parent_conv_id", *columns)
        .unionByName(single.where("up_alone").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *columns))
        .unionByName(grouped.where("depth = 0").select("conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), *columns))
    )
    ends = several.where("last").select(F.col("conv_id").alias("member_id"), "a", "b").join(grouped.select("a", "b", "conv_id", "depth"), ["a", "b"])
    ends = ends.drop("a", "b").unionByName(alone.where("last").select(F.col("conv_id").alias("member_id"), "conv_id", "depth"))
    delete(found)
    return Trie(nodes, ends)


def _batched(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, ROWS_A_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def joined_hashes(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``keys`` (longs) and ``name``: the SHA-256, as lower-case hex, of each group's ``value`` (longs) in ascending order, joined by commas.

    Values are joined in sorted ranges, so a large group is written out by many tasks. One task then
    reads its text piece by piece.
    """
    head = [(k, pa.int64()) for k in keys]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
        return groupby((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), key=lambda row: row[: len(keys)])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for key, group in stream(batches):
                values = (row[-1] for row in group)
                while part := list(islice(values, VALUES_A_PIECE)):
                    yield *key, part[0], ",".join(map(str, part))

        return _batched(pieces(), pa.schema([*head, ("first", pa.int64()), ("piece", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for key, group in stream(batches):
                found = hashlib.sha256(next(group)[-1].encode())
                for row in group:
                    found.update(f",{row[-1]}".encode())
                yield *key, found.hexdigest()

        return _batched(digests(), pa.schema([*head, (name, pa.string())]))

    fields = ", ".join(f"{k} long" for k in keys)
    ordered = rows.select(*keys, value).repartitionByRange(*keys, value).sortWithinPartitions(*keys, value)
    pieces = ordered.mapInArrow(join, f"{fields}, first long, piece string")
    return pieces.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(digest, f"{fields}, {name} string")
