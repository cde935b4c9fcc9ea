"""The prefix trie of conversations against a plain walk; the chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from parcelrisk.llm import prefix_trie
from parcelrisk.llm.queries import shared_openings

SCHEMA = "role string, conv_id long, turn long, text string, depth string, a string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        children = [n for n in below if len(n) == len(node) + 1]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ended = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), sum(n not in parents for n in below), saved, hashlib.sha256(ended.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def found(spark, conversations, turnless=()):
    rows = [(r, c, i, t, "x", "y") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in turnless], "conv_id long") if turnless else None
    out = shared_openings(spark.createDataFrame(rows, SCHEMA).repartition(4), ids)
    assert out.columns == COLUMNS
    return sorted((tuple(r) for r in out.collect()), key=lambda r: r[:2])


def conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    made = {}
    for c in rng.sample(range(1000), 120):
        made[c] = [(rng.choice(["user", "model"]), rng.choice(["", "yes", "a b  c\n", "ä b"])) for _ in range(rng.randrange(1, 6))]
    for c in range(2000, 2060):
        made[c] = [("user", "the same"), ("model", "long\tanswer of words")]
    return made


def test_equals_plain_walk(spark):
    made = conversations(5)
    assert found(spark, made) == plain(made)


def test_equals_plain_walk_when_the_sketch_is_full(spark, monkeypatch):
    # One bitmap's worth of counters, and texts of their own for most conversations.
    monkeypatch.setattr(prefix_trie, "COUNTERS", 8)
    made = conversations(6)
    assert found(spark, made) == plain(made)


def test_conversation_longer_than_a_range(spark):
    turns = [("user", f"turn {i}") for i in range(3000)]
    made = {5: turns, 3: turns[:2000] + [("user", "other")], 9: [("user", "alone")]}
    rows = {(r[0], r[1]): r for r in found(spark, made)}
    assert rows[3, 0][3:7] == (3, 2, 3, 4000)
    assert rows[3, 1999][3:6] == (2, 1, 2) and rows[3, 2000][3:6] == (2, 2, 2)
    assert rows[5, 2001][2:6] == (3, 1, 1, 1) and rows[5, 3000][2:6] == (5, 1, 0, 1)
    assert len(rows) == 1 + 3000 + 1 + 1


def test_nulls_repeated_rows_and_conversations_without_turns(spark):
    rows = [(None, 1, 0, None), ("", 2, 7, ""), ("user", 1, None, "first"), ("user", 2, None, "first"), ("user", None, 1, "lost"), ("user", 4, 1, "twice"), ("user", 4, 1, "twice")]
    turns = spark.createDataFrame(rows, "role string, conv_id long, turn long, text string")
    out = shared_openings(turns, spark.createDataFrame([(8,), (1,), (None,)], "conv_id long"))
    made = {1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", "")], 4: [("user", "twice")] * 2, 8: []}
    assert sorted((tuple(r) for r in out.collect()), key=lambda r: r[:2]) == plain(made)


def test_empty_table(spark):
    assert found(spark, {}) == []
