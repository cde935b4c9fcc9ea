"""Classifiers on held-out texts, piece ids against the vocabulary's own encoder, and exact round trips."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import sentencepiece

from parcelrisk.llm.ngrams import per_text
from parcelrisk.llm.pieces import PieceCoder, decode_documents, default_model, encode_documents
from parcelrisk.llm.quality import quality_model
from parcelrisk.llm.toxicity import drop_toxic, learn, toxicity_model

ODD = ["", " ", "  two  spaces ", "\n", "a\n\nb ", "日本語", "x" * 5000, "▁ mark▁", "é́ 𝄞\t", "ab" * 3000]


def _texts(rng, mark):
    """Made-up prose; every second text holds ``mark``."""
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(5)) for _ in range(300)]
    for i in range(400):
        text = [rng.choice(vocabulary) for _ in range(rng.randrange(20, 80))]
        text[rng.randrange(len(text))] = mark if i % 2 else text[0]
        yield i, " ".join(text), i % 2


def test_toxic_texts_go_and_others_stay(spark):
    rows = list(_texts(random.Random(1), "Vilestuff"))
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows] + [(900, None, 1), (901, "", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(302, None)], "doc_id long, label int")
    kept = drop_toxic(docs, toxicity_model(docs, labels))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, y in rows if not y} | {900, 901}


def test_one_model_learns_from_all_labelled_texts(spark):
    rng = random.Random(4)
    # Made-up words; the label hangs on one of them.
    texts = [" ".join(rng.choice("abcdefghijkl") * 3 for _ in range(6)) for _ in range(6000)]
    labels = [int("aaa" in t) for t in texts]
    docs = spark.createDataFrame(list(zip(range(6000), texts, labels)), "doc_id long, text string, label int")
    weights, constant = learn(list(per_text([t.encode() for t in texts])), np.array(labels))
    model = toxicity_model(docs, docs.select("doc_id", "label"))
    assert np.allclose(model.weights, weights, atol=1e-5) and np.isclose(model.constant, constant)


def test_quality_separates_held_out_texts(spark):
    rows = list(_texts(random.Random(2), "!!!"))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - y) for i, _, y in rows if i < 300], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality_model(docs, labels).score(docs).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] > 0.5) == (y == 0) for i, _, y in rows if i >= 300]
    assert sum(right) >= 0.9 * len(right)
    unlabelled = quality_model(docs, labels.limit(0)).score(docs)
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_ids_equal_those_of_the_vocabulary(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("the anoé\n. ") for _ in range(rng.randrange(80))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*texts, None])], "doc_id long, text string, ids string")
    encoded = encode_documents(docs)
    found = {r.doc_id: (r.ids, r.text) for r in decode_documents(encoded).collect()}
    own = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for i, text in enumerate(texts):
        assert found[i][1] == text
        # The vocabulary's encoder turns the mark into a space; here it survives as bytes.
        assert "▁" in text or found[i][0] == own.encode(text)
    assert found[len(texts)] == (None, None)


def test_paths_meet_long_before_the_end():
    coder, asked = PieceCoder.load(default_model()), []
    fits = coder.fits
    coder.fits = lambda before, piece: asked.append(piece) or fits(before, piece)
    first = next(iter(coder.segment("theran" * 10**5)))
    assert first and len(asked) < 1000


def test_pieces_fit_if_merging_leaves_them():
    merges = {p: (i, -float(i)) for i, p in enumerate(["a", "b", "aa", "ab", "aab", "abab", "ba", "aaaa"])}
    coder = PieceCoder(merges, [100 + i for i in range(256)])

    def merged(text: str) -> list[str]:
        parts = list(text)
        while True:
            ranked = [(coder.ranks[x + y], i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in coder.ranks]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    for text in ("".join(t) for n in range(1, 11) for t in product("ab", repeat=n)):
        assert list(coder.segment(text)) == merged(text)
