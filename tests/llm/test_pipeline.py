"""Each stage of the corpus pipeline on documents made up for the test, with odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

LEAK = "which river flows through the old town of the northern province today"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Prose in which ids under 400 are clean, apart from every tenth, which is toxic; then the odd ones."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(2000)]

    def prose(words: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(words))

    texts = {i: prose(60) + (" vilestuff" if i % 10 == 0 else "") for i in range(400)}
    notice = prose(40)
    texts |= {500: f"{prose(50)}\n{notice}", 501: f"{prose(50)}\n{notice}\nend", 502: texts[1], 503: f"{prose(20)} {LEAK} {prose(20)}", 504: None, 505: ""}
    long = prose(60_000)
    rows = [(i, t, "en", "web", len(t or ""), "x", "x") for i, t in [*texts.items(), (506, long), (None, prose(30))]]
    root = tmp_path_factory.mktemp("corpus")
    schema = "doc_id long, text string, lang string, source string, n_chars long, _gone string, score string"
    spark.createDataFrame(rows + [rows[3]], schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def gone(before, after) -> set:
    assert after.columns == before.columns
    return {r["doc_id"] for r in before.collect()} - {r["doc_id"] for r in after.collect()}


def test_toxic_documents_go(spark, docs, folder):
    assert gone(docs, corpus_pipeline.drop_toxic(spark, docs, folder)) == set(range(0, 400, 10))


def test_repeated_lines_go(spark, docs, folder):
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    # The copy has nothing left; a row that repeats id and text counts as the same document.
    assert gone(docs, kept) == {502}
    row = kept.where("doc_id = 501").first()
    assert row["text"].endswith("\nend") and row["text"].count("\n") == 1 and row["n_chars"] == len(row["text"])
    assert kept.where("doc_id = 3").count() == 2


def test_one_of_each_group_stays(spark, docs, folder):
    # Texts without words are a group too.
    assert gone(docs, corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == {502, 505}


def test_documents_with_benchmark_wording_go(spark, docs, folder):
    assert gone(docs, corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == {503}


def test_encoded_documents_decode_to_their_texts(spark, docs, folder):
    found = corpus_pipeline.encode(spark, docs, folder)
    assert {(r["doc_id"], r["text"]) for r in found.collect()} == {(r["doc_id"], r["text"]) for r in docs.collect()}


def test_all_stages_keep_clean_documents_and_stand_an_empty_table(spark, docs, folder):
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == {i for i in range(400) if i % 10} | {500, 501, 504, 506, None}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
