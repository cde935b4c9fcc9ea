"""Cleaning of a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept and returns what it keeps; the last one
encodes them. ``run`` applies all stages to the table ``documents`` of a folder.

Null and empty texts stay, apart from all but one of those without words, which count as
near-duplicates. Rows with a null id stay unless their wording is rejected; repeated rows get the same decision. All
columns pass through under any name, up to the encoding, which returns its own. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.llm import decontamination, line_dedup, pieces, simhash, toxicity
from parcelrisk.llm.frames import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that a model of the table ``labels`` finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.toxicity_model(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without runs of lines that an earlier document holds, and without documents of which nothing is left."""
    cleaned = line_dedup.drop_repeated_lines(docs).where("removed_lines = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text")).cast("long"))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold wording of the table ``benchmark``."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each document that is left, and the text they decode to; null for a null text."""
    # Written in between, so that encoding and decoding don't hold their tables in memory side by side.
    encoded = written(pieces.encode_documents(docs), "piece-ids")
    return pieces.decode_documents(encoded.withColumn("n_ids", F.size("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
