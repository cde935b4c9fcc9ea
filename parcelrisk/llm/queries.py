"""Named queries of the corpus operators: each reads a table folder and returns one row per document."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrisk.llm import clustering, decontamination, licenses, line_dedup, pages, pieces, prefix_trie, quality, sharding, simhash, suffix_dedup, toxicity, vector_search
from parcelrisk.llm.frames import written


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark wording, and from how many items."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        decontamination.covered_words(F.col("spans")).cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the near-duplicate component it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the runs of lines that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "removed_lines", "text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in 24 shards of near equal bytes."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    documents = documents.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.shard(documents, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document; the score is 1 for a whole notice, 0.5 for a phrase alone."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))

    def labels(*columns: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")

    return found.select(
        "doc_id", "n_words",
        F.size("phrase_words").cast("long").alias("n_base"),
        F.array_min("phrase_words").alias("first_word"),
        F.array_max("phrase_words").alias("last_word"),
        labels("phrase_labels").alias("base_labels"),
        labels("phrase_labels", "template_labels").alias("labels"),
        F.when(F.size("template_words") > 0, 1.0).when(F.size("phrase_words") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def _classified(spark: SparkSession, tables_dir: str, model, label: str, folds: int, held_out: int, threshold: float) -> DataFrame:
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    in_test = F.crc32(F.col("doc_id").cast("string")) % folds == held_out
    fitted = model(documents, labels.where(~in_test).select("doc_id", F.col(label).alias("label")))
    return fitted.score(documents).select("doc_id", in_test.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the labels of a fifth of the ids."""
    return _classified(spark, tables_dir, toxicity.toxicity_model, "toxic", 5, 0, 0.5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, by a model that has not seen the labels of a quarter of the ids."""
    return _classified(spark, tables_dir, quality.quality_model, "quality", 4, 2, 0.7)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, their number, and the text they decode to."""
    encoded = written(pieces.encode_documents(_table(spark, tables_dir, "documents")), "piece-ids")
    return pieces.decode_documents(encoded.withColumn("n_ids", F.size("ids")))


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    return suffix_dedup.drop_repeated_bytes(_table(spark, tables_dir, "documents"), 50).drop("kept")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth id."""
    vectors = vector_search.whole_vectors(_table(spark, tables_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 40 centroids of each embedding, with the spread of its cluster and a hash of the centroid."""
    vectors = vector_search.whole_vectors(_table(spark, tables_dir, "embeddings")).where(F.size("vector") == 64)
    assigned, centroids = clustering.cluster(vectors, k=40, rounds=5, seed=2)
    hashes = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    spread = spread.join(spread.agg(F.sum("cluster_inertia").alias("inertia")))
    # Both tables have one row for each centroid.
    about = F.broadcast(spread.join(spark.createDataFrame(hashes, "cluster int, centroid_sha256 string"), "cluster"))
    return assigned.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations: who shares each opening, its size, the words saved by storing it once, and a hash of those that end there."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    ends = prefix_trie.joined_hashes(trie.ends, ["conv_id", "depth"], "member_id", "ends_sha256")
    return trie.nodes.join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    return pages.main_texts(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
