"""Entry points of the corpus operators: one function per job, taking (spark, root).

``root`` is the folder holding the tables as ``<name>.parquet``. Results carry
digests of texts and spans in place of the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.llm import (
    centroids,
    copies,
    divergence,
    language_model,
    lines,
    mixing,
    neighbours,
    packing,
    passages,
    privacy,
    quality,
    simhash,
    tokens,
)
from telesight.llm.text import GAP, word_count
from telesight.sources.store import temporary_folder

QUERY_STEP = 50  # vectors whose id is divisible by this are the queries


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors found for every 50th id."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents placed in training sequences of 4,096 words, equal texts apart."""
    same = F.xxhash64(F.regexp_replace("text", GAP, " "))
    return packing.pack(_table(spark, root, "documents").select("doc_id", word_count(F.col("text")).alias("size"), "source", same.alias("cluster")))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    marked = copies.mark_copies(_table(spark, root, "documents"))
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    kept = passages.drop_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    docs = _table(spark, root, "documents")
    model = quality.train(docs, _table(spark, root, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that many repeat."""
    kept = lines.drop_repeated_lines(_table(spark, root, "documents"))
    sha = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return kept.select("row.doc_id", "n_lines", "n_dropped", sha.alias("kept_sha256"))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Private spans of every document: the numbers and a digest of those that
    strict patterns confirm, and all spans as text."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", privacy.private_spans(privacy.train(docs), F.col("text")).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["strict"])
    counts = [number(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written to files and read back: the place,
    number and checksum of each document's ids."""
    path = temporary_folder(spark, "tokens")
    tokens.write_tokens(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return tokens.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart in their choice of words,
    and the terms that each uses more than its language."""
    return divergence.source_divergence(_table(spark, root, "documents"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a model learned from most of them."""
    return language_model.score_documents(_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its cluster, of 16 found in 3 rounds."""
    found = centroids.cluster_vectors(_table(spark, root, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
