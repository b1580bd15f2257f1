"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept and returns documents; the last
returns their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.llm import copies, mixing, packing, quality, simhash
from telesight.llm.text import word_count
from telesight.sources.store import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, as the labelled ones define it."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_unique(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return copies.drop_copies(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources have their shares; some are repeated."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place documents in training sequences, repeats of one apart."""
    return packing.pack(docs.select("doc_id", word_count(F.col("text")).alias("size"), "source", F.col("doc_id").alias("cluster")))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_unique),
    ("near-duplicate removal", keep_distinct),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
