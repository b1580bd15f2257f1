"""Exact copies of documents, found by sorting their contents.

Texts are compared after every run of white space is made one space. Rows are
range-partitioned by the head and a hash of the text, with splitters that
Spark samples, and sorted in each partition, where Spark's sort spills to disk
as needed. Equal texts then lie side by side, and each is compared in full
with its neighbour.

A text that fills more than a ten-thousandth of the corpus is dealt out over
several partitions. Only the smallest row of each such part meets the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.llm.text import GAP, frequent, packed

HEAD = 32  # characters of a text that splitters hold, which bounds what sampling sends to the driver


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row as a struct ``row`` with its ``text_sha256`` (of the
    normalised text), ``keep_id`` (smallest id with that text), ``group_size``
    and ``kept``, true for one row of each group.

    A null text counts as empty. A null id sorts after all others. Of repeated
    rows one is kept. An empty table gives no rows.
    """
    plain = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), GAP, " ")
    rows = packed(docs).select("row", F.col(f"row.`{doc_id}`").alias("id"), F.col(f"row.`{text}`").alias("text"))
    rows = rows.select("row", "id", F.substring(plain, 1, HEAD).alias("head"), F.xxhash64(plain).alias("hash"))
    hot = F.broadcast(frequent(rows.select("hash"), "hash"))
    part = F.when(F.col("parts").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("id", F.lit(1)), "parts"))
    rows = rows.join(hot, "hash", "left").withColumn("part", part).drop("parts")

    # The text is normalised again behind the exchange, which so carries it once.
    dealt = rows.repartitionByRange("head", "hash", "part").withColumn("text", F.col(f"row.`{text}`"))
    same = Window.partitionBy("head", "hash", "part", "plain")
    order = F.col("id").asc_nulls_last()
    near = dealt.withColumn("plain", plain).select(
        "row", "id", "part", F.sha2("plain", 256).alias("text_sha256"),
        F.first("id").over(same.orderBy(order)).alias("low"),
        F.row_number().over(same.orderBy(order)).alias("place"),
        F.count(F.lit(1)).over(same).alias("size"),
    )
    parts = near.where("part > 0 and place = 1").select("text_sha256", "part", "low", "size")
    whole = Window.partitionBy("text_sha256")
    parts = parts.select(
        "text_sha256", "part",
        F.first("low").over(whole.orderBy(F.col("low").asc_nulls_last(), "part")).alias("all_low"),
        F.sum("size").over(whole).alias("all_size"),
        F.row_number().over(whole.orderBy(F.col("low").asc_nulls_last(), "part")).alias("rank"),
    )
    joined = near.join(F.broadcast(parts), ["text_sha256", "part"], "left")  # few parts; see frequent()
    split = F.col("rank").isNotNull()
    return joined.select(
        "row", "text_sha256",
        F.when(split, F.col("all_low")).otherwise(F.col("low")).alias("keep_id"),
        F.when(split, F.col("all_size")).otherwise(F.col("size")).cast("long").alias("group_size"),
        ((F.col("place") == 1) & (~split | (F.col("rank") == 1))).alias("kept"),
    )


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row, that of the smallest id, for each text."""
    return mark_copies(docs, text, doc_id).where("kept").select("row.*")
