"""Removal of lines that many documents repeat, such as licences and menus.

Only hashes of lines travel. They are range-partitioned and sorted by document,
last one first, and position, so the first occurrence of a line is in the
document that keeps it. What is returned per document is a compressed bitmap
of the lines to keep, up to the last one dropped, which ``keep_lines`` applies to its text.

Lines that fill more than a ten-thousandth of the corpus are dealt out by
document over several partitions, whose counts are put together afterwards.
"""

from __future__ import annotations

import zlib
from itertools import zip_longest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.llm.text import SPACES, frequent, packed
from telesight.sources.store import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series, lines: pd.Series) -> pd.Series:
    def pack(positions, n):
        keep = np.ones(-(-n // 8) * 8, bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(p, n) for p, n in zip(dropped, lines)], dtype=object)


@F.pandas_udf(T.StringType())
def keep_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    """The lines of each text whose bit is set; a null bitmap keeps all."""

    def keep(t, bits):
        if t is None or bits is None:
            return t
        kept = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))
        lines = t.split("\n")
        return "\n".join(line for line, bit in zip_longest(lines, kept[: len(lines)], fillvalue=1) if bit)

    return pd.Series([keep(t, b) for t, b in zip(text, bitmap)], dtype=object)


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Rows (doc_id, text_hash, n_dropped, bitmap) for the documents that lose
    lines, from columns ``doc_id`` and ``text``.

    Lines are compared without white space at their ends and with A-Z in lower
    case. Those of ``min_chars`` characters or more that occur in ``min_docs``
    documents or more stay in the document with the largest id alone. Rows that
    repeat an id count as one document, and a null id is below all others.
    """
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    key = F.translate(F.btrim("line", F.lit(SPACES)), UPPER, LOWER)
    lines = lines.select("doc_id", "text_hash", "pos", key.alias("key")).where(F.length("key") >= min_chars)
    lines = lines.select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    lines = materialize(docs.sparkSession, lines, "lines")  # read several times, while texts are split once
    hot = F.broadcast(frequent(lines.select("h1"), "h1"))
    part = F.when(F.col("parts").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("doc_id"), "parts"))
    dealt = lines.join(hot, "h1", "left").withColumn("part", part).drop("parts").repartitionByRange("h1", "part")

    same = Window.partitionBy("h1", "part", "h2")
    ordered = same.orderBy(F.col("doc_id").desc_nulls_last(), "pos")
    new = F.when(F.row_number().over(ordered) == 1, 1).when(F.lag("doc_id").over(ordered).eqNullSafe(F.col("doc_id")), 0)
    seen = dealt.withColumn("new", new.otherwise(1)).withColumn("last", F.first("doc_id").over(ordered))
    seen = seen.withColumn("n_docs", F.sum("new").over(same))

    parts = seen.where("part > 0").groupBy("h1", "h2", "part").agg(F.max("last").alias("last"), F.max("n_docs").alias("n_docs"))
    whole = parts.groupBy("h1", "h2").agg(F.max("last").alias("all_last"), F.sum("n_docs").alias("all_docs"))
    found = seen.join(F.broadcast(whole), ["h1", "h2"], "left")  # few; see frequent()
    last = F.when(F.col("all_docs").isNull(), F.col("last")).otherwise(F.col("all_last"))
    dropped = found.where(F.coalesce("all_docs", "n_docs") >= min_docs).where(~F.col("doc_id").eqNullSafe(last))
    dropped = dropped.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
    return dropped.select(
        "doc_id", "text_hash", F.size("dropped").cast("long").alias("n_dropped"),
        _bitmap("dropped", F.element_at("dropped", -1) + 1).alias("bitmap"),
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Every row as a struct ``row``, with the kept text as ``kept_text`` and
    the counts ``n_lines`` (before) and ``n_dropped``. Null text is one empty
    line."""
    text = F.coalesce("row.text", F.lit(""))
    found = repeated_lines(docs.select("doc_id", "text"), min_chars, min_docs)
    rows = packed(docs).withColumn("hash", F.xxhash64(text))
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    return joined.select(
        "row", keep_lines(text, "bitmap").alias("kept_text"), F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
