"""Near-duplicate documents by fingerprints that differ in two bits or fewer.

Two fingerprints that differ in at most two bits have a common neighbour that
differs from each in at most one. So every distinct fingerprint is sent to
itself and its 64 one-bit variants, and those that meet at a variant are near.
What meets at a variant is gathered as a bitmap of the flipped bits, at most 65
fingerprints however many documents hold them, and each is linked to the
smallest one there: no other pairs are made.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.llm.text import packed
from telesight.operators.components import connected_components
from telesight.sources.store import materialize

BITS = 64
SEED = 42
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The majority, bit by bit, of the XXH64 hashes of all runs of ``shingle``
    words, as a signed number. A shorter text is one run; without words it is 0."""
    words = (text or "").encode().translate(_PLAIN).split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = [0, *(end[:-1] + 1).tolist()]
    end = end[min(shingle, len(words)) - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(start, end)], "<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text, shingle: int = 3):
    """Column of the 64-bit fingerprints of a text column."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return compute(text)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints, column ``print``, that differ
    in one or two bits: enough of them to connect all that are near."""
    # Each row becomes 65, so small tables are spread over all tasks first.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    flips = F.explode(F.sequence(F.lit(-1), F.lit(BITS - 1)))
    sent = prints.select("print", flips.alias("bit"))
    mask = F.when(F.col("bit") < 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, bit)")).cast("long")
    sent = sent.select(F.col("print").bitwiseXOR(mask).alias("variant"), mask.alias("mask"), (F.col("bit") < 0).cast("int").alias("own"))
    met = sent.groupBy("variant").agg(F.bit_or("mask").alias("masks"), F.max("own").alias("own"))
    met = met.where(F.bit_count("masks") + F.col("own") > 1)
    here = F.expr(
        "transform(filter(sequence(-1, 63), b -> if(b < 0, own = 1, (masks & shiftleft(1L, b)) <> 0)),"
        " b -> if(b < 0, variant, variant ^ shiftleft(1L, b)))"
    )
    links = met.select(F.array_min(here).alias("a"), F.explode(here).alias("b"))
    return links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Rows (doc_id, text_hash, fingerprint, component_id), one per row of
    ``docs``; component_id is the smallest doc_id that a chain of near
    fingerprints reaches.

    Texts without words share a fingerprint like any others. A null id is the
    smallest only where a component has no other.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle).alias("print"))
    rows = materialize(docs.sparkSession, rows, "prints")
    lows = rows.groupBy("print").agg(F.min("doc_id").alias("low"))
    nodes = connected_components(near_links(lows)).withColumnRenamed("node", "print")
    groups = lows.join(nodes, "print", "left").withColumn("root", F.coalesce("root", "print"))
    ids = groups.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = groups.join(ids, "root").select("print", "component_id")
    return rows.join(groups, "print").select("doc_id", "text_hash", F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with the document of the smallest id of each component. Rows
    that repeat both id and text are one document."""
    found = near_duplicates(docs, shingle).where("not doc_id <=> component_id")
    rows = packed(docs).withColumn("hash", F.xxhash64("row.text"))
    again = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return rows.join(found, again, "left_anti").select("row.*")
