"""Packing of documents into training sequences of fixed length.

Documents are dealt at random into shards, and each shard is packed by best
fit, longest documents first. Its open bins are kept in order of the room they
have left. For each document the search begins at the first bin with enough
room and goes on to the next larger ones until a bin is compatible, so it takes
the tightest compatible one, or opens a new bin.

Each bin carries two bitmaps: the clusters of duplicates it holds, of which it
takes one document each, and the sources that have reached their share of it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 8192


class Bin:
    __slots__ = ("number", "clusters", "sources", "counts", "slots")

    def __init__(self, number: int):
        self.number, self.clusters, self.sources, self.counts, self.slots = number, 0, 0, Counter(), 0


def best_fit(sizes, clusters, sources, capacity: int, source_limit: int) -> list[tuple[int, int]]:
    """(bin, slot) for each item, in the order given. ``clusters`` and
    ``sources`` are small numbers; -1 is a cluster of one."""
    rooms: list[tuple[int, int]] = []  # room left and number of each bin, ascending
    bins: list[Bin] = []
    placed = []
    for size, cluster, source in zip(sizes, clusters, sources):
        own = 1 << cluster if cluster >= 0 else 0
        bit = 1 << source
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and ((b := bins[rooms[at][1]]).clusters & own or b.sources & bit):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(bins)
            bins.append(Bin(number))
        b = bins[number]
        b.clusters |= own
        b.counts[source] += 1
        if b.counts[source] == source_limit:
            b.sources |= bit
        placed.append((number, b.slots))
        b.slots += 1
        if room > size:
            insort(rooms, (room - size, number))
    return placed


def pack(items: DataFrame, capacity: int = 4096, source_limit: int = 8, seed: int = 7) -> DataFrame:
    """Places of documents in sequences of ``capacity`` words.

    ``items`` has doc_id, size (in words), source and cluster (equal for
    duplicates; null: none). A document longer than a sequence is cut into
    pieces; all but its last fill sequences of their own. Returned per piece:
    bin_id, slot (order in the bin), doc_id, first_word, n_words and source. A
    document without words gets one row with a null bin. Rows that repeat an id
    are placed like different documents, and so are null ids. Of documents with
    equally many words, those with smaller ids are placed first.
    """
    shards = F.ceil(items.select(F.count(F.lit(1)) / SHARD_ROWS).scalar())
    size = F.coalesce("size", F.lit(0)).cast("long")
    rows = items.select(
        "doc_id", size.alias("size"), F.col("source").cast("string").alias("source"), F.xxhash64("cluster").alias("code"),
        F.col("cluster").isNotNull().alias("grouped"),
    )
    # Equal rows are counted and numbered anew, so that they spread over the shards however many there are.
    alike = rows.columns
    rows = rows.groupBy(alike).agg(F.count(F.lit(1)).alias("n"))
    rows = rows.select(*alike, "n", F.explode(F.expr(f"sequence(0L, n - 1, {SHARD_ROWS}L)")).alias("from"))
    number = F.explode(F.expr(f"sequence(from, least(n, from + {SHARD_ROWS}) - 1)"))
    rows = rows.select(*alike, number.alias("number"))
    rows = rows.select(F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size", "code", "number"), shards).alias("shard"), *alike)

    def pack_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["size", "doc_id", "code"], ascending=[False, True, True], ignore_index=True)
        pieces = np.maximum(-(-shard["size"] // capacity), 1)
        out = shard.loc[shard.index.repeat(pieces)]
        out["first_word"] = out.groupby(level=0).cumcount() * capacity
        out["n_words"] = np.minimum(out["size"] - out["first_word"], capacity)
        out = out.sort_values("n_words", ascending=False, kind="stable", ignore_index=True)
        full = out["n_words"] > 0
        used = out[full]
        codes = used["code"].where(used["grouped"] & used.duplicated("code", keep=False))
        placed = best_fit(
            used["n_words"].tolist(), pd.factorize(codes)[0].tolist(), pd.factorize(used["source"], use_na_sentinel=False)[0].tolist(),
            capacity, source_limit,
        )
        out["bin_id"] = pd.array([None] * len(out), "Int64")
        out["slot"] = pd.array([None] * len(out), "Int32")
        out.loc[full, "bin_id"] = [(int(key[0]) << 32) + b for b, _ in placed]
        out.loc[full, "slot"] = [s for _, s in placed]
        return out[["bin_id", "slot", "doc_id", "first_word", "n_words", "source"]]

    kind = items.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("shard").applyInPandas(
        pack_shard, f"bin_id long, slot int, doc_id {kind}, first_word long, n_words long, source string"
    )
