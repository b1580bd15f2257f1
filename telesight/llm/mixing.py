"""Mixing of sources to target weights.

Words are allocated in blocks of BLOCK_WORDS. A source is cut into shards of
bounded size. Its blocks go to them by the Sainte-Lague method: the next block
goes to the shard with the highest quotient of its words by 2k + 1, k being the
blocks it has. A shorter last block brings the source to its target. Targets are
whole words, rounded by the same method.

Each shard then takes its blocks from a random order of its documents, going
round from a random block on. So all but the documents at the two ends of what a
shard takes are taken whole, and none much more often than the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.llm.text import GAP, SPACES, packed, word_count

REPEATS = 3  # a document is taken at most so often
SHARD_WORDS = 20_000_000  # about 100 MB of text
SHARD_ROWS = 4096
BLOCK_WORDS = 2048


def capped_targets(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Shares of the sum of ``sizes`` by weight, none above REPEATS times its
    size: what is over goes to the others by weight."""
    target, free, rest = np.zeros(len(sizes)), sizes > 0, float(sizes.sum())
    while free.any():
        share = rest * weights / weights[free].sum()
        over = free & (share >= REPEATS * sizes)
        if not over.any():
            target[free] = share[free]
            break
        target[over] = REPEATS * sizes[over]
        rest -= target[over].sum()
        free &= ~over
    return target


def sainte_lague(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats by highest quotients votes / (2k + 1), none above ``most``. The
    bulk is found by halving the interval of the divisor, the last few singly."""
    seats = min(seats, int(most.sum()))
    got = lambda divisor: np.minimum(np.floor(votes / divisor + 0.5), most).astype(np.int64)
    low, high = 0.0, 2.0 * votes.sum() + 1.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if got(middle).sum() > seats else (low, middle)
    have = got(high)
    while have.sum() < seats:
        have[np.argmax(np.where(have < most, votes / (2 * have + 1), -1.0))] += 1
    return have


def shard_quotas(words: np.ndarray, quota: int) -> np.ndarray:
    """``quota`` words of a source dealt to its shards of ``words`` words: whole
    blocks by highest quotients, none above REPEATS times a shard. What is less
    than a block, or fits no shard as a whole one, goes to the next quotients."""
    most = REPEATS * words
    blocks = sainte_lague(words.astype(float), quota // BLOCK_WORDS, most // BLOCK_WORDS)
    taken = blocks * BLOCK_WORDS
    following = np.argsort(-words / (2 * blocks + 1), kind="stable")
    room = (most - taken)[following]
    taken[following] += np.clip(quota - taken.sum() - (np.cumsum(room) - room), 0, room)
    return taken


def mix_sources(docs: DataFrame, weights=lambda rank: rank % 3 + 1, seed: int = 7) -> DataFrame:
    """Every row as a struct ``row`` with its ``size`` in words, its source's
    ``source_size`` and ``target``, and ``taken``, the words that the mix takes of it.
    They run from word ``first`` (counted from 0) on, over the text again and again.

    ``weights`` maps the rank of a source, by code points with null last, to its
    weight. The mix has as many words as the corpus, unless the sources are too
    small. Rows that repeat an id are taken alike or not; equal runs agree. The
    table of sources, a row each, passes through the driver, and the table of a
    source's shards, a row for up to SHARD_ROWS documents, through one task.
    """
    spark = docs.sparkSession
    rows = packed(docs).select("row", "row.doc_id", "row.source", word_count(F.col("row.text")).alias("size"))
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sums = sums.orderBy(F.col("source").asc_nulls_last()).toPandas()
    sizes = sums["source_size"].to_numpy(np.int64)
    sums["target"] = capped_targets(sizes, np.array([weights(k) for k in range(len(sums))], float))
    sums["n"] = np.maximum(-(-sizes // SHARD_WORDS), -(-sums["n"] // SHARD_ROWS))
    sums["quota"] = sainte_lague(sums["target"].to_numpy(), int(round(sums["target"].sum())), REPEATS * sizes)
    known = spark.createDataFrame(
        [(k, *(None if pd.isna(v) else v for v in r)) for k, r in enumerate(sums.itertuples(index=False, name=None))],
        "source_rank int, source string, source_size long, n_shards long, target double, source_quota long",
    )

    dealt = rows.join(F.broadcast(known), rows["source"].eqNullSafe(known["source"])).drop("source")
    # The text tells rows without an id apart.
    dealt = dealt.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "row.text"))
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "order"), "n_shards"))

    def share(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard", ignore_index=True)
        shards["quota"] = shard_quotas(shards["words"].to_numpy(np.int64), int(shards["source_quota"][0]))
        return shards[["source_rank", "shard", "words", "quota"]]

    keys = ["source_rank", "shard"]
    shards = dealt.groupBy(keys).agg(F.sum("size").alias("words"), F.first("source_quota").alias("source_quota"))
    shards = shards.groupBy("source_rank").applyInPandas(share, "source_rank int, shard long, words long, quota long")

    line = Window.partitionBy(keys).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("stop", F.sum("size").over(line)).join(shards, keys)
    # The quota goes whole times round the shard; the rest is an arc of it, from a random block on.
    begin = F.pmod(F.xxhash64(F.lit(seed + 2), *keys), F.greatest("words", F.lit(1)))
    begin = begin - begin % F.lit(BLOCK_WORDS)
    arc = F.expr("quota % greatest(words, 1L)")
    inside = lambda a, b: F.greatest(F.lit(0), F.least("stop", b) - F.greatest(F.col("stop") - F.col("size"), a))
    once = inside(begin, begin + arc) + inside(F.lit(0), begin + arc - F.col("words"))
    taken = F.col("size") * F.expr("quota div greatest(words, 1L)") + once
    skipped = begin - (F.col("stop") - F.col("size"))
    first = F.when((arc > 0) & (skipped > 0) & (begin < F.col("stop")), skipped).otherwise(0)
    return placed.select("row", "size", "source_size", "target", taken.cast("long").alias("taken"), first.cast("long").alias("first"))


def take_mix(docs: DataFrame, weights=lambda rank: rank % 3 + 1, seed: int = 7) -> DataFrame:
    """``docs`` as the mix takes them: left out, repeated, or cut to the words
    taken where the mix takes them in part. A column ``n_chars`` follows the
    text."""
    mixed = mix_sources(docs, weights, seed).where("taken > 0")
    # A run that passes the end of a document goes on at its start, as a text of its own.
    times = F.explode(F.expr("sequence(0L, cast(ceil((first + taken) / size) as long) - 1)"))
    rows = mixed.select("row", "size", "taken", "first", times.alias("k"))
    start = F.expr("greatest(first - k * size, 0L)")
    words = F.expr("least(size, first + taken - k * size)") - start
    parts = F.split(F.btrim("row.text", F.lit(SPACES)), GAP)
    cut = F.array_join(F.slice(parts, (start + 1).cast("int"), words.cast("int")), " ")
    text = F.when(words < F.col("size"), cut).otherwise(F.col("row.text"))
    rows = rows.select("row", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
