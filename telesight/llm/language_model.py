"""How likely texts are under an n-gram model learned from the corpus itself.

The counts of all runs of up to ``order`` tokens are held in a log-frequency
Bloom filter. A count is rounded down to one of the STARTS, the j-th of which
stands for level j, and its run enters the filter once for every level up to
its own. To read a count back, one probes for level 1, 2 and so on until a
level is missing. No run is stored, only some bits for each.

The filter grows with the corpus. It is built in slices of the range of
hashes, each from its own part of the text's runs, and broadcast in parts of
at most PART_BYTES. The corpus is read once for each part.

Probabilities are smoothed: the share of a token after its context is drawn
towards its share after the next shorter context, as if that had been seen
PRIOR times.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.llm.text import pieces, words
from telesight.sources.store import materialize

ORDER = 2
PRIOR = 20.0
HELD_OUT = 1  # crc32(id) modulo 5
BITS = 12  # of the filter for each entry
SLICE_BYTES = 8 << 20  # of text whose runs make one slice, about
PART_BYTES = 256 << 20
BUFFER = 4 << 20  # runs that are counted together
FREQUENT = 10_000  # words that make up a share above one in this many are fewer than this

STARTS = np.array(sorted({int(np.ceil(1.5**j)) for j in range(90)}), np.int64)
COUNTS = np.append(0.0, np.sqrt(STARTS * np.append(STARTS[1:] - 1.0, STARTS[-1])))  # what a level is read as; 0 for none

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32  # A-Z in lower case
_BEGIN, _END = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == HELD_OUT, F.lit(False))


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, and where each text starts: a mark for
    its beginning, its words with A-Z in lower case, and one for its end."""
    found = words(texts)
    bounds = found.bounds + 2 * np.arange(len(found.bounds))
    out = np.zeros(bounds[-1], np.uint64)
    word = np.ones(len(out), bool)
    word[bounds[:-1]] = word[bounds[1:] - 1] = False
    out[word] = mixed(found._replace(data=_PLAIN[found.data]).hashes())
    out[bounds[:-1]], out[bounds[1:] - 1] = _BEGIN, _END
    return out, bounds


def runs(hashes: np.ndarray, bounds: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``order`` tokens: where runs of that length end, and their hashes."""
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    ends, run = np.arange(len(hashes)), hashes
    yield ends, run
    for n in range(1, order):
        longer = place[ends] >= n
        before = run[np.flatnonzero(longer) - 1]  # runs of one text end at successive tokens
        ends = ends[longer]
        run = mixed(before * np.uint64(0x9E3779B97F4A7C15) + hashes[ends])
        yield ends, run


def entry_bits(run: np.ndarray, level: np.ndarray | int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``size`` 64-bit numbers holds an entry of the filter, and its five bits there."""
    x = mixed(run + np.asarray(level).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    bits = np.zeros(len(x), np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << ((x >> np.uint64(6 * k)) & np.uint64(63))
    return ((x >> np.uint64(32)) * np.asarray(size).astype(np.uint64)) >> np.uint64(32), bits


def slice_edges(slices: int) -> np.ndarray:
    """The smallest hash of each slice."""
    return np.array([-(-(k << 64) // slices) for k in range(slices)], np.uint64)


def make_slice(run: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The part of the filter that holds these runs."""
    levels = np.searchsorted(STARTS, count, side="right")
    each = np.repeat(run, levels)
    level = np.arange(len(each)) - np.repeat(levels.cumsum() - levels, levels) + 1
    bits = np.zeros(-(-len(each) * BITS // 64) or 1, np.uint64)
    np.bitwise_or.at(bits, *entry_bits(each, level, len(bits)))
    return bits


def summed(run: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs and the sums of their counts."""
    order = np.argsort(run)
    run, count = run[order], count[order]
    first = np.flatnonzero(np.append(True, run[1:] != run[:-1])[: len(run)])
    return run[first], np.add.reduceat(count, first) if len(run) else count


def count_runs(texts: DataFrame, order: int, slices: int) -> DataFrame:
    """One row for each slice: its part of the filter, and its words with their counts."""
    edges = slice_edges(slices)

    def count(batches):
        def flush():
            for is_word, buffer in enumerate((longer, single)):
                run, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *buffer]), return_counts=True)
                cuts = np.append(np.searchsorted(run, edges), len(run))
                rows = [(k, bool(is_word), run[a:b].tobytes(), n[a:b].tobytes()) for k, (a, b) in enumerate(pairwise(cuts)) if a < b]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["slice", "is_word", "runs", "counts"])
                buffer.clear()

        single, longer = [], []
        for piece in pieces(batches):
            first, *rest = runs(*tokens(piece.column("text")), order)
            single.append(first[1])
            longer += [run for _, run in rest]
            if sum(map(len, single)) >= BUFFER:
                yield from flush()
        yield from flush()

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        def total(part):
            return summed(*(np.frombuffer(b"".join(part[c]), t) for c, t in (("runs", np.uint64), ("counts", np.int64))))

        (word, n), (run, m) = total(rows[rows["is_word"]]), total(rows[~rows["is_word"]])
        bits = make_slice(np.append(word, run), np.append(n, m)).tobytes()
        token = word != _BEGIN
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "bits": [bits], "words": [word[token].view(np.int64)], "counts": [n[token]]})

    parts = texts.mapInArrow(count, "slice long, is_word boolean, runs binary, counts binary")
    return parts.groupBy("slice").applyInPandas(build, "slice long, bits binary, words array<long>, counts array<long>")


class FilterPart:
    """Slices of the filter that lie side by side."""

    def __init__(self, slices: int, rows: list):
        self.edges = slice_edges(slices)
        self.sizes = np.zeros(slices, np.int64)
        for row in rows:
            self.sizes[row["slice"]] = len(row["bits"]) // 8
        self.offsets = self.sizes.cumsum() - self.sizes
        self.bits = np.frombuffer(b"".join(row["bits"] for row in sorted(rows, key=lambda r: r["slice"])), np.uint64)

    def levels(self, run: np.ndarray) -> np.ndarray:
        """The level of each run; 0 where this part has none."""
        run, back = np.unique(run, return_inverse=True)
        found = np.zeros(len(run), np.uint8)
        at = np.searchsorted(self.edges, run, side="right") - 1
        size, offset = self.sizes[at], self.offsets[at]
        here = np.flatnonzero(size)
        for level in range(1, len(STARTS) + 1):
            word, bits = entry_bits(run[here], level, size[here])
            here = here[(self.bits[offset[here] + word.astype(np.int64)] & bits) == bits]
            if not len(here):
                break
            found[here] = level
        return found[back]


def log_probability(levels: np.ndarray, bounds: np.ndarray, n_tokens: int, n_words: int) -> np.ndarray:
    """The logarithm to base 10 of the probability of each text, from the levels
    of the runs that end at each token, one row for each length of run."""
    p = (COUNTS[levels[0]] + 0.5) / (n_tokens + 0.5 * (n_words + 1))
    for shorter, longer in pairwise(levels):
        context = COUNTS[np.append(0, shorter[:-1])]  # how often what stands before the token was seen
        p = (np.minimum(COUNTS[longer], context) + PRIOR * p) / (context + PRIOR)
    p[bounds[:-1]] = 1  # the mark of the beginning is given
    return np.add.reduceat(np.log10(p), bounds[:-1])


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), one for each row of ``docs`` (columns ``doc_id`` and ``text``).

    Tokens are words with A-Z in lower case, and one for the end of a text. The
    model learns from the documents that are not held out. ``score`` is the
    logarithm to base 10 of its probability of the text. ``base_score`` is that
    of exact counts of single tokens, each taken half a time more often;
    ``n_known`` tokens occur in the ``train_tokens`` learned from.

    A null text is empty, a null id is not held out, and repeated rows count
    each. Without documents to learn from every token has the same probability.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.coalesce("text", F.lit("")).alias("text")
    )
    learned = docs.where("not held_out").select("text")
    slices = (learned.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES + 1
    counts = materialize(spark, count_runs(learned, order, slices), "run-counts")
    known = counts.select(F.inline(F.arrays_zip("words", "counts"))).toDF("word", "count")
    n_tokens, n_words = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = sorted(known.where(F.col("count") > F.lit(n_tokens / FREQUENT)).collect())
    often, often_n = np.array([*frequent, (2**63 - 1, 0)], np.int64).T
    parts = (counts.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) // PART_BYTES + 1
    total = n_tokens + 0.5 * (n_words + 1)

    def pass_over(rows: DataFrame, part: int) -> DataFrame:
        """Look all runs up in one part of the filter; score the texts after the last."""
        own = counts.where(F.floor(F.col("slice") * parts / slices) == part).select("slice", "bits")
        held = spark.sparkContext.broadcast(FilterPart(slices, list(own.toLocalIterator())))

        def search(batches):
            for piece in pieces(batches):
                hashes, bounds = tokens(piece.column("text"))
                levels = np.zeros((order, len(hashes)), np.uint8)
                for row, (ends, run) in zip(levels, runs(hashes, bounds, order)):
                    row[ends] = held.value.levels(run)
                before = b"".join(piece.column("levels").to_pylist())
                levels = np.maximum(levels, np.frombuffer(before, np.uint8).reshape(-1, order).T if before else 0)
                if part == parts - 1:
                    yield scored(piece, hashes, bounds, levels)
                else:
                    kept = pa.array([levels[:, a:b].T.tobytes() for a, b in pairwise(bounds)], pa.binary())
                    yield pa.RecordBatch.from_arrays([*piece.columns[:-1], kept], piece.schema.names)

        schema = rows.schema
        if part == parts - 1:
            id_type = schema["doc_id"].dataType.simpleString()
            schema = f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: long, n: long>>"
        return rows.mapInArrow(search, schema)

    def scored(piece: pa.RecordBatch, hashes: np.ndarray, bounds: np.ndarray, levels: np.ndarray) -> pa.RecordBatch:
        score = log_probability(levels, bounds, n_tokens, n_words)
        text = np.repeat(np.arange(piece.num_rows), np.diff(bounds))
        token = np.ones(len(hashes), bool)
        token[bounds[:-1]] = False
        text, word = text[token], hashes[token].view(np.int64)
        at = np.searchsorted(often, word)
        found = often[at] == word
        base = np.bincount(text[found], np.log10((often_n[at[found]] + 0.5) / total), minlength=piece.num_rows)
        n_known = np.bincount(text[found], minlength=piece.num_rows)

        text, word = text[~found], word[~found]
        order = np.lexsort((word, text))
        text, word = text[order], word[order]
        first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[: len(word)])
        n = np.diff(np.append(first, len(word)))
        cuts = np.searchsorted(text[first], np.arange(piece.num_rows + 1))
        rare = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([pa.array(word[first]), pa.array(n)], ["word", "n"]))
        columns = [*piece.columns[:3], pa.array(np.diff(bounds) - 1), pa.array(n_known), pa.array(base, pa.float64()), pa.array(score), rare]
        return pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    rows = docs.withColumn("levels", F.lit(b""))
    for part in range(parts):
        rows = materialize(spark, pass_over(rows, part), "scores")

    # The exact counts of the frequent words were at hand; the others are joined, one row for each text and word.
    rare = rows.select("row", F.inline("rare")).join(known, "word", "left")
    rare = rare.select("row", F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0).alias("found"), (F.col("n") * F.log10((F.coalesce("count", F.lit(0)) + 0.5) / total)).alias("base"))
    rare = rare.groupBy("row").agg(F.sum("found").alias("found"), F.sum("base").alias("base"))
    return rows.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"), "score",
    )
