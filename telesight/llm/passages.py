"""Removal of passages that occur in earlier documents.

A passage is a window of 13 words. Two equal windows may start anywhere in
their documents, yet among any 7 consecutive positions there is one at which
both documents have a cover position: one whose number modulo 7 is 0, 1 or 3,
as every difference modulo 7 is a difference of these. So it is enough to hash
runs of 7 words at cover positions. Every equal window holds such an anchor in
both documents.

Anchors that only one document has are dropped. Around the others the search is
extended to whole windows, whose hashes decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.llm.text import Words, pieces, span_hash, words

WINDOW = 13
PERIOD = 7
COVER = np.isin(np.arange(PERIOD), [0, 1, 3])
ANCHOR = WINDOW - PERIOD + 1

# Odd bases of the polynomials over word hashes.
_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _runs(found: Words, length: int, base: int = _BASES[0]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and hash of every run of ``length`` words."""
    counts = np.diff(found.bounds)
    row = np.repeat(np.arange(len(counts)), np.maximum(counts - length + 1, 0))
    skipped = np.minimum(counts, length - 1)
    first = np.arange(len(row)) + (np.cumsum(skipped) - skipped)[row]
    return row, first, span_hash(found.hashes(), first, first + length, base).view(np.int64)


def _anchors_of(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs at cover positions of rows that have a window. 48 bits of their
    hashes do, since windows decide, and take less room in a shuffle."""
    row, first, hashes = _runs(found, ANCHOR)
    hashes = hashes & np.int64(2**48 - 1)
    here = COVER[(first - found.bounds[row]) % PERIOD] & (np.diff(found.bounds)[row] >= WINDOW)
    return row[here], first[here], hashes[here]


def _listed(lists: pa.Array, row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is in the list of its row."""
    of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    step = np.int64(0x2545F4914F6CDD1D)  # tells equal hashes of different rows apart
    return np.isin(hashes + row * step, lists.flatten().to_numpy(zero_copy_only=False) + of * step)


def _covered(starts: np.ndarray, length: int, words_in_all: int) -> np.ndarray:
    """For every word, whether one of the runs of ``length`` from ``starts`` on holds it."""
    size = words_in_all + 1
    change = np.bincount(starts, minlength=size) - np.bincount(starts + length, minlength=size)
    return np.cumsum(change)[:words_in_all] > 0


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches):
        row, _, hashes = _anchors_of(words(part.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array(hashes), part.column("id").take(pa.array(row))], ["anchor", "id"])


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches):
        found = words(part.column("text"))
        row, first, hashes = _anchors_of(found)
        shared = first[_listed(part.column("anchors"), row, hashes)]
        row, first, hashes = _runs(found, WINDOW)
        # A window holds an anchor that starts at one of its first PERIOD words.
        before = np.concatenate([[0], np.cumsum(np.bincount(shared, minlength=len(found.start)))])
        here = before[first + PERIOD] > before[first]
        more = _runs(found, WINDOW, _BASES[1])[2][here].astype(np.int16)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[here]), pa.array(more), part.column("id").take(pa.array(row[here]))], ["window", "more", "id"]
        )


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches):
        found = words(part.column("text"))
        row, first, hashes = _runs(found, WINDOW)
        gone = _covered(first[_listed(part.column("windows"), row, hashes)], WINDOW, len(found.start))
        texts, removed = [], []
        for text, a, b in zip(part.column("text").to_pylist(), found.bounds, found.bounds[1:]):
            texts.append(b" ".join(compress(text.encode().split(), ~gone[a:b])).decode())
            removed.append(int(gone[a:b].sum()))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(texts, pa.string()), pa.array(np.diff(found.bounds)), pa.array(removed, pa.int64())],
            ["id", "kept_text", "n_words", "n_removed"],
        )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, kept_text, n_words, n_removed), one per row of ``docs``;
    the words that stay are joined by single spaces.

    A word goes if it lies in a window of 13 words that also occurs in a
    document with a smaller id. Windows are judged on the texts as given. Null
    text has no words. A null id is below all others, and rows that repeat an id
    belong to one document.
    """
    lowest = F.lit(-(2**63))
    texts = docs.select(F.coalesce("doc_id", lowest).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    # Dealt out by hash once, for the counts as well as for the join that follows. As no column is null,
    # both see the very same rows, and Spark reuses them.
    anchors = texts.mapInArrow(_anchors, "anchor long not null, id long not null").repartition("anchor")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    hits = anchors.join(shared.select("anchor"), "anchor").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    windows = texts.join(hits, "id").mapInArrow(_windows, "window long not null, more short not null, id long not null").repartition("window", "more")
    first = windows.groupBy("window", "more").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    gone = windows.join(first, ["window", "more"]).where("id > low").groupBy("id").agg(F.collect_list("window").alias("windows"))
    marked = texts.join(gone, "id", "left").withColumn("windows", F.coalesce("windows", F.array().cast("array<long>")))
    kept = marked.mapInArrow(_without, "id long, kept_text string, n_words long, n_removed long")
    return kept.select(F.nullif("id", lowest).alias("doc_id"), "kept_text", "n_words", "n_removed")
