"""Texts as columns and as arrays of words.

A word is a run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True

# Random values for the bytes, so that equal hashes of different words are as rare as 64 bits allow.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, GAP))).cast("long")


def packed(docs: DataFrame, *keys: str) -> DataFrame:
    """All columns of each row as one column ``row`` beside the named ones, so
    that columns added later cannot clash with the table's own."""
    return docs.select(F.struct("*").alias("row"), *[docs[k] for k in keys])


def frequent(rows: DataFrame, key: str, share: float = 1e-4, least: int = 1000) -> DataFrame:
    """Values of ``key`` that fill more than ``share`` of the rows (and at
    least ``least``), with ``parts``, the number of such shares they fill.
    Their parts are under 2 / share however many rows there are, so the result
    may be broadcast."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    limit = counts.select(F.greatest(F.lit(least), F.coalesce(F.ceil(F.sum("n") * share), F.lit(0)))).scalar()
    return counts.withColumn("limit", limit).where("n >= limit").select(key, F.ceil(F.expr("n / limit")).cast("int").alias("parts"))


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``most`` bytes of text, to
    bound the memory of what is computed from them."""
    for batch in batches:
        if batch.num_rows:
            size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            part = size.cumsum() // most
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


class Words(NamedTuple):
    """Words of several texts. Word i is data[start[i]:end[i]]; the words of
    text k are those from bounds[k] up to bounds[k + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        mixed = span_hash(_BYTE_VALUES[self.data], self.start, self.end, 0x9E3779B97F4A7C13)
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def words(texts: pa.Array) -> Words:
    """The words of an array of texts; null has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inner = ~_IS_SPACE[data]
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1]
    last[:-1] &= ~inner[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends with its text
    first[edges] = inner[edges]
    last[edges - 1] = inner[edges - 1]
    start = np.flatnonzero(first)
    return Words(data, start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets))


def span_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes modulo 2**64 of values[start:end], from running sums.
    ``base`` is odd."""
    powers = np.full(len(values) + 1, base, np.uint64)
    inverse = np.full(len(values) + 1, pow(base, -1, 2**64), np.uint64)
    powers[0] = inverse[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(inverse, out=inverse)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=total[1:])
    return (total[end] - total[start]) * inverse[start]
