"""Quality of documents by an additive model with pairwise interactions.

The model is a sum of lookup tables: one for each feature of a text and one for
each of some pairs of features. They are learned by boosting: round after
round, every table in turn is given a shallow tree over its own feature or pair.
Scoring a text adds up the entries of its bins. The features describe form:
kinds of characters, lengths of words and lines, and repetition.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.llm.boosting import MAX_BINS, bin_edges, grow, log_odds, logistic, to_bins, value
from telesight.llm.text import packed

SAMPLE_ROWS = 20_000  # labelled documents that the model learns from
ROUNDS = 150
PAIRS = 8
RATE = 0.2
THRESHOLD = 0.7
HELD_OUT = 2  # remainder by 4 of the checksum of the ids that are kept from learning

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "stop": b".,;:", "mark": b"!?", "symbol": b"#$%&*+/<=>@\\^_`{|}~[]", "line": b"\n", "other": bytes(range(128, 256)),
}
_KIND_OF = np.stack([np.isin(np.arange(256), list(v)) for v in _KINDS.values()], axis=1).astype(np.float64)
FEATURES = (*_KINDS, "log_words", "word_chars", "new_words", "same_next", "new_lines", "first_upper", "commonest")


def features_of(text: str | None) -> list[float]:
    """The FEATURES of a text; of an empty one, zeros."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KIND_OF / len(data)
    lines = data.split(b"\n")
    seen: dict[bytes, int] = {}
    for w in words:
        seen[w] = seen.get(w, 0) + 1
    n = len(words)
    return [
        *kinds, np.log(n), len(data) / n, len(seen) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines), sum(w[:1].isupper() for w in words) / n, max(seen.values()) / n,
    ]


@dataclass
class QualityModel:
    """Lookup tables over bins of features. Without tables it scores ``base``."""

    base: float = 20.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[tuple[tuple[int, ...], np.ndarray]] = field(default_factory=list)

    def score(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.base)
        if self.tables:
            bins = to_bins(values, self.edges)
            for features, table in self.tables:
                total += table[tuple(bins[:, j] for j in features)]
        return logistic(total)


def fit(values: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn from features and 0/1 labels. Without labels of both kinds the
    model gives all texts the score of the only kind, or 1."""
    if len(set(labels.tolist())) < 2:
        return QualityModel(base=-20.0 if 0 in labels else 20.0)
    model = QualityModel(base=log_odds(labels), edges=bin_edges(values))
    bins = to_bins(values, model.edges)
    total = np.full(len(labels), model.base)

    def boost(terms: list[tuple[int, ...]]) -> None:
        nonlocal total
        tables = [np.zeros((MAX_BINS,) * len(t)) for t in terms]
        grids = [np.indices(t.shape).reshape(t.ndim, -1).T for t in tables]
        for _ in range(ROUNDS):
            for term, table, grid in zip(terms, tables, grids):
                p = logistic(total)
                own = bins[:, term]
                tree = grow(own, labels - p, p * (1 - p), range(len(term)), depth=2)
                table += RATE * value(tree, grid).reshape(table.shape)
                total = total + RATE * value(tree, own)
        model.tables += zip(terms, tables)

    boost([(j,) for j in range(values.shape[1])])
    p = logistic(total)

    def gain(pair: tuple[int, int]) -> float:  # how much of what is left a tree over the pair explains
        fitted = value(grow(bins[:, pair], labels - p, p * (1 - p), (0, 1), depth=2), bins[:, pair])
        return float(((labels - p) * fitted).sum())

    boost(sorted(combinations(range(values.shape[1]), 2), key=gain, reverse=True)[:PAIRS])
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to at most SAMPLE_ROWS labelled documents, drawn by a hash
    of their ids from those that are not held out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    sample = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_ROWS)

    @F.pandas_udf("array<double>")
    def measure(text: pd.Series) -> pd.Series:
        return pd.Series([features_of(t) for t in text])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", measure("text").alias("values"))
    rows = rows.toPandas().sort_values(["doc_id", "quality"])
    values = np.array(rows["values"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(values, rows["quality"].to_numpy(float))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1, higher for better texts. Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features_of(t) for t in texts], float).reshape(len(texts), len(FEATURES))))

    return score(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the rows whose text scores ``threshold`` or more."""
    rows = packed(docs)
    return rows.where(quality_score(train(docs, labels), F.col("row.text")) >= threshold).select("row.*")
