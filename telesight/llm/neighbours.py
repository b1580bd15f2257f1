"""Nearest vectors by cosine, found through stable projections.

Vectors are scaled to length 1 and projected to a few dimensions with normal
random weights. Each block of vectors is indexed by a kd-tree of its
projections. For a query its leaves are visited in order of their projected
distance, and the vectors in them are compared in full.

The square of a projected distance, divided by that of the true one, follows a
chi-square distribution. The search stops when a vector as near as the k-th
best so far would have shown up by now with the probability CONFIDENCE.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8  # even, which gives the chi-square distribution a closed form
CONFIDENCE = 0.95
LEAF = 64
BLOCK_ROWS = 50_000  # vectors in a block
QUERY_ROWS = 20_000  # queries that are held against a block at a time


def chi_square(x: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Its distribution function for an even number of dimensions."""
    half = np.minimum(x / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**k / factorial(k) for k in range(dimensions // 2))


def leaves_of(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves the widest dimension."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def cosine(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Summed alike for every row, so equal vectors get equal scores."""
    return (vectors * query).sum(axis=1) / np.sqrt((vectors * vectors).sum(axis=1) * (query * query).sum())


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest found for each query among ``vectors``, apart from itself."""
    # Of equal vectors only those with the k + 1 smallest ids can be among the nearest.
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    copies = pd.Series([v.tobytes() for v in vectors])
    few = (copies.groupby(copies).cumcount() <= k).to_numpy()
    ids, vectors = ids[few], vectors[few]

    unit = lambda v: v / np.sqrt((v * v).sum(axis=1, keepdims=True))
    weights = np.random.default_rng(11).standard_normal((vectors.shape[1], DIMENSIONS))
    points, targets = unit(vectors) @ weights, unit(queries) @ weights
    leaves = leaves_of(points)
    low = np.array([points[rows].min(axis=0) for rows in leaves])
    high = np.array([points[rows].max(axis=0) for rows in leaves])
    step = 4  # leaves to visit between two tests

    out = []
    for query_id, query, target in zip(query_ids, queries, targets):
        away = (np.maximum(np.maximum(low - target, target - high), 0) ** 2).sum(axis=1)
        near = np.argsort(away, kind="stable")
        best_ids, best = np.zeros(0, ids.dtype), np.zeros(0)
        for at in range(0, len(near), step):
            if len(best) == k:
                apart = max(2 - 2 * best[-1], 1e-12)
                if chi_square(away[near[at]] / apart) >= CONFIDENCE:
                    break
            rows = np.concatenate([leaves[j] for j in near[at : at + step]])
            rows = rows[ids[rows] != query_id]
            best_ids, best = np.append(best_ids, ids[rows]), np.append(best, cosine(vectors[rows], query))
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Rows (query_id, rank, vec_id, score) with the k nearest found for each
    query, by cosine and then by smaller vec_id.

    Both tables have columns ``vec_id`` and ``embedding``. A vector is no
    neighbour of the query with its own id. Rows with a null id, and vectors
    that are null, zero or not finite throughout take no part. Of rows that
    repeat an id one stays. All vectors have the same length.

    Vectors are dealt into blocks of bounded size, queries into groups, and each
    block meets each group once.
    """

    def usable(rows: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        some = F.exists(values, lambda x: x != 0)
        rows = rows.where("vec_id is not null and embedding is not null").where(whole & some)
        return rows.select("vec_id", values.alias("embedding")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    groups = -(-queries.count() // QUERY_ROWS) or 1
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = usable(vectors).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("group", all_of(groups))
    asked = usable(queries).withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", all_of(blocks))

    def meet(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if not len(mine) or not len(theirs):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(
            mine["vec_id"].to_numpy(), np.stack(mine["embedding"]), theirs["vec_id"].to_numpy(), np.stack(theirs["embedding"]), k
        )

    found = data.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
    found = found.applyInPandas(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
