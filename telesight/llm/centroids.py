"""Clusters of vectors around centroids, in whole numbers throughout.

Every component becomes the integer below 64 times its value, so that sums,
means and squared distances are exact and a run can be repeated to the digit.

The nearest centroid of a vector is found with sorted lists, one per dimension,
that hold the centroids by their value there. Each list is walked outward from
the vector's own value. A centroid is compared in full when a list first shows
it. One that no list has shown lies, in every dimension, at least as far off as
the last one seen there; so the search ends when the squares of those gaps add
up to more than the best distance.

What travels is bounded by the number of centroids: Spark sums the vectors of
each cluster, and only these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.sources.store import materialize

SCALE = 64
LIMIT = 2**27  # scaled components from here on could make a squared distance too large for 64 bits
STEP = 2048  # vectors that are searched together, which bounds memory


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector, the
    smaller number where two are as near."""
    k, size = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(size)

    right = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dims], axis=1)  # next entry above
    left = right - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), k)
    seen = np.zeros((len(vectors), k), bool)
    open_rows = np.arange(len(vectors))
    for _ in range(k):  # by then every list has been walked to its ends
        own, a, b = vectors[open_rows], left[open_rows], right[open_rows]
        below = np.where(a >= 0, own - lists[np.maximum(a, 0), dims], np.iinfo(np.int32).max)
        above = np.where(b < k, lists[np.minimum(b, k - 1), dims] - own, np.iinfo(np.int32).max)
        down = below <= above
        shown = order[np.where(down, a, b), dims]
        left[open_rows], right[open_rows] = a - down, b + ~down

        new = np.zeros((len(open_rows), k), bool)
        new[np.arange(len(open_rows))[:, None], shown] = True
        new &= ~seen[open_rows]
        seen[open_rows] |= new
        for c in np.flatnonzero(new.any(axis=0)):
            rows = open_rows[new[:, c]]
            distance = ((vectors[rows] - centroids[c]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (c < number[rows]))
            best[rows[closer]], number[rows[closer]] = distance[closer], c
        gaps = np.minimum(below, above)
        open_rows = open_rows[(gaps * gaps).sum(axis=1) <= best[open_rows]]
        if not len(open_rows):
            break
    return number, best


def _searched(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Runs of ids and vectors with what was found for them."""
    for batch in batches:
        for at in range(0, batch.num_rows, STEP):
            part = batch.slice(at, STEP)
            vectors = part.column("cells").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(part.num_rows, -1)
            yield part.column("vec_id"), vectors, *nearest_centroids(vectors, centroids)


def _moved(data: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each has moved to the mean of its vectors, rounded
    down; one without vectors stays."""

    def add_up(batches):
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, vectors, number, _ in _searched(batches, centroids):
            np.add.at(sums, number, vectors)
            counts += np.bincount(number, minlength=len(centroids))
        columns = [pa.array(np.arange(len(counts))), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    parts = data.mapInArrow(add_up, "cluster long, n long, sums array<long>").where("n > 0")
    each = parts.select("cluster", "n", F.posexplode("sums").alias("dim", "value"))
    moved = centroids.copy()
    for row in each.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).collect():
        moved[row["cluster"], row["dim"]] = row["value"] // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, seed: int = 1) -> DataFrame:
    """Rows (vec_id, cluster, distance, cluster_inertia, inertia, centroid), one
    for each row of ``vectors`` (columns ``vec_id`` and ``embedding``) that
    takes part.

    The first centroids are the ``k`` vectors whose ids, behind the seed, have
    the smallest SHA-256 digests. In each round every vector joins its nearest
    centroid and the centroids move to the means of their vectors. ``distance``
    is squared; the inertias are its sums over the cluster and over all.

    Vectors of another length than ``size``, null ones and those with
    components that are null, not finite or beyond two million take no part.
    Rows that repeat an id count each; a null id is not a first centroid unless
    there are too few others. Fewer than ``k`` vectors make fewer clusters, and
    none give no rows.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT / SCALE))
    cells = F.transform(values, lambda x: F.floor(x * SCALE).cast("int"))
    data = vectors.where(F.size("embedding") == size).where(whole).select("vec_id", cells.alias("cells"))
    data = materialize(spark, data, "vectors")

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = data.orderBy(drawn.asc_nulls_last(), "cells").limit(k).collect()
    centroids = np.array([row["cells"] for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds):
        centroids = _moved(data, centroids)

    def place(batches):
        for ids, _, number, distance in _searched(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = data.schema["vec_id"].dataType.simpleString()
    placed = materialize(spark, data.mapInArrow(place, f"vec_id {id_type}, cluster int, distance long"), "placed")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return placed.join(F.broadcast(clusters), "cluster").select(  # at most k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
