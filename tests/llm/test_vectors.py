"""Vector search against a full comparison."""

from __future__ import annotations

import numpy as np

from telesight.llm.neighbours import nearest


def test_recall_ties_and_unusable_vectors(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding")
    same = table.where("vec_id = 7").selectExpr("explode(sequence(1000L, 1009L)) vec_id", "embedding")
    odd = spark.createDataFrame([(2000, None), (2001, [0.0] * 64), (2002, [float("nan")] * 64), (None, [1.0] * 64)], table.schema)
    vectors = table.union(same).union(odd)
    found = nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 7")).toPandas()
    assert found[found["query_id"] == 7].sort_values("rank")["vec_id"].tolist() == [1000, 1001, 1002, 1003, 1004]
    assert not found["vec_id"].isin([2000, 2001, 2002]).any() and not (found["query_id"] == 2000).any()

    rows = table.union(same).toPandas()
    ids, unit = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = []
    for query, own in found.groupby("query_id"):
        scores = np.where(ids == query, -9, np.round(unit @ unit[ids == query][0], 12))
        hits += np.isin(ids[np.lexsort((ids, -scores))[:5]], own["vec_id"]).tolist()
    assert np.mean(hits) >= 0.9
