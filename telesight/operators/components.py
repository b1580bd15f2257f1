"""Connected components of an undirected graph given as links.

Alternates two steps until the links form stars around each component's
smallest node. In the first step every node hands its larger neighbours over
to its smallest neighbour; in the second it does so with its smaller ones.
Paths shrink by a constant factor each round, so a chain of n nodes takes
O(log n) rounds, and nothing but links is ever stored or sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.sources.store import materialize


def _step(links: DataFrame, keep) -> DataFrame:
    """Link the neighbours b of each a for which ``keep`` holds, and a itself,
    to the smallest node among them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    near = links.join(lowest, "a")
    moved = near.where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links``, whose two columns name
    linked nodes; root is the smallest node of the component. Links with a
    null end and links of a node to itself name no component."""
    spark = links.sparkSession
    x, y = (F.col(c) for c in links.columns)
    links = links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()
    links, before = materialize(spark, links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(spark, _step(_step(both, F.col("b") > F.col("a")), F.lit(True)), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
