"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycell.llm.shared import discard, saved


def _to_least(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Replace each edge (u, v) by one from v to the least neighbour of u, u itself included."""
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).filter("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for each node but the roots.

    ``edges`` has BIGINT columns ``u`` and ``v``; loops and repeated edges do no harm. Each round
    hangs the larger neighbours of a node under its least one, then the smaller ones (alternating
    large-star and small-star), until every tree is a star. Minima are taken before the shuffle,
    and the joins can split a hub with many edges between tasks.
    """
    spark = edges.sparkSession
    edges, path = saved(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")).first()
        if state == before or not state["n"]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both.filter("v > u"), both)
        small = _to_least(large, large)
        old, (edges, path) = path, saved(small, "edges")
        discard(spark, old)
