"""Connected components of a graph given as edges, without gathering any of it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landalloc.runtime import materialize_observed

def written(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The edges as a written table, with their number and a digest."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return materialize_observed(edges, "links", F.count(F.lit(1)).alias("n"), digest.alias("digest"))


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to the smallest of them."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    side = both.where("b > a" if larger else "b < a")
    linked = side.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        linked = linked.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of edges ``a``, ``b``.

    Stars of larger and smaller neighbours take turns until nothing changes; then every node
    is linked to the smallest of its component. Nodes without an edge to another are left out.
    """
    current, before = written(edges.select("a", "b").where("a <> b").distinct())
    while before["n"]:
        current, after = written(star(star(current, True), False))
        if after == before:
            break
        before = after
    return current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).unionByName(
        current.select(F.least("a", "b").alias("node"), F.least("a", "b").alias("component"))
    ).distinct()
