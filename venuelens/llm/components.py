"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the least node it sees."""
    both = edges.union(edges.select("root", "node")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("low"))
    return both.where("v > u").join(least.hint("merge"), "u").select(
        F.col("v").alias("node"), F.least("u", "low").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node ties its smaller neighbours, and itself, to the least one."""
    least = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(least.hint("merge"), "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.where("node > root").union(least.select("node", F.col("low").alias("root")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that reaches a smaller one; ``root`` is
    the least node it can reach.  Nodes that are missing are their own root.

    ``links`` has two long columns ``a`` and ``b``.  Large-star and small-star
    steps alternate until nothing changes.  Every step groups with map-side
    minima and merges one row per node, so a hub with very many links never
    gathers in one task, nor the nodes in one process.  Each round is stored on shared storage.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges, state = stored(edges, "links"), None
    while (now := _state(edges)) != state:
        state = now
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "links")
    return edges
