"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    ``component`` is the smallest node reachable.  Neighbours are re-hung on
    their smallest neighbour, alternately those above a node and those below
    it, until nothing changes; rounds grow with the logarithm of the longest
    path.  Each round is written to the shared checkpoint folder, which cuts
    its lineage.  Self-edges, nulls and repeated edges are allowed; a node
    that has only self-edges doesn't appear.
    """
    links = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("root", "node")).toDF("node", "other")
        lowest = F.least("node", F.min("other").over(Window.partitionBy("node")))
        upward = both.select("node", "other", lowest.alias("root")).where("other > node").select(F.col("other").alias("node"), "root").distinct()
        lowest = F.min("root").over(Window.partitionBy("node"))
        ranked = upward.select("node", "root", lowest.alias("lowest"))
        links = keep(
            ranked.select("node", F.col("lowest").alias("root"))
            .union(ranked.where("root > lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root")))
            .distinct()
        )
        before, state = state, _state(links)
        if state == before:
            break
    return links.select("node", F.col("root").alias("component")).union(
        links.select("root", F.col("root").alias("component")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    """Two numbers that stay the same once the links do."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
