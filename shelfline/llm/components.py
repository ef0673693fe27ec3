"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import staged


def _small_first(edges: DataFrame) -> DataFrame:
    """(node, near) with the smaller id in ``near``, without loops and repeats."""
    return edges.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).where(
        "node <> near"
    ).distinct()


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours, and the node, on the smallest of them."""
    around = edges.union(edges.select("near", "node")) if both_ways else edges
    smallest = around.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("root"))
    hung = around.join(smallest, "node")
    if both_ways:  # only larger neighbours move, which keeps every path
        return hung.where("near > node").select(F.col("near").alias("node"), F.col("root").alias("near"))
    return hung.select(F.explode(F.array("node", "near")).alias("node"), F.col("root").alias("near"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (node, near: bigint); the root is its component's smallest id.

    Alternates two steps: larger neighbours hang themselves on a node's smallest neighbour, then a
    node and its smaller neighbours do.  The number of rounds grows with the logarithm of the longest
    path.  Each round is written to the shared folder; neighbours of a busy node are joined, never
    gathered.  Edges may repeat, loops are ignored, and without edges the result is empty.
    """
    edges, seen = staged(_small_first(edges), "component-edges"), None
    while True:
        edges = staged(
            _small_first(_to_smallest(_small_first(_to_smallest(edges, both_ways=True)), both_ways=False)),
            "component-edges",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select("node", F.col("near").alias("root")).union(edges.select("near", "near").distinct())
