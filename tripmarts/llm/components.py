"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts.llm.storage import Scratch


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """For each node at `a`, the least of itself and its neighbours; hot nodes collapse before the shuffle."""
    return edges.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("low"))


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b), the component being its least node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its least
    neighbour, then its smaller ones. Each halves the distance to the least node, so the number of
    turns grows with the logarithm of the graph, and no step adds edges. Nodes must not be NULL.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least_neighbours(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = _least_neighbours(larger)
        edges = scratch.keep("components", larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("e")).select("e.*").where("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
