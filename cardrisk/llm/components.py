"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import saved


def _to_lowest(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie each node's neighbours (those above it, or it and those below) to the lowest node it knows."""
    pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if upward:
        pairs = pairs.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    lowest = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    moved = pairs.join(lowest, "node")
    if upward:
        return moved.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return moved.select(F.col("other").alias("a"), F.col("low").alias("b")).unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """The lowest node that each node of ``edges(a, b)`` can reach, as ``(node, component)``.

    Alternates between tying higher and lower neighbours to the lowest known
    node until nothing moves; paths shorten by half or more each time, so long
    chains need few passes and no node's neighbours meet in one task.  Edges
    may repeat, point either way or join a node to itself.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        up = _to_lowest(edges, upward=True).where("a > b").distinct()
        edges = saved(_to_lowest(up, upward=False).where("a > b").distinct(), "edges")
