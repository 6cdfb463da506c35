"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: long) to the smallest node it reaches.

    Returns one row (node, component) per node that has an edge. Self-loops,
    repeated edges and edges with a null end are ignored.

    Each round merges every node into the neighbour that comes first in a
    random order drawn anew for the round, which shrinks any graph, long
    chains included, by a constant factor. A node with very many edges is
    combined map-side; no task or driver holds a component.
    """
    left = stored(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    merged = None
    turn = 0
    while not left.isEmpty():
        turn += 1
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), c.alias("node"))
        first = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("other"))
        into = stored(
            first.select(F.col("a").alias("node"), F.least(order(F.col("a")), "other")["node"].alias("into")),
            "merges",
        )
        heads = into.select(F.col("node").alias("a"), F.col("into").alias("x"))
        tails = into.select(F.col("node").alias("b"), F.col("into").alias("y"))
        left = stored(
            left.join(heads, "a").join(tails, "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .filter("a <> b").distinct(),
            "edges",
        )
        if merged is None:
            merged = into
        else:
            step = into.select(F.col("node").alias("into"), F.col("into").alias("next"))
            merged = merged.join(step, "into", "left").select("node", F.coalesce("next", "into").alias("into"))
    if merged is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    merged = stored(merged, "merged")
    smallest = merged.groupBy("into").agg(F.min("node").alias("component"))
    return merged.join(smallest, "into").select("node", "component")
