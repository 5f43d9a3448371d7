"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomrec.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Nodes of ``edges`` (``a, b``, both long) and the least node that each can reach: ``id, component``.

    Every round links the larger neighbours of each node to its least neighbour, then the smaller
    ones, until all edges lead from a node to the least of its component. Paths shrink by half a
    round, so few rounds suffice. Each round is written to the shared checkpoint folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select("v", "m").union(least.select("u", "m"))
        edges = materialize(small.toDF("a", "b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
