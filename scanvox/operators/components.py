"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanvox.sinks.workspace import Workspace


def connected_components(space: Workspace, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; a component is its smallest node.

    ``edges`` has two columns of one type, which may be a struct.  Alternates between linking the larger
    neighbours of each node and linking the smaller ones to the smallest
    neighbour until nothing changes, which takes few passes even for long
    chains; minima are combined before they are shuffled, so hubs are cheap.
    """
    a, b = edges.columns
    stars = space.keep(edges.where(F.col(a) != F.col(b))
                       .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())

    seen = state(stars)
    while seen[0]:
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        larger = (both.where("to > node").join(least, "node")
                  .select(F.col("to").alias("node"), F.col("least").alias("to")).where("node != to").distinct())
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        stars = space.keep(larger.join(least, "node")
                           .select(F.explode(F.array(F.struct("node", F.col("least").alias("to")),
                                                     F.struct(F.col("to").alias("node"), F.col("least").alias("to"))))
                                   .alias("edge"))
                           .select("edge.*").where("node != to").distinct())
        now = state(stars)
        if now == seen:
            break
        seen = now
    return stars.select("node", F.col("to").alias("component")).union(
        stars.select("to", "to").distinct())
