"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of one orderable type).

    The component is its smallest node.  Links in either direction, repeated
    links and links of a node to itself are fine; rows with a NULL end are
    ignored.  An empty input gives an empty result.

    Each round lets every node pass the smallest node it knows to its larger
    neighbours and then to its smaller ones, which turns components into stars
    in a number of rounds that grows with the logarithm of the graph's size.
    Rounds are checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    state = None
    while True:
        before, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("to").alias("component")).union(
                edges.select("to", "to").distinct())
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        edges = (both.join(least, "node").where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        edges = (edges.join(least, "node")
                 .select(F.explode(F.array(
                     F.struct("node", F.col("least").alias("to")),
                     F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("e"))
                 .select("e.*").where(F.col("node") != F.col("to")).distinct().checkpoint())
