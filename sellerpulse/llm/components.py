"""Connected components of a graph given as pairs of node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has two bigint columns, one row per link; direction, repeated
    links and links of a node to itself don't matter. Returns ``node``,
    ``component`` for every node with a link to another; an empty table gives
    an empty result.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    links shrink to stars around each component's smallest node in a number of
    steps that grows with the logarithm of the longest path. Minima are
    combined before each shuffle, so a node with very many links costs no more
    than the links themselves.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .where("node != component").distinct())
    before = None
    while True:
        edges = written(edges, "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")),
                          F.sum(F.col("component").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges
        before = state
        edges = _join_lower(_join_upper(edges))


def _join_upper(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node among its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    lowest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("lowest"))
    upper = edges.select(F.col("component").alias("node"), F.col("node").alias("upper"))
    return (upper.join(lowest, "node")
            .select(F.col("upper").alias("node"), F.col("lowest").alias("component")).distinct())


def _join_lower(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    moved = (edges.join(lowest, "node").where("component != lowest")
             .select(F.col("component").alias("node"), F.col("lowest").alias("component")))
    return moved.unionByName(lowest.withColumnRenamed("lowest", "component")).distinct()
