"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rewired(edges: DataFrame) -> bool:
    """Whether every component is a star: a node with a link down has no
    other link."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("down")), F.struct(F.col("v").alias("node"), F.lit(0).alias("down")))
    nodes = edges.select(F.inline(ends)).groupBy("node").agg(F.max("down").alias("down"), F.count(F.lit(1)).alias("links"))
    return nodes.where("down = 1 and links > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph whose links are the rows of the
    first two columns of ``links`` (one type, comparable, NULL ends
    ignored). Returns ``(node, component)`` for every node with a link to
    another node; the component is its smallest node.

    Links are rewired towards ever smaller neighbours (alternating large
    and small stars) until each component is one star, which takes a
    number of rounds that grows with the logarithm of the longest chain.
    Every step is a grouped minimum joined back to the links, so a node
    with very many neighbours is reduced on each task before the shuffle
    and its rows can be split by adaptive skew handling. Each round is
    checkpointed to the session's checkpoint folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    while not _rewired(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = small.unionByName(low.select("u", F.col("low").alias("v"))).distinct().checkpoint()
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
