"""Connected components of a large graph, by contracting stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import shared_root


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just one, which has no smaller neighbour itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("below")))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return nodes.where("below > 1 or (below = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node with a link.

    ``links`` has columns ``a`` and ``b`` in any order, repeated or not. In each
    round every node hands its larger neighbours to its smallest one, then its
    smaller neighbours, until each component is a star around its smallest node.
    Nothing but one answer a round reaches the driver.
    """
    shared_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges = smaller.where("a <> b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
