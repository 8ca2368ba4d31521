"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changerisk.config import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least)


def component_roots(links: DataFrame) -> DataFrame:
    """From links ``a``, ``b`` to rows ``a``, ``root``: the least node ``a`` can reach.

    A root itself has no row. Links may repeat and point either way; self-links are
    ignored. Nodes are hooked to ever smaller ones until every link points to a root,
    which takes about as many rounds as the logarithm of the longest path. No node's
    neighbours are gathered in one place.
    """
    ends = links.where("a <> b")
    links = materialize(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("a", F.col("b").alias("root"))
        before = state
        links = materialize(_small_star(_large_star(links).distinct()).distinct())
