"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.sinks import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns a, b) reaches.

    Returns (node, component) for every node with an edge to another node.
    Each round hangs a node's larger neighbours on its smallest neighbour,
    then does the same with its smaller ones, until every component is a star
    around its smallest node.  The edges never outnumber the given ones, and
    the rounds grow with the logarithm of the longest path.
    """
    stars = _settle(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = _settle(smaller.union(least).distinct())
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """The edges' count and an order-free digest of them."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def _settle(edges: DataFrame) -> DataFrame:
    """Write ``edges`` to the shared checkpoint folder, so that later rounds don't compute them again."""
    checkpoint_root(edges.sparkSession)
    return edges.checkpoint()
