"""Connected components of an undirected graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.session import new_output_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (columns a and b).

    A component's name is its smallest node.  Rounds of two steps hang each node's
    larger, then its smaller neighbours onto its smallest one, until every component
    is a star.  Minima are combined before they are shuffled, so a node with very many
    neighbours is never gathered in one place.
    """
    edges = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while before != (now := _state(edges)):
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, both.where("b > a"))
        edges = _stored(_hang(edges, edges))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _hang(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link every moved neighbour, and the node itself, to the node's smallest neighbour (or itself)."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    links = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return links.where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first())


def _stored(edges: DataFrame) -> DataFrame:
    folder = new_output_dir(edges.sparkSession, "links")
    edges.write.parquet(folder)
    return edges.sparkSession.read.parquet(folder)
