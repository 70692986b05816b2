"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.llm.stored import stored


def _to_least_neighbour(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least of them, or to the node itself if less."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    kept = moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return kept.unionByName(least.select("a", F.col("least").alias("b")))


def least_members(edges: DataFrame) -> DataFrame:
    """``a, b`` for every node ``a`` of the edges ``a, b`` with the least node ``b`` that it reaches.

    The least node itself has no row. Edges are rewired in turns, from a node's larger
    neighbours and from its smaller ones to the least, until all are stars. The number of
    turns grows with the logarithm of the longest chain; edges never outnumber the first
    ones, and each turn is written to the shared folder.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least_neighbour(both, larger_only=True).distinct()
        edges = stored(_to_least_neighbour(large.where("a > b"), larger_only=False).where("a != b").distinct(), "links")
