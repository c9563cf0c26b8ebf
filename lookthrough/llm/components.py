"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookthrough.llm.common import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest node next to each node ``a``, itself included."""
    return edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do.  Each component
    shrinks to a star around its smallest node in a number of rounds that
    grows with the logarithm of its size.  Each round is stored, so lineage
    stays short; minima combine before the shuffle and are joined back, so a
    node with very many links can be split over tasks.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        outward = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        inward = outward.join(_smallest(outward), "a")
        moved = inward.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(moved.union(inward.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
