"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscore.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node it is linked to.

    Returns ``(node, root)`` for all nodes but the roots themselves.  Each
    pass points the larger neighbours of a node, then its smaller ones, at the
    smallest neighbour, so that chains shorten by a constant factor; the edges
    are written to the shared checkpoint folder after each pass.  Loops and
    repeated edges have no effect; an empty table gives an empty result.
    """
    links = saved(_pointing_down(edges.select("a", "b")))
    before = _digest(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        nearest = nearest.select("a", F.least("a", "least").alias("least"))
        wide = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = _pointing_down(wide)
        lowest = wide.groupBy("a").agg(F.min("b").alias("least"))
        links = saved(_pointing_down(
            wide.join(lowest, "a").select(F.explode(F.array(
                F.struct(F.col("a"), F.col("least").alias("b")),
                F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")))
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _pointing_down(edges: DataFrame) -> DataFrame:
    return (edges.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
