"""Connected components of a link table, for graphs that fit no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.llm.storage import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every node and its larger neighbours to the smallest node that it sees."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _gather(links: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and the node itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
    return moved.union(least).distinct()


def _unsettled(links: DataFrame) -> DataFrame:
    """Nodes that link to several smaller ones, or to one that links further."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or (up = 1 and down = 1)")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with a link to a smaller one.

    ``links`` has two columns of node ids.  Each round rewires links as stars around ever
    smaller nodes, so the number of rounds grows with the logarithm of a component's size
    and no component is ever gathered.  Roots themselves have no row.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = written(links.distinct(), "links")
    while _unsettled(links).take(1):
        links = written(_gather(_to_smallest(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
