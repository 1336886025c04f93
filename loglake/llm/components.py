"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of
    a node to itself don't matter, and rows with a null are passed over.  The
    links are rewired towards smaller neighbours in turns until every node
    points at its component.  A turn is a grouping and a join, so no component
    is gathered anywhere.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = None
    while (now := state(links)) != before:
        before = now
        # Larger neighbours of a node move to its smallest neighbour ...
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("least"))
        links = both.join(least, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # ... then smaller neighbours do, and the node itself.
        links = links.distinct().checkpoint()
        least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        moved = links.join(least, F.col("a") == F.col("node")).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = moved.union(least.select("node", "least")).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
