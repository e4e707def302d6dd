"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (a, b); the component is its smallest node.

    Each pass hangs the larger neighbours of every node on its smallest one,
    then does the same among the smaller neighbours, so that a component
    shrinks to a star in a logarithmic number of passes. Every pass is written
    to the shared folder, and joins are merged by tasks, so that no links
    gather on the Spark driver. Links of a node to itself and repeated links do no
    harm; nodes without links do not appear.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(least).where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
