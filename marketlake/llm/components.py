"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is the
    smallest node that can be reached.

    Each round points every node at the smallest node next to it and links its
    neighbours to that one instead, so chains halve and each component ends as a
    star. Rounds grow with the logarithm of the longest chain; every round is
    written to the shared checkpoint folder.
    """
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    before = None
    while True:
        # neighbours of every node move to its smallest neighbour ...
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = both.filter("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
        up = cut_lineage(up.distinct())
        # ... then every node and its smaller neighbours move to the smallest of them
        root = up.groupBy("b").agg(F.min("a").alias("m"))
        down = up.join(root, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        edges = cut_lineage(down.filter("a < b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct())
