"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); a component is its smallest node.

    Each round links all larger neighbours of a node, then all its smaller
    ones, to the smallest (large and small stars), until nothing changes.
    The number of rounds grows with the logarithm of the graph.

    The smallest neighbours are kept before they are joined, so that Spark can
    split the links of a node that has very many.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).checkpoint()
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct().checkpoint())
        least = large.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        small = large.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.union(least).distinct().checkpoint()
