"""Connected components of a large graph of integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has columns ``a`` and ``b``.  Every round first hangs the larger neighbours
    of each node, then the node itself and its smaller ones, on the smallest node around;
    the number of rounds grows with the logarithm of the graph.  Nodes are joined to one
    number each, so no neighbourhood is ever collected.
    """
    pairs = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, before = saved(pairs.distinct(), "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct())
        before = state
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
            "node", F.least("node", "m").alias("m"))
        large = (both.join(least, F.col("a") == F.col("node")).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = saved(large.filter("a != b"), "large-stars")
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        small = (large.join(least, F.col("a") == F.col("node")).filter("b != m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        pairs = saved(small.union(least.select("node", "m")).distinct(), "small-stars")
