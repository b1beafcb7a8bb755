"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import saved


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``links`` (a, b).

    Alternates two steps until nothing changes: each node points its larger
    neighbours to its smallest one, then its smaller neighbours and itself.  The
    links shrink towards stars, in about as many rounds as the logarithm of the
    longest path.  Links are only joined and aggregated, never gathered per node.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b"), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (
            both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
        links = saved(
            small.unionByName(nearest.select("a", F.col("m").alias("b"))).distinct(), "links"
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = now
