"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.llm.documents import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``links`` (a, b).

    Each round first ties all neighbours of a node to the smallest among them,
    then does the same from the larger side, which halves distances; it ends
    when a round changes nothing.  A node with very many links is first reduced
    to the minimum of its neighbours map-side.
    """
    both = lambda df: df.unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        near = both(links)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        # neighbours larger than a node now point at the smallest node around it
        large = near.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("top").alias("b"))
        large = large.distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("top"))
        small = (large.join(lower, "a").where(F.col("b") != F.col("top")).select(F.col("b").alias("a"), F.col("top").alias("b"))
                 .unionByName(lower.select("a", F.col("top").alias("b"))).distinct())
        after = stored(small, "links")
        unsettled = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").limit(1).count()
        links = after
        if not unsettled:
            found = links.groupBy("a").agg(F.min("b").alias("b"), F.count("*").alias("n"))
            if not found.where("n > 1").limit(1).count():
                tops = found.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
                return found.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
