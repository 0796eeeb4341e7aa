"""Connected components of very large graphs of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    ``links`` has two columns of equal type; direction, repetition and loops do
    not matter.  Each round hangs every node's neighbours under the smallest of
    them, alternately for larger and for smaller neighbours, until only stars
    are left; the number of rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                  .distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("low"))
        # A node and all its smaller neighbours go under the smallest of these.
        smaller = (larger.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
                   .where("u != v").distinct())
        edges = stored(smaller, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = now
