"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwave.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of the links ``a``-``b``.

    Large-star and small-star steps rewire the links towards the smallest known
    neighbour until each component is a star; the number of steps grows with the
    logarithm of the component's size.  Each step writes its links, and every join has
    a stored side, so that adaptive execution can split a node with many links.
    Nulls and links of a node with itself are ignored.
    """
    def toward_smallest(edges):
        """Connect the neighbours of each node u to the smallest of them and u."""
        least = stored(edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")), "star-centres")
        return edges.join(least, "u")

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stored(toward_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
                       "links")
        small = toward_smallest(large)
        edges = stored(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(small.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    centres = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        centres.select(F.col("v").alias("node"), F.col("v").alias("component")))
