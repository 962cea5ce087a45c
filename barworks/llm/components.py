"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.ordering import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node with an edge.

    ``edges`` has two columns of comparable ids. Each step hooks all neighbours of
    a node to the smallest of them, first the larger ones, then the smaller ones,
    until only stars are left. The steps grow with the logarithm of the longest path.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    links, before = staged(links.distinct(), "components"), None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()) != before:
        before = state
        both = links.union(links.select("component", "node")).toDF("node", "next")
        lowest = both.groupBy("node").agg(F.min("next").alias("low"))
        outward = (
            both.join(lowest, "node").where("next > node").select(F.col("next").alias("node"), F.least("node", "low").alias("component"))
        ).distinct()
        lowest = outward.groupBy("node").agg(F.min("component").alias("low"))
        inward = outward.join(lowest, "node").select(F.explode(F.array("node", "component")).alias("node"), F.col("low").alias("component"))
        links = staged(inward.where("node != component").distinct(), "components")
    return links.union(links.select("component", "component").distinct())
