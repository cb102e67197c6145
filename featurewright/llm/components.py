"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.session import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every node that has an edge; ``root`` is the smallest node it reaches.

    Each step links every node's larger neighbours, then its smaller ones, to the smallest
    node in its neighbourhood, until each component is a star around its smallest node. That
    takes about log(nodes) steps. A node with very many edges is only ever aggregated (with
    partial sums before the shuffle) and joined, never gathered.
    """
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    stars = materialize(stars)
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        linked = larger.join(lowest, "u")
        smaller = linked.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        own = lowest.select("u", F.col("low").alias("v"))
        stars = materialize(smaller.unionByName(own).distinct())
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = stars.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
