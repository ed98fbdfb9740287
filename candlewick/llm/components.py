"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node that a link joins to a smaller one.

    links has two columns of one type; order, repeats and links of a node to
    itself don't matter.  Every round points the neighbours of each node at
    the smallest of them, first the larger neighbours and then the smaller
    ones, until nothing changes.  Rounds grow with the logarithm of a
    component's length, and each is stored in the checkpoint folder.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    edges, before = pairs.distinct().checkpoint(), None
    while True:
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = small.union(least).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == before:
            return edges
        before = now
