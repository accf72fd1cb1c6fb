"""Connected components of a link table that never leaves the cluster.

Alternating star contraction: in turn, every node hands its larger neighbours, then its
smaller ones, to the smallest node it knows. The links end as stars around the smallest node
of each component, after a number of rounds that grows with the logarithm of the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _contracted(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    large = (
        both.join(least, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
        .distinct()
    )
    least = large.groupBy("node").agg(F.min("low").alias("least"))
    small = large.join(least, "node").where(F.col("low") != F.col("least"))
    return (
        small.select(F.col("low").alias("node"), F.col("least").alias("low"))
        .unionByName(least.withColumnRenamed("least", "low"))
        .distinct()
    )


def components(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all linked nodes but the smallest."""
    links = pairs.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")
    )
    links, seen = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.withColumnRenamed("low", "component")
        links, seen = _contracted(links).checkpoint(), state
