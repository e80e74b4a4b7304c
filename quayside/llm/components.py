"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours over to its smallest neighbour, then its smaller ones. Smallest
    neighbours are found by a pre-aggregated minimum and joined back, so a node
    with very many links is never gathered in one task, and the number of
    steps grows with the logarithm of the longest path.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs, "links"), None
    while before != (before := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smaller = larger.join(_smallest(larger), "a")
        smaller = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        kept = _smallest(larger).select("a", F.col("least").alias("b"))
        pairs = stored(kept.unionByName(smaller).distinct(), "links")
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
