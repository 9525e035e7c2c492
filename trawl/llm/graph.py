"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.session import brief_shuffles


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every node that has one in column ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), named by the smallest node reachable.

    Each step ties a node's neighbours to the smallest one around it, first the larger neighbours,
    then the smaller ones, which ends in one star per component after a few steps. Work per step
    grows with the number of links, and a node with very many of them is spread over tasks. Steps
    are written to the checkpoint folder, which has to be set.
    """
    with brief_shuffles(links.sparkSession):
        links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        links, before = links.checkpoint(), None
        while True:
            both = links.union(links.select("b", "a"))
            least = _nearest(both).select("a", F.least("a", "least").alias("least"))
            large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            least = _nearest(large)
            small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            links = small.union(least.select("a", "least")).distinct().checkpoint()
            sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if sums == before:
                break
            before = sums
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
