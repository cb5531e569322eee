"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.batches import settle


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _relink(neighbours: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of every node to the smallest among them and the node."""
    least = neighbours.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    linked = neighbours.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("least").alias("v"))
    own = least.select("u", F.col("least").alias("v"))
    return linked.union(own).where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``u``-``v`` edges but the smallest.

    Alternates between linking each node's larger and its smaller neighbours to the
    smallest one, which turns every component into a star after a few rounds.  Each
    step aggregates minima and joins them back; no node's neighbours are gathered.
    """
    stars, before = settle(edges.where("u <> v").distinct()), None
    while True:
        large = _relink(_both_ways(stars), "v > u")
        small = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        stars = settle(_relink(small, "true"))
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
