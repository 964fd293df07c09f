"""Connected components of a graph given as an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources import store


def _pull(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node among them (one star step)."""
    lowest = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    near = edges.join(lowest.withColumnRenamed("u", "__u"), F.col("u") == F.col("__u"))
    if smaller_only:
        linked = near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            lowest.select("u", F.col("m").alias("v")))
    else:
        linked = near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of the component of every node that has an edge: (node, component).

    ``edges`` has two bigint columns, the ends of each edge. Alternating star steps (first towards the smallest
    of all neighbours, then of the smaller ones) turn each component into a star around its smallest node in a
    logarithmic number of rounds, and never hold more rows than there are edges and nodes.
    """
    a, b = edges.columns
    stars = store(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "stars")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        outer = _pull(both, smaller_only=False)
        stars = store(_pull(outer, smaller_only=True), "stars")
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
