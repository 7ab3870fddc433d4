"""Connected components of links between long ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import stage


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, which has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.agg(F.max(F.expr("up > 1 OR up = 1 AND down = 1"))).first()[0]


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the smallest id it is linked to, directly or not) of all linked ids.

    Every step replaces links by links to a smaller neighbour, so chains shrink by half and
    hubs never gather their neighbours in one place: minima are combined before the shuffle
    and written, and both sides of the following join are plain tables whose hot keys
    adaptive execution splits.  Each step is written to ``folder``, which cuts lineage.
    """
    edges = stage(links.toDF("u", "v").filter("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), f"{folder}/0")
    step = 0
    while not _are_stars(edges):
        step += 1
        # Larger neighbours of every node are linked to its smallest neighbour (or itself) ...
        lowest = stage(edges.union(edges.select("v", "u")).groupBy("u").agg(F.min("v").alias("m"))
                       .select("u", F.least("u", "m").alias("m")), f"{folder}/{step}-low")
        edges = stage(edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(lowest, "u")
                      .select(F.col("w").alias("u"), F.col("m").alias("v")).distinct(), f"{folder}/{step}-large")
        # ... then every node and its smaller neighbours to the smallest of them.
        lowest = stage(edges.groupBy("u").agg(F.min("v").alias("m")), f"{folder}/{step}-min")
        others = edges.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(lowest.toDF("u", "v").union(others).distinct(), f"{folder}/{step}")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
