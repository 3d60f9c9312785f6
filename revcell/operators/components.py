"""Connected components of an undirected graph held as DataFrames.

Every round replaces the edges by two kinds of stars.  First, each node hands
its smallest neighbour to its larger neighbours; then each node hands its
smallest neighbour to its other smaller ones.  Both keep the components and
shorten all paths at once, so a chain of n links takes about log n rounds.
The loop ends when a round changes nothing: then every edge leads from a node
to the smallest node of its component.  Each round's edges are written to the
shared folder, and the round before is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcell.sources.storage import Workspace


def _hand_to_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return both.where(F.col("low") > F.col("high")).join(least, "high").select(
        F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct()


def _hand_to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return others.unionByName(least.withColumnRenamed("least", "low")).distinct()


def _digest(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """`nodes` has a column `node`; `edges` has `src`, `dst` (either
    direction is enough).  Returns (node, component) with component = the
    smallest node of the node's component (string order for strings)."""
    work = Workspace(nodes.sparkSession, "components")
    stars = work.save(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())
    before, after = None, _digest(stars)
    while before != after:
        shorter = work.save(_hand_to_smaller(_hand_to_larger(stars)))
        work.drop(stars)
        stars, before, after = shorter, after, _digest(shorter)
    return nodes.select("node").distinct().join(stars.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component"))
