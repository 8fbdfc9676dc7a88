"""Connected components of links between rows, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.checkpoints import checkpointed


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger neighbours, or else its smaller ones and itself,
    to the smallest node next to it.  ``edges`` lead from ``a`` to ``b < a``."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
    moved = edges.join(hubs, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct()
    return moved.where("b > hub").select(F.col("b").alias("a"), F.col("hub").alias("b")).unionByName(
        hubs.select("a", F.col("hub").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a, b``): the
    smallest node that links lead to.

    Stars around smallest nodes merge until no link changes, which takes
    logarithmic rounds.  Each round is kept as a checkpoint."""
    edges = checkpointed(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = checkpointed(_stars(_stars(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
