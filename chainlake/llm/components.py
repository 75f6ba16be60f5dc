"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to.

    ``edges`` has columns ``a`` and ``b`` of one ordered type. Each round links
    every node's larger neighbours, then its smaller ones, to the smallest of
    them. Stars remain, after a number of rounds that grows with the logarithm
    of the longest path. Every round is checkpointed.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _star(both, F.col("b") > F.col("a"))
        links = _star(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), F.lit(True)).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _star(links: DataFrame, moved) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that are ``moved``, and ``a`` itself, to the smallest of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved_links = links.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved_links.unionByName(least.select("a", F.col("low").alias("b"))).where("a != b")
