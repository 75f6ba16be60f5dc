"""Table maintenance: resync requests, validation reset and range cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.kinds import data_kind, kinds_cleaning
from chainlake.operators.ranges import mark_in_ranges, match_ranges


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Adds ``data_kind`` (canonical or null), ``reversed`` and ``valid``."""
    reversed_ = F.col("start_height") > F.col("stop_height")
    return requests.withColumn("data_kind", data_kind(F.col("kind"))) \
        .withColumn("reversed", reversed_) \
        .withColumn("valid", F.col("data_kind").isNotNull() & ~reversed_)


def reset_validation(header_index: DataFrame, requests: DataFrame) -> DataFrame:
    """``times_validated`` set to 0 for headers inside any request with
    ``reset_validation`` and ``start <= stop`` (any kind); nothing else changes."""
    ranges = requests.where(F.col("reset_validation") & (F.col("start_height") <= F.col("stop_height")))
    marked = mark_in_ranges(header_index, ranges, "_reset")
    return marked.withColumn("times_validated", F.when(F.col("_reset"), F.lit(0))
                             .otherwise(F.col("times_validated")).cast("int")).drop("_reset")


def clean_requests(requests: DataFrame) -> DataFrame:
    """Requests that clean: ``clear_old``, ``start <= stop`` and a known kind."""
    r = resolve_requests(requests)
    return r.where(F.col("clear_old") & F.col("valid"))


def ignored_requests(requests: DataFrame) -> DataFrame:
    """Requests that ask to clean but are skipped (reversed range or unknown kind)."""
    r = resolve_requests(requests)
    return r.where(F.col("clear_old") & ~F.col("valid"))


REFERRING = ["headers", "uncles", "transactions", "receipts", "state", "storage"]  # tables whose rows have a blob each


def cleaned_references(references: DataFrame, cleaning: DataFrame, how: str = "left_semi") -> DataFrame:
    """References to blobs (``kind``, ``block_number``, ``blob_key``) from index
    rows that cleaning removes, or with ``how="left_anti"`` from all others."""
    parts = [match_ranges(references.where(F.col("kind") == kind), cleaning.where(F.col("data_kind").isin(kinds_cleaning(kind))), how=how)
             for kind in REFERRING]
    # Code belongs to no index row, so its references are never removed.
    return reduce(DataFrame.unionByName, parts + ([references.where(~F.col("kind").isin(REFERRING))] if how == "left_anti" else []))
