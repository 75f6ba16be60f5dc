"""Gap search: which height ranges must be fetched again.

A backfill pass asks three questions of the header index: is there a
leading gap below the first stored height, which runs of heights are absent
between the first and the last, and which stored heights hold a header that
was validated fewer times than required. ``find_gaps`` unions the three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.ordered import BUCKET, holes, runs


def height_bounds(headers: DataFrame, col: str = "block_number") -> DataFrame:
    """One row ``first_height, last_height``; nulls when there are no headers."""
    return headers.agg(F.min(col).alias("first_height"), F.max(col).alias("last_height"))


def under_validated(header_index: DataFrame, level: int) -> DataFrame:
    """Distinct heights holding any header with ``times_validated < level``."""
    return header_index.where(F.col("times_validated") < level).select("block_number").distinct()


def heights_to_ranges(heights: DataFrame, col: str = "block_number", width: int = BUCKET) -> DataFrame:
    """Maximal runs of consecutive heights; a lone height h gives [h, h]."""
    return runs(heights, col, width)


def missing_ranges(headers: DataFrame, col: str = "block_number", width: int = BUCKET) -> DataFrame:
    """Maximal runs of absent heights between the lowest and highest stored."""
    return holes(headers, col, width)


def find_gaps(header_index: DataFrame, level: int = 1, width: int = BUCKET) -> DataFrame:
    """Ranges to refetch: ``reason, start_height, stop_height``.

    Reasons are ``leading`` (from 0 up to the first stored height),
    ``missing`` (absent runs) and ``validation`` (runs of under-validated
    heights). Ranges of different reasons are not merged; nothing is
    reported past the last stored height; an empty index gives no rows.
    """
    leading = height_bounds(header_index).where(F.col("first_height") > 0).select(
        F.lit("leading").alias("reason"), F.lit(0).cast("long").alias("start_height"),
        (F.col("first_height") - 1).alias("stop_height"))
    missing = missing_ranges(header_index, width=width).select(
        F.lit("missing").alias("reason"), "start_height", "stop_height")
    validation = heights_to_ranges(under_validated(header_index, level), width=width).select(
        F.lit("validation").alias("reason"), "start_height", "stop_height")
    return leading.unionByName(missing).unionByName(validation)


def bin_ranges(ranges: DataFrame, size: int, start: str = "start_height", stop: str = "stop_height",
               bin_start: str = "bin_start", bin_stop: str = "bin_stop",
               fanout: int = 10_000) -> DataFrame:
    """Split each inclusive range into bins of ``size`` heights from its own start.

    The last bin may be short. Reversed ranges give no bins (see
    ``reversed_ranges``). Huge ranges expand in two levels of at most
    ``fanout`` elements each, so no single row materialises a giant array.
    """
    if size <= 0:
        raise ValueError("bin size must be positive")
    ok = ranges.where(F.col(start) <= F.col(stop))
    n = (F.col(stop) - F.col(start)) / F.lit(size)
    n_bins = F.floor(n).cast("long") + 1
    outer = ok.withColumn("_n", n_bins).withColumn(
        "_k0", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(fanout).cast("long"))))
    inner = outer.withColumn("_k", F.explode(F.sequence(
        F.col("_k0"), F.least(F.col("_k0") + fanout - 1, F.col("_n") - 1))))
    lo = F.col(start) + F.col("_k") * size
    return inner.withColumn(bin_start, lo).withColumn(
        bin_stop, F.least(lo + size - 1, F.col(stop))).drop("_n", "_k0", "_k")


def reversed_ranges(ranges: DataFrame, start: str = "start_height", stop: str = "stop_height") -> DataFrame:
    """Ranges whose start lies above their stop; they are rejected, not binned."""
    return ranges.where(F.col(start) > F.col(stop))
