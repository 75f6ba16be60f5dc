"""Height-range matching as an equi-join.

Matching rows against inclusive ``[start, stop]`` ranges is a non-equi join,
which Spark would run as a nested loop. Instead each range is expanded into
the height buckets it touches (``height div width``) and joined on the
bucket, with the exact bounds as a residual condition. Ranges are first
clamped to the rows' own height span (a lazily computed scalar), so an
open-ended range expands into at most ``span / width + 1`` bucket rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 1_000


def _bucketed(rows: DataFrame, ranges: DataFrame, height: str, start: str, stop: str,
              width: int, keep: Sequence[str]) -> DataFrame:
    # The rows' height span is a one-row aggregate joined in lazily, so no
    # job runs on the driver to compute it.
    span = rows.agg(F.min(height).alias("_lo"), F.max(height).alias("_hi"))
    r = ranges.where(F.col(start) <= F.col(stop)).select(
        F.col(start).alias("_rs"), F.col(stop).alias("_re"), *keep)
    clamped = r.crossJoin(F.broadcast(span)) \
        .withColumn("_cs", F.greatest("_rs", "_lo")).withColumn("_ce", F.least("_re", "_hi")) \
        .where(F.col("_cs") <= F.col("_ce"))
    b = F.floor(F.col("_cs") / width).cast("long")
    e = F.floor(F.col("_ce") / width).cast("long")
    return clamped.withColumn("_rb", F.explode(F.sequence(b, e))).drop("_cs", "_ce", "_lo", "_hi")


def match_ranges(rows: DataFrame, ranges: DataFrame, height: str = "block_number",
                 start: str = "start_height", stop: str = "stop_height", how: str = "inner",
                 keep: Sequence[str] = (), width: int = WIDTH) -> DataFrame:
    """Rows whose ``height`` lies in some range with ``start <= stop``.

    ``how`` is ``inner`` (one row per row and matching range, with the range
    columns in ``keep``), ``left_semi`` or ``left_anti``.
    """
    keep = list(keep)
    rb = _bucketed(rows, ranges, height, start, stop, width, keep)
    left = rows.withColumn("_lb", F.floor(F.col(height) / width).cast("long"))
    cond = (left["_lb"] == rb["_rb"]) & (left[height] >= rb["_rs"]) & (left[height] <= rb["_re"])
    if how in ("left_semi", "left_anti"):
        return left.join(rb, cond, how).drop("_lb")
    out = left.join(rb, cond, "inner")
    return out.drop("_lb", "_rb", "_rs", "_re")


def mark_in_ranges(rows: DataFrame, ranges: DataFrame, flag: str, height: str = "block_number",
                   start: str = "start_height", stop: str = "stop_height", width: int = WIDTH) -> DataFrame:
    """All rows, with boolean ``flag`` true when the height lies in any range."""
    rb = _bucketed(rows, ranges, height, start, stop, width, [])
    hit = rows.select(height).distinct().withColumn("_lb", F.floor(F.col(height) / width).cast("long"))
    cond = (hit["_lb"] == rb["_rb"]) & (hit[height] >= rb["_rs"]) & (hit[height] <= rb["_re"])
    marked = hit.join(rb, cond, "left_semi").select(height, F.lit(True).alias(flag))
    return rows.join(marked, height, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
