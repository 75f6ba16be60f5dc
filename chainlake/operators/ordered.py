"""Ordered work over heights without a global sort.

Runs of consecutive heights, holes between heights and "next marked
position" lookups all need order. A window over the whole table would put
every height into one task, so each helper works per height bucket
(``height div width``) and then stitches the seams between buckets using a
per-bucket summary that is orders of magnitude smaller than the data (at
most two rows per bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 100_000


def bucket_of(col, width: int = BUCKET):
    return F.floor(F.col(col) / F.lit(width)).cast("long") if isinstance(col, str) else \
        F.floor(col / F.lit(width)).cast("long")


def label_runs(values: DataFrame, col: str, width: int = BUCKET) -> DataFrame:
    """Each distinct value of ``col`` with the maximal run of consecutive
    integers it belongs to: columns ``col, run_start, run_stop``."""
    h = values.select(F.col(col).alias("_h")).where(F.col("_h").isNotNull()).distinct() \
        .withColumn("_b", bucket_of("_h", width))
    g = h.withColumn("_g", F.col("_h") - F.row_number().over(Window.partitionBy("_b").orderBy("_h")))
    local = g.groupBy("_b", "_g").agg(F.min("_h").alias("_s"), F.max("_h").alias("_e"))
    mapping = _merge_seams(local, width)
    return g.join(mapping, ["_b", "_g"]).select(
        F.col("_h").alias(col), F.col("run_start"), F.col("run_stop"))


def runs(values: DataFrame, col: str, width: int = BUCKET) -> DataFrame:
    """Maximal runs of consecutive integers in ``col``: ``start_height, stop_height``."""
    h = values.select(F.col(col).alias("_h")).where(F.col("_h").isNotNull()).distinct() \
        .withColumn("_b", bucket_of("_h", width))
    g = h.withColumn("_g", F.col("_h") - F.row_number().over(Window.partitionBy("_b").orderBy("_h")))
    local = g.groupBy("_b", "_g").agg(F.min("_h").alias("_s"), F.max("_h").alias("_e"))
    return _merge_seams(local, width).select(
        F.col("run_start").alias("start_height"), F.col("run_stop").alias("stop_height")).distinct()


def _merge_seams(local: DataFrame, width: int) -> DataFrame:
    """Map each bucket-local run ``(_b, _g, _s, _e)`` to its global run.

    Only runs touching a bucket edge can continue in a neighbour bucket;
    there are at most two per bucket, so they are merged with one small
    window over that summary.
    """
    edge = (F.col("_s") % width == 0) | (F.col("_e") % width == width - 1)
    inner = local.where(~edge).select("_b", "_g", F.col("_s").alias("run_start"), F.col("_e").alias("run_stop"))
    seam = local.where(edge)
    order = Window.orderBy("_s")
    starts = (F.lag("_e").over(order) + 1 != F.col("_s")) | F.lag("_e").over(order).isNull()
    grouped = seam.withColumn("_new", starts.cast("int")) \
        .withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    span = Window.partitionBy("_run")
    merged = grouped.select("_b", "_g", F.min("_s").over(span).alias("run_start"),
                            F.max("_e").over(span).alias("run_stop"))
    return inner.unionByName(merged)


def holes(values: DataFrame, col: str, width: int = BUCKET) -> DataFrame:
    """Maximal runs of absent integers strictly between the smallest and the
    largest value of ``col``: ``start_height, stop_height``."""
    h = values.select(F.col(col).alias("_h")).where(F.col("_h").isNotNull()).distinct() \
        .withColumn("_b", bucket_of("_h", width))
    nxt = F.lead("_h").over(Window.partitionBy("_b").orderBy("_h"))
    inside = h.withColumn("_n", nxt).where(F.col("_n") > F.col("_h") + 1) \
        .select((F.col("_h") + 1).alias("start_height"), (F.col("_n") - 1).alias("stop_height"))
    per_bucket = h.groupBy("_b").agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
    nxt_lo = F.lead("_lo").over(Window.orderBy("_b"))
    across = per_bucket.withColumn("_n", nxt_lo).where(F.col("_n") > F.col("_hi") + 1) \
        .select((F.col("_hi") + 1).alias("start_height"), (F.col("_n") - 1).alias("stop_height"))
    return inside.unionByName(across)


def next_position(queries: DataFrame, points: DataFrame, keys: Sequence[str], qpos: str, ppos: str,
                  out: str = "next_pos", strict: bool = False, width: int = BUCKET) -> DataFrame:
    """For each query row, the smallest point position with the same keys
    that is ``>= qpos`` (or ``> qpos`` when ``strict``); null when none.

    Points are deduplicated; work is partitioned by keys and height bucket,
    so a hot key is spread over its buckets instead of landing in one task.
    """
    keys = list(keys)
    p = points.select(*keys, F.col(ppos).alias("_pos")).where(F.col("_pos").isNotNull()).distinct() \
        .withColumn("_b", bucket_of("_pos", width))
    q = queries.select(*keys, F.col(qpos).alias("_pos")).where(F.col("_pos").isNotNull()).distinct() \
        .withColumn("_b", bucket_of("_pos", width))
    both = p.withColumn("_isq", F.lit(False)).unionByName(q.withColumn("_isq", F.lit(True)))
    # Same position: a query sorts before a point for ">=", after it for ">".
    # Positions run downwards: a frame that grows by one row is cheap, one that shrinks is computed anew per row.
    tie = F.col("_isq") if strict else ~F.col("_isq")
    w = Window.partitionBy(*keys, "_b").orderBy(F.desc("_pos"), tie.cast("int").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = both.withColumn("_in", F.min(F.when(~F.col("_isq"), F.col("_pos"))).over(w)) \
        .where(F.col("_isq")).select(*keys, "_b", "_pos", "_in")
    summary = p.groupBy(*keys, "_b").agg(F.min("_pos").alias("_m")).withColumn("_isq", F.lit(False)) \
        .unionByName(q.select(*keys, "_b").distinct().withColumn("_m", F.lit(None).cast("long"))
                     .withColumn("_isq", F.lit(True)))
    # The summary has at most two rows per key and bucket, so a window over
    # it (even unpartitioned, when there are no keys) stays small.
    later = (Window.partitionBy(*keys) if keys else Window).orderBy(F.desc("_b"), F.col("_isq").cast("int").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    cross = summary.withColumn("_later", F.min("_m").over(later)).where(F.col("_isq")) \
        .select(*keys, "_b", "_later")
    answer = local.join(cross, keys + ["_b"], "left").select(
        *keys, F.col("_pos").alias(qpos), F.coalesce("_in", "_later").alias(out))
    return queries.join(answer, keys + [qpos], "left")
