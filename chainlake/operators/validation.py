"""Block validation: internal consistency of each header delivery.

A delivery is the header row with its ``seq`` plus the child rows carrying
the same ``seq``. Each check is a per-delivery aggregate (partial
aggregation, no delivery is gathered whole), and the cumulative-gas check is
a window over one delivery's receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Failure reasons, in the order they are listed.
REASONS = ["receipt_count", "tx_index", "cumulative_gas", "topics", "uncle_depth"]
MAX_TOPICS = 4
MIN_UNCLE_DEPTH = 1
MAX_UNCLE_DEPTH = 6


def validate_blocks(headers: DataFrame, txs: DataFrame, receipts: DataFrame, logs: DataFrame,
                    uncles: DataFrame) -> DataFrame:
    """One row per header delivery: ``seq, block_number, block_hash, ok, reasons``."""
    tx = txs.select("seq", "tx_hash", "tx_index").dropDuplicates(["seq", "tx_hash"])
    tx_stats = tx.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n_tx"), F.countDistinct("tx_index").alias("n_pos"),
        F.min("tx_index").alias("lo"), F.max("tx_index").alias("hi"))
    rc = receipts.select("seq", "tx_hash", "tx_index", "cumulative_gas").dropDuplicates(["seq", "tx_hash"])
    prev = F.lag("cumulative_gas").over(Window.partitionBy("seq").orderBy("tx_index", "tx_hash"))
    rc_stats = rc.withColumn("_fall", F.coalesce(F.col("cumulative_gas") < prev, F.lit(False))) \
        .groupBy("seq").agg(F.count(F.lit(1)).alias("n_rc"), F.max("_fall").alias("falls"))
    lg = logs.select("seq", "log_index", "topics").dropDuplicates(["seq", "log_index"])
    lg_stats = lg.groupBy("seq").agg(F.max(F.size("topics") > MAX_TOPICS).alias("bad_topics"))
    depth = F.col("block_number") - F.col("uncle_number")
    un_stats = uncles.select("seq", "block_number", "uncle_number").groupBy("seq").agg(
        F.max((depth > MAX_UNCLE_DEPTH) | (depth < MIN_UNCLE_DEPTH)).alias("bad_uncle"))
    j = headers.select("seq", "block_number", "block_hash") \
        .join(tx_stats, "seq", "left").join(rc_stats, "seq", "left") \
        .join(lg_stats, "seq", "left").join(un_stats, "seq", "left")
    n_tx = F.coalesce("n_tx", F.lit(0))
    checks = [
        n_tx != F.coalesce("n_rc", F.lit(0)),
        (n_tx > 0) & ((F.col("n_pos") != n_tx) | (F.col("lo") != 0) | (F.col("hi") != n_tx - 1)),
        F.coalesce("falls", F.lit(False)),
        F.coalesce("bad_topics", F.lit(False)),
        F.coalesce("bad_uncle", F.lit(False)),
    ]
    flags = F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, REASONS)])
    reasons = F.filter(flags, lambda x: x.isNotNull())
    return j.select("seq", "block_number", "block_hash", reasons.alias("reasons")) \
        .select("seq", "block_number", "block_hash", (F.size("reasons") == 0).alias("ok"), "reasons")


def accepted(feed: DataFrame, validation: DataFrame) -> DataFrame:
    """Rows of any feed whose delivery passed validation (indexed)."""
    return feed.join(validation.where("ok").select("seq"), "seq", "left_semi")


def rejected(validation: DataFrame) -> DataFrame:
    """Failing deliveries, for the reject table (their rows are not indexed)."""
    return validation.where(~F.col("ok"))
