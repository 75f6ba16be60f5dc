"""Receipt derivations, fees and miner rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.rewards import MAINNET_SCHEDULE, WEI, base_reward, inclusion_bonus, uncle_unit
from chainlake.operators.merge import B


def uncle_rewards(uncle_index: DataFrame, schedule=MAINNET_SCHEDULE) -> DataFrame:
    """Adds ``reward = (base div 8) * (uncle_number + 8 - block_number)``.

    ``base`` is that of the including block; the distance is not clamped,
    so an uncle 8 below its block earns 0 and a deeper one a negative sum.
    """
    dist = (F.col("uncle_number") + 8 - F.col("block_number")).cast("decimal(20,0)")
    return uncle_index.withColumn(
        "reward", (uncle_unit(F.col("block_number"), schedule) * dist).cast(WEI))


def derive_receipt_fields(receipt_index: DataFrame, log_index: DataFrame | None) -> DataFrame:
    """Adds ``gas_used`` (signed difference of cumulative gas by position in
    the block) and ``log_count`` (indexed logs of the receipt).

    The window is partitioned by block, so each task orders one block's
    receipts; a falling cumulative value gives a negative ``gas_used``.
    """
    w = Window.partitionBy(*B).orderBy("tx_index")
    prev = F.lag("cumulative_gas", 1, 0).over(w)
    if log_index is None:
        return receipt_index.withColumn("gas_used", F.col("cumulative_gas") - prev)
    counts = log_index.groupBy(*B, "tx_hash").agg(F.count(F.lit(1)).cast("int").alias("log_count"))
    return receipt_index.withColumn("gas_used", F.col("cumulative_gas") - prev) \
        .join(counts, B + ["tx_hash"], "left") \
        .withColumn("log_count", F.coalesce("log_count", F.lit(0)))


def pair_receipts(tx_index: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each indexed transaction with its receipt of the same block (left join).

    A transaction seen on two forks pairs within each fork only.
    """
    r = receipts.select(*B, "tx_hash", "gas_used", "post_status", F.lit(True).alias("has_receipt"))
    return tx_index.join(r, B + ["tx_hash"], "left") \
        .withColumn("has_receipt", F.coalesce("has_receipt", F.lit(False)))


def transaction_fees(headers: DataFrame, paired: DataFrame) -> DataFrame:
    """Per header: ``tx_count`` and ``fees = sum(gas_price * gas_used)``.

    Exact decimal arithmetic; negative gas lowers the sum; a header without
    transactions pays 0. ``headers`` needs only the key columns.
    """
    fee = F.when(F.col("has_receipt"), F.col("gas_price") * F.col("gas_used").cast("decimal(20,0)"))
    per_block = paired.groupBy(*B).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.coalesce(F.sum(fee), F.lit(0)).cast(WEI).alias("fees"))
    return headers.select(*B).join(per_block, B, "left").select(
        *B, F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
        F.coalesce("fees", F.lit(0).cast(WEI)).cast(WEI).alias("fees"))


def block_rewards(fees: DataFrame, uncle_index: DataFrame, schedule=MAINNET_SCHEDULE) -> DataFrame:
    """Per header: ``reward = base + fees + uncles * (base div 32)``.

    ``fees`` is the output of ``transaction_fees`` (one row per header). No
    base fee is subtracted and the schedule applies on every chain.
    """
    n = uncle_index.groupBy(*B).agg(F.countDistinct("uncle_hash").cast("int").alias("uncles"))
    h = F.col("block_number")
    out = fees.join(n, B, "left").withColumn("uncles", F.coalesce("uncles", F.lit(0)))
    return out.select(
        *B, base_reward(h, schedule).alias("base"), "uncles", "fees",
        (base_reward(h, schedule) + F.col("fees")
         + inclusion_bonus(h, schedule) * F.col("uncles").cast("decimal(10,0)")).cast(WEI).alias("reward"))
