"""Receipt, fee and reward jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import merge
from chainlake.operators.merge import B
from chainlake.plans import tables as t
from chainlake.plans.tables import Index


def uncle_rewards(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).uncles.select(*B, "uncle_hash", "reward")


UNCLE_REWARDS_SQL = "SELECT block_number, block_hash, uncle_hash, reward FROM (" + t.UNCLE_INDEX_SQL + ")"


def derive_receipt_fields(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).receipts_derived.select(*B, "tx_hash", "tx_index", "gas_used", "log_count")


DERIVE_RECEIPT_FIELDS_SQL = """
SELECT block_number, block_hash, tx_hash, tx_index, gas_used, log_count FROM (""" + t.RECEIPT_DERIVED_SQL + ")"


def pair_receipts(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).paired.select(
        *B, "tx_hash", "tx_index", "gas_price", "gas_used", "post_status", "has_receipt")


PAIR_RECEIPTS_SQL = """
SELECT block_number, block_hash, tx_hash, tx_index, gas_price, gas_used, post_status, has_receipt
FROM (""" + t.PAIRED_SQL + ")"


def transaction_fees(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).fees


TRANSACTION_FEES_SQL = t.FEES_SQL


def block_rewards(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).block_rewards


BLOCK_REWARDS_SQL = t.BLOCK_REWARDS_SQL


def receipt_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic arrays per receipt; receipts with a log of five or more topics
    are rejected (see ``receipt_topic_rejects``)."""
    idx = Index(spark, root)
    arrays = merge.receipt_log_arrays(merge.upsert_logs_all(idx.feeds.log_feed.drop("data")))
    out = idx.receipts_flat.select(*B, "tx_hash").join(arrays, B + ["tx_hash"], "left")
    return out.where(F.coalesce(F.col("max_topics"), F.lit(0)) <= merge.MAX_TOPICS).select(
        *B, "tx_hash", "topic0s", "topic1s", "topic2s", "topic3s",
        F.coalesce("log_contracts", F.array().cast("array<string>")).alias("log_contracts"))


RECEIPT_TOPICS_SQL = """
SELECT r.block_number, r.block_hash, r.tx_hash, a.topic0s, a.topic1s, a.topic2s, a.topic3s,
       coalesce(a.log_contracts, []::VARCHAR[]) AS log_contracts
FROM (""" + t.RECEIPT_FLAT_SQL + """) r
LEFT JOIN (""" + t.TOPIC_ARRAYS_SQL.format(logs=t.LOG_ALL_SQL) + """) a USING (block_number, block_hash, tx_hash)
WHERE coalesce(a.max_topics, 0) <= 4
"""
