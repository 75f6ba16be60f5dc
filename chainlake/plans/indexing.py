"""Index-table jobs: merge each feed into its keyed index table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import merge
from chainlake.operators.merge import B
from chainlake.plans import tables as t
from chainlake.plans.tables import Index
from chainlake.session import scratch_path


def upsert_headers(spark: SparkSession, root: str) -> DataFrame:
    """Merge the later half of the header deliveries into an index built from
    the earlier half (split at the approximate median seq). The result is the
    same for any split point, which is what makes batch-by-batch ingest safe."""
    feed = Index(spark, root).feeds.header_feed.drop("bloom", "extra_data")
    median = feed.agg(F.percentile_approx("seq", 0.5)).scalar()
    existing = merge.header_index(feed.where(F.col("seq") < median))
    merged = merge.upsert_headers(existing, feed.where(F.col("seq") >= median))
    return merged.select(*B, "parent_hash", "coinbase", "td", "times_validated", "source_id", "last_seq")


UPSERT_HEADERS_SQL = """
SELECT block_number, block_hash, parent_hash, coinbase, td, times_validated, source_id, last_seq
FROM (""" + t.HEADER_INDEX_SQL + ")"


def upsert_uncles(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).uncles.select(*B, "uncle_hash", "parent_hash", "uncle_number", "reward")


UPSERT_UNCLES_SQL = """
SELECT block_number, block_hash, uncle_hash, parent_hash, uncle_number, reward FROM (""" + t.UNCLE_INDEX_SQL + ")"


def upsert_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).transactions.select(
        *B, "tx_hash", "tx_index", "src", "dst", "tx_data", "value", "gas_price")


UPSERT_TRANSACTIONS_SQL = """
SELECT block_number, block_hash, tx_hash, tx_index, src, dst, tx_data, value, gas_price
FROM (""" + t.TX_INDEX_SQL + ")"


def upsert_logs(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """The flat log index. Logs with more than four topics go to ``rejects``
    instead, by default a fresh folder under the shared one."""
    idx = Index(spark, root)
    idx.log_rejects.write.mode("overwrite").parquet(rejects or scratch_path(spark, "log-rejects"))
    return idx.logs.select(*B, "log_index", "tx_hash", "tx_index", "address", "topics", "data")


UPSERT_LOGS_SQL = """
SELECT block_number, block_hash, log_index, tx_hash, tx_index, address, topics, data
FROM (""" + t.LOG_INDEX_SQL + ")"


def upsert_receipts(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).receipts.select(
        *B, "tx_hash", "post_status", "post_state", "contract",
        "topic0s", "topic1s", "topic2s", "topic3s", "log_contracts")


UPSERT_RECEIPTS_SQL = t.RECEIPT_INDEX_SQL


def upsert_state(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).state.select(*B, "state_path", "state_leaf_key", "node_type", "diff")


UPSERT_STATE_SQL = """
SELECT block_number, block_hash, state_path, state_leaf_key, node_type, diff FROM (""" + t.STATE_INDEX_SQL + ")"


def upsert_accounts(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).accounts.select(
        *B, "state_path", "balance", "nonce", "code_hash", "storage_root")


UPSERT_ACCOUNTS_SQL = """
SELECT block_number, block_hash, state_path, balance, nonce, code_hash, storage_root
FROM (""" + t.STATE_INDEX_SQL + ") WHERE node_type = 2"


def upsert_storage(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).storage.select(
        *B, "state_path", "storage_path", "storage_leaf_key", "node_type", "diff")


UPSERT_STORAGE_SQL = """
SELECT block_number, block_hash, state_path, storage_path, storage_leaf_key, node_type, diff
FROM (""" + t.STORAGE_INDEX_SQL + ")"


def upsert_sources(spark: SparkSession, root: str) -> DataFrame:
    return Index(spark, root).sources.select(
        "source_id", *merge.SOURCE_KEY[:3], "chain_id", "client_name", "registrations")


UPSERT_SOURCES_SQL = """
SELECT source_id, genesis_block, network_id, node_id, chain_id, client_name, registrations FROM (
  SELECT *, count(*) OVER (PARTITION BY genesis_block, network_id, node_id, chain_id) AS registrations
  FROM data_sources
  QUALIFY row_number() OVER (PARTITION BY genesis_block, network_id, node_id, chain_id
                             ORDER BY registered_at DESC, client_name DESC, source_id DESC) = 1)
"""
