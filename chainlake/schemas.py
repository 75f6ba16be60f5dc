"""Declared schemas of the raw feeds.

Feeds are always read with these schemas, never inferred, so a file with a
drifted type fails at the scan instead of silently changing a query.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)

HEADER_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("uncle_root", T.StringType()),
    T.StructField("state_root", T.StringType()),
    T.StructField("tx_root", T.StringType()),
    T.StructField("receipt_root", T.StringType()),
    T.StructField("coinbase", T.StringType()),
    T.StructField("difficulty", WEI),
    T.StructField("total_difficulty", WEI),
    T.StructField("gas_limit", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("block_time", T.LongType()),
    T.StructField("bloom", T.BinaryType()),
    T.StructField("extra_data", T.BinaryType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
])

UNCLE_FEED = T.StructType([
    T.StructField("uncle_hash", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("uncle_number", T.LongType()),
    T.StructField("uncle_parent_hash", T.StringType()),
    T.StructField("uncle_coinbase", T.StringType()),
])

TX_FEED = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("tx_index", T.IntegerType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("value", WEI),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", WEI),
    T.StructField("input", T.BinaryType()),
])

RECEIPT_FEED = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("tx_index", T.IntegerType()),
    T.StructField("cumulative_gas", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("post_state", T.StringType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("logs_bloom", T.BinaryType()),
])

LOG_FEED = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("tx_index", T.IntegerType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.BinaryType()),
])

STATE_DIFFS = T.StructType([
    T.StructField("block_hash", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("state_path", T.BinaryType()),
    T.StructField("node_type", T.IntegerType()),
    T.StructField("leaf_key", T.StringType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("balance", WEI),
    T.StructField("storage_root", T.StringType()),
    T.StructField("code_hash", T.BinaryType()),
])

STORAGE_DIFFS = T.StructType([
    T.StructField("block_hash", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("state_path", T.BinaryType()),
    T.StructField("storage_path", T.BinaryType()),
    T.StructField("node_type", T.IntegerType()),
    T.StructField("slot_key", T.StringType()),
    T.StructField("slot_value", T.BinaryType()),
])

RAW_BLOBS = T.StructType([
    T.StructField("blob_key", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("codec", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

REMOVAL_PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("path", T.BinaryType()),
    T.StructField("height", T.LongType()),
    T.StructField("block_hash", T.StringType()),
])

INGEST_METRICS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("worker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

DATA_SOURCES = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("genesis_block", T.StringType()),
    T.StructField("network_id", T.StringType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("chain_id", T.IntegerType()),
    T.StructField("registered_at", T.TimestampType()),
])

RESYNC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("start_height", T.LongType()),
    T.StructField("stop_height", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("clear_old", T.BooleanType()),
    T.StructField("reset_validation", T.BooleanType()),
    T.StructField("requested_at", T.TimestampType()),
])

OBJECT_WRITES = T.StructType([
    T.StructField("blob_key", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("object_hash", T.StringType()),
    T.StructField("state_path", T.BinaryType()),
    T.StructField("storage_path", T.BinaryType()),
    T.StructField("codec", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

PAYLOAD_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("block_rlp", T.BinaryType()),
    T.StructField("receipts_rlp", T.BinaryType()),
    T.StructField("state_object_rlp", T.BinaryType()),
    T.StructField("total_difficulty", T.DecimalType(38, 0)),
])

FEEDS: dict[str, T.StructType] = {
    "header_feed": HEADER_FEED,
    "uncle_feed": UNCLE_FEED,
    "tx_feed": TX_FEED,
    "receipt_feed": RECEIPT_FEED,
    "log_feed": LOG_FEED,
    "state_diffs": STATE_DIFFS,
    "storage_diffs": STORAGE_DIFFS,
    "raw_blobs": RAW_BLOBS,
    "removal_probes": REMOVAL_PROBES,
    "ingest_metrics": INGEST_METRICS,
    "data_sources": DATA_SOURCES,
    "resync_requests": RESYNC_REQUESTS,
    "object_writes": OBJECT_WRITES,
    "payload_feed": PAYLOAD_FEED,
    "reindex_requests": RESYNC_REQUESTS,
}
