"""Blob-store and content-address jobs over the raw blob writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import content
from chainlake.plans import ingest
from chainlake.plans.tables import Index
from chainlake.session import scratch_path
from chainlake.sources import store


def content_address(spark: SparkSession, root: str) -> DataFrame:
    writes = Index(spark, root).feeds.raw_blobs
    return content.address_blobs(writes).select("seq", "mh_key", "cid", "key_ok")


def put_blobs(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Apply all blob writes of ``root`` to the blob table of ``dataset`` and return that table."""
    with store.change(spark, dataset or scratch_path(spark, "blobs")) as tables:
        ingest.put_blobs(tables, Index(spark, root).feeds.raw_blobs)
    return tables.read("blobs").drop(store.BUCKET)


PUT_BLOBS_SQL = """
SELECT blob_key, arg_min(data, seq) AS data, arg_min(codec, seq) AS codec, min(seq) AS first_seq,
       count(*) AS writes
FROM raw_blobs GROUP BY blob_key
"""


def get_blobs(spark: SparkSession, root: str) -> DataFrame:
    """For every write, the stored bytes under the key recomputed from its data."""
    writes = Index(spark, root).feeds.raw_blobs
    refs = content.address_blobs(writes).select("seq", "mh_key")
    return content.get_blobs(refs, content.put_blobs(writes))


def blob_integrity(spark: SparkSession, root: str) -> DataFrame:
    return content.blob_integrity(Index(spark, root).feeds.raw_blobs)


def rekey_blobs(spark: SparkSession, root: str) -> DataFrame:
    return content.rekey_blobs(Index(spark, root).feeds.raw_blobs)


def checksum_addresses(spark: SparkSession, root: str) -> DataFrame:
    tx = Index(spark, root).feeds.tx_feed
    addrs = tx.select(F.col("src").alias("address")).unionByName(
        tx.where(F.col("dst").isNotNull()).select(F.col("dst").alias("address")))
    return content.checksum_addresses(addrs)


def link_header_edges(spark: SparkSession, root: str) -> DataFrame:
    h = Index(spark, root).header_facts.select("block_number", "block_hash", "parent_hash", "tx_root",
                                          "receipt_root", "state_root", "uncle_root")
    return content.link_header_edges(h)


def clean_blobs(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """The blob table after the cleaning requests of ``root`` remove index rows:
    blobs that only those rows referred to are deleted, code never."""
    from chainlake.plans import pipelines

    dataset = dataset or scratch_path(spark, "clean-blobs")
    feeds = Index(spark, root).feeds
    pipelines.store_objects(spark, dataset, feeds.object_writes)
    pipelines.clean_stored_range(spark, dataset, feeds.reindex_requests)
    return store.read_table(spark, dataset, "blobs").select("blob_key", "codec", "first_seq")


CLEAN_BLOBS_SQL = """
WITH c AS (
  SELECT start_height, stop_height, unnest(CASE
    WHEN lower(trim(kind)) IN ('full', 'f', 'headers', 'header', 'h') THEN ['headers', 'uncles', 'transactions', 'receipts', 'state', 'storage']
    WHEN lower(trim(kind)) IN ('uncles', 'u') THEN ['uncles']
    WHEN lower(trim(kind)) IN ('transactions', 'transaction', 'trxs', 'txs', 'trx', 'tx', 't') THEN ['transactions', 'receipts']
    WHEN lower(trim(kind)) IN ('receipts', 'receipt', 'rcts', 'rct', 'r') THEN ['receipts']
    WHEN lower(trim(kind)) = 'state' THEN ['state', 'storage']
    WHEN lower(trim(kind)) = 'storage' THEN ['storage'] ELSE [] END) AS kind
  FROM reindex_requests WHERE clear_old AND start_height <= stop_height)
SELECT blob_key, arg_min(codec, seq * 1000 + codec) AS codec, min(seq) AS first_seq
FROM object_writes w
GROUP BY blob_key
HAVING bool_or(NOT EXISTS (SELECT 1 FROM c WHERE c.kind = w.kind AND w.block_number BETWEEN c.start_height AND c.stop_height))
"""
