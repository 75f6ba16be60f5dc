"""Search stored index tables through an index of terms.

A term is something that rows are looked up by: a block or transaction hash, an
account, a log's emitter or one of its topics. The ``terms`` table of a
dataset says which height buckets have rows with a term. A search asks it
first, and then opens the files of those buckets only.

``index_terms`` adds the table to a dataset. From then on, every job that adds rows
keeps it complete. Rows that are removed leave their terms behind, which costs a
search a needless look and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators.merge import B
from chainlake.plans import lookups, pipelines
from chainlake.plans.ingest import TERM_TABLES, put_terms
from chainlake.plans.tables import Index
from chainlake.sources import store


def index_terms(spark: SparkSession, dataset: str) -> None:
    """Add the terms of all stored rows to a dataset."""
    with store.change(spark, dataset) as tables:
        put_terms(tables, {name: tables.read(name) for name in TERM_TABLES if name in tables})


def buckets_with(tables: store.Tables, kind: str, terms: DataFrame) -> list[int]:
    """Height buckets that have rows with any of the terms (one column): a list no longer than the chain."""
    wanted = terms.toDF("term").where(F.col("term").isNotNull()).distinct()
    parts = [row[0] for row in wanted.select(store.hash_bucket("term")).distinct().collect()]  # HASH_BUCKETS at most
    hits = tables.read("terms", parts).where(F.col("kind") == kind).join(wanted, "term", "left_semi")
    return sorted(row[0] for row in hits.select("height_bucket").distinct().collect())


def headers_by_hash(spark: SparkSession, dataset: str, hashes: DataFrame) -> DataFrame:
    """Stored headers with the given hashes (``block_hash`` and any other columns)."""
    tables = store.Tables(spark, dataset)
    found = tables.read("headers", buckets_with(tables, "block", hashes.select("block_hash")))
    return hashes.join(found, "block_hash")


def transactions_by_address(spark: SparkSession, dataset: str, address: str) -> DataFrame:
    """Stored transactions that an account sent or received (case ignored), with its ``role``."""
    tables, account = store.Tables(spark, dataset), address.lower()
    buckets = buckets_with(tables, "account", _terms(spark, [account]))
    sent, got = F.lower("src") == account, F.lower("dst") == account
    role = F.when(sent & got, "both").when(sent, "sender").otherwise("recipient")
    return tables.read("transactions", buckets).where(sent | got).withColumn("role", role)


def receipts_by_logs(spark: SparkSession, dataset: str, contracts: list[str] = (), topics: list[list[str]] = ()) -> DataFrame:
    """Stored receipts with a log from one of the contracts and, for each position with topics, a log with one of them there.

    An empty list filters nothing. The logs may be different ones. Only buckets that have a hit for every filter are opened.
    """
    tables = store.Tables(spark, dataset)
    emitters = [contract.lower() for contract in contracts]
    filters = {"emitter": emitters} | {f"topic{i}": list(values) for i, values in enumerate(topics)}
    buckets = tables.buckets("receipts")
    for kind, values in filters.items():
        if values:
            buckets &= set(buckets_with(tables, kind, _terms(spark, values)))

    def array(values: list[str]) -> Column | None:
        return F.array(*map(F.lit, values)) if values else None

    return lookups.filter_receipts_by_logs(tables.read("receipts", buckets), array(emitters), [array(list(values)) for values in topics])


def _terms(spark: SparkSession, values: list[str]) -> DataFrame:
    return spark.createDataFrame([(value,) for value in values], "term string")


# ------------------------------------------------------------------ jobs over a dataset root

def _searchable(spark: SparkSession, root: str, dataset: str | None) -> str:
    """A dataset with terms: the given one, or a new one with all feeds of ``root``."""
    if dataset is None:
        dataset = pipelines.run_dataset(spark, None, "search")
        pipelines.write_index(spark, Index(spark, root), dataset)
    if "terms" not in store.Tables(spark, dataset):
        index_terms(spark, dataset)
    return dataset


def _value(spark: SparkSession, column: Column) -> str | None:
    return spark.range(1).select(column).first()[0]


def search_headers(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """The stored header behind the block hash of every removal probe."""
    probes = Index(spark, root).feeds.removal_probes.select("probe_id", "block_hash")
    return headers_by_hash(spark, _searchable(spark, root, dataset), probes).select(
        "probe_id", "block_number", "block_hash", "parent_hash", "times_validated")


def search_transactions(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Stored transactions of the busiest recipient."""
    account = _value(spark, lookups.hot_recipient(spark, root))
    return transactions_by_address(spark, _searchable(spark, root, dataset), account or "").select(
        *B, "tx_hash", "tx_index", "role", "value")


def search_receipts(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Stored receipts with a log from the busiest recipient and one with the most frequent event."""
    contract, event = (_value(spark, hot(spark, root)) for hot in (lookups.hot_recipient, lookups.hot_event))
    return receipts_by_logs(spark, _searchable(spark, root, dataset), [contract or ""], [[event or ""]]).select(*B, "tx_hash")


SEARCH_HEADERS_SQL = lookups.LOOKUP_HEADERS_BY_HASH_SQL
SEARCH_TRANSACTIONS_SQL = lookups.TRANSACTIONS_BY_ADDRESS_SQL
SEARCH_RECEIPTS_SQL = lookups.RECEIPTS_BY_LOGS_SQL
