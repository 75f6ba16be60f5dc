"""Index tables derived from the feeds of one dataset root.

``Index(spark, root)`` builds each keyed index table lazily from the raw
feeds (deliveries merged, last write wins), so a job pays only for the
tables it touches. ``header_facts``, ``transaction_facts`` and ``log_facts``
leave out the wide binary columns, which a merge would carry through its
shuffle; jobs that don't return those columns use them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import merge, rewards
from chainlake.operators.merge import B
from chainlake.sources.feeds import Feeds

HEADER_COLUMNS = ["block_number", "block_hash", "parent_hash", "state_root", "tx_root", "receipt_root",
                  "uncle_root", "td", "reward", "block_time", "times_validated", "source_id"]


class Index:
    def __init__(self, spark: SparkSession, root: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.feeds = Feeds(spark, root, frames)

    @classmethod
    def from_frames(cls, spark: SparkSession, root: str, frames: dict[str, DataFrame]) -> "Index":
        """An index whose named feeds are the given DataFrames instead of files."""
        return cls(spark, root, frames)

    @cached_property
    def header_keys(self) -> DataFrame:
        return self.feeds.header_feed.select(*B).distinct()

    @cached_property
    def headers(self) -> DataFrame:
        """Header index without rewards: latest values, count, td, last_seq."""
        return merge.header_index(self.feeds.header_feed)

    @cached_property
    def header_facts(self) -> DataFrame:
        """The header index without bloom filters and extra data."""
        return merge.header_index(self.feeds.header_feed.drop("bloom", "extra_data"))

    @cached_property
    def header_links(self) -> DataFrame:
        """Key, parent and time of every header (latest delivery), for fork work."""
        latest = merge.latest_by_key(self.feeds.header_feed.select(*B, "seq", "parent_hash", "block_time"), B)
        return latest.select(*B, "parent_hash", "block_time")

    @cached_property
    def uncles(self) -> DataFrame:
        return rewards.uncle_rewards(merge.upsert_uncles(self.feeds.uncle_feed))

    @cached_property
    def transactions(self) -> DataFrame:
        return merge.upsert_transactions(self.feeds.tx_feed)

    @cached_property
    def transaction_facts(self) -> DataFrame:
        """Merged transactions without their call data."""
        return merge.upsert_transactions(self.feeds.tx_feed.drop("input"))

    @cached_property
    def log_facts(self) -> DataFrame:
        """Indexed logs without their data."""
        return merge.upsert_logs(self.feeds.log_feed.drop("data"))[0]

    @cached_property
    def logs_all(self) -> DataFrame:
        return merge.upsert_logs_all(self.feeds.log_feed)

    @cached_property
    def logs(self) -> DataFrame:
        return self.logs_all.where(F.size("topics") <= merge.MAX_TOPICS)

    @cached_property
    def log_rejects(self) -> DataFrame:
        """Logs delivered with more topics than a log can have; they are not indexed."""
        return merge.upsert_logs_all(self.feeds.log_feed.where(F.size("topics") > merge.MAX_TOPICS))

    @cached_property
    def receipts(self) -> DataFrame:
        return merge.upsert_receipts(self.feeds.receipt_feed, self.log_facts)

    @cached_property
    def receipts_flat(self) -> DataFrame:
        """Merged receipts without the topic arrays (cheaper when unused)."""
        rows = self.feeds.receipt_feed.select(
            *B, "tx_hash", "seq", "tx_index", "cumulative_gas",
            F.coalesce(F.col("status"), F.lit(0)).alias("post_status"),
            F.coalesce(F.regexp_replace("post_state", "^0x", ""), F.lit("")).alias("post_state"),
            F.coalesce(F.col("contract_address"), F.lit("")).alias("contract"), F.col("status").isNull().alias("pre_byzantium"))
        return merge.latest_by_key(rows, B + ["tx_hash"])

    @cached_property
    def receipts_derived(self) -> DataFrame:
        return rewards.derive_receipt_fields(self.receipts_flat, self.log_facts)

    @cached_property
    def paired(self) -> DataFrame:
        return rewards.pair_receipts(self.transaction_facts, self.receipts_derived)

    @cached_property
    def fees(self) -> DataFrame:
        return rewards.transaction_fees(self.header_keys, self.paired)

    @cached_property
    def block_rewards(self) -> DataFrame:
        return rewards.block_rewards(self.fees, self.uncles)

    @cached_property
    def state(self) -> DataFrame:
        return merge.upsert_state(self.feeds.state_diffs)

    @cached_property
    def accounts(self) -> DataFrame:
        return merge.upsert_accounts(self.state)

    @cached_property
    def storage(self) -> DataFrame:
        return merge.upsert_storage(self.feeds.storage_diffs)

    @cached_property
    def sources(self) -> DataFrame:
        return merge.upsert_sources(self.feeds.data_sources)


# SQL (DuckDB) stating the index tables, as CTE bodies that the SQL of the
# jobs composes. Each keeps the greatest-seq row per key; ties
# within one delivery go to the greatest values, as in ``merge.latest_by_key``.

HEADER_LATEST_SQL = """
SELECT * FROM header_feed
QUALIFY row_number() OVER (PARTITION BY block_number, block_hash ORDER BY seq DESC) = 1
"""

HEADER_INDEX_SQL = """
SELECT l.block_number, l.block_hash, l.parent_hash, l.state_root, l.tx_root, l.receipt_root,
       l.uncle_root, l.coinbase, l.block_time, l.source_id, c.td, c.times_validated, c.last_seq
FROM (""" + HEADER_LATEST_SQL + """) l
JOIN (SELECT block_number, block_hash, count(*)::INT AS times_validated, max(seq) AS last_seq,
             arg_max(total_difficulty, seq) FILTER (WHERE total_difficulty IS NOT NULL) AS td
      FROM header_feed GROUP BY 1, 2) c USING (block_number, block_hash)
"""

UNCLE_INDEX_SQL = """
SELECT block_number, block_hash, uncle_hash, uncle_parent_hash AS parent_hash, uncle_number, uncle_coinbase,
       (CASE WHEN block_number < 4370000 THEN 625000000000000000
             WHEN block_number < 7280000 THEN 375000000000000000
             ELSE 250000000000000000 END)::HUGEINT * (uncle_number + 8 - block_number) AS reward
FROM uncle_feed
QUALIFY row_number() OVER (PARTITION BY block_number, block_hash, uncle_hash ORDER BY seq DESC) = 1
"""

TX_INDEX_SQL = """
SELECT block_number, block_hash, tx_hash, seq, tx_index, src, coalesce(dst, '') AS dst, input AS tx_data,
       value, gas_price
FROM tx_feed
QUALIFY row_number() OVER (PARTITION BY block_number, block_hash, tx_hash ORDER BY seq DESC) = 1
"""

LOG_ALL_SQL = """
SELECT block_number, block_hash, log_index, tx_hash, tx_index, address, topics, data
FROM log_feed
QUALIFY row_number() OVER (PARTITION BY block_number, block_hash, log_index ORDER BY seq DESC) = 1
"""

LOG_INDEX_SQL = "SELECT * FROM (" + LOG_ALL_SQL + ") WHERE len(topics) <= 4"

RECEIPT_FLAT_SQL = """
SELECT block_number, block_hash, tx_hash, tx_index, cumulative_gas,
       coalesce(status, 0) AS post_status,
       coalesce(regexp_replace(post_state, '^0x', ''), '') AS post_state,
       coalesce(contract_address, '') AS contract
FROM receipt_feed
QUALIFY row_number() OVER (PARTITION BY block_number, block_hash, tx_hash ORDER BY seq DESC) = 1
"""

TOPIC_ARRAYS_SQL = """
SELECT block_number, block_hash, tx_hash,
       list(topics[1] ORDER BY log_index) FILTER (WHERE len(topics) >= 1) AS topic0s,
       list(topics[2] ORDER BY log_index) FILTER (WHERE len(topics) >= 2) AS topic1s,
       list(topics[3] ORDER BY log_index) FILTER (WHERE len(topics) >= 3) AS topic2s,
       list(topics[4] ORDER BY log_index) FILTER (WHERE len(topics) >= 4) AS topic3s,
       list_sort(list_distinct(list(lower(address)))) AS log_contracts,
       max(len(topics)) AS max_topics
FROM ({logs}) GROUP BY 1, 2, 3
"""

RECEIPT_INDEX_SQL = """
SELECT r.block_number, r.block_hash, r.tx_hash, r.post_status, r.post_state, r.contract,
       a.topic0s, a.topic1s, a.topic2s, a.topic3s, coalesce(a.log_contracts, []::VARCHAR[]) AS log_contracts
FROM (""" + RECEIPT_FLAT_SQL + """) r
LEFT JOIN (""" + TOPIC_ARRAYS_SQL.format(logs=LOG_INDEX_SQL) + """) a USING (block_number, block_hash, tx_hash)
"""

RECEIPT_DERIVED_SQL = """
SELECT r.*, cumulative_gas - coalesce(lag(cumulative_gas) OVER (
         PARTITION BY block_number, block_hash ORDER BY tx_index), 0) AS gas_used,
       coalesce(c.n, 0)::INT AS log_count
FROM (""" + RECEIPT_FLAT_SQL + """) r
LEFT JOIN (SELECT block_number, block_hash, tx_hash, count(*) AS n FROM (""" + LOG_INDEX_SQL + """)
           GROUP BY 1, 2, 3) c USING (block_number, block_hash, tx_hash)
"""

PAIRED_SQL = """
SELECT t.block_number, t.block_hash, t.tx_hash, t.tx_index, t.gas_price, t.src, t.dst, t.value,
       r.gas_used, r.post_status, r.tx_hash IS NOT NULL AS has_receipt
FROM (""" + TX_INDEX_SQL + """) t
LEFT JOIN (""" + RECEIPT_DERIVED_SQL + """) r USING (block_number, block_hash, tx_hash)
"""

FEES_SQL = """
SELECT h.block_number, h.block_hash, coalesce(f.n, 0)::BIGINT AS tx_count, coalesce(f.fees, 0)::HUGEINT AS fees
FROM (SELECT DISTINCT block_number, block_hash FROM header_feed) h
LEFT JOIN (SELECT block_number, block_hash, count(*) AS n,
                  coalesce(sum(CASE WHEN has_receipt THEN gas_price::HUGEINT * gas_used END), 0) AS fees
           FROM (""" + PAIRED_SQL + """) GROUP BY 1, 2) f USING (block_number, block_hash)
"""

BLOCK_REWARDS_SQL = """
SELECT f.block_number, f.block_hash, b.base, coalesce(u.n, 0)::INT AS uncles, f.fees,
       b.base + f.fees + coalesce(u.n, 0) * (b.base // 32) AS reward
FROM (""" + FEES_SQL + """) f
CROSS JOIN LATERAL (SELECT (CASE WHEN f.block_number < 4370000 THEN 5000000000000000000
                                 WHEN f.block_number < 7280000 THEN 3000000000000000000
                                 ELSE 2000000000000000000 END)::HUGEINT AS base) b
LEFT JOIN (SELECT block_number, block_hash, count(DISTINCT uncle_hash) AS n FROM (""" + UNCLE_INDEX_SQL + """)
           GROUP BY 1, 2) u USING (block_number, block_hash)
"""

STATE_INDEX_SQL = """
SELECT block_number, block_hash, state_path, seq, node_type, coalesce(leaf_key, '') AS state_leaf_key,
       true AS diff, balance, nonce, code_hash, storage_root
FROM state_diffs
QUALIFY row_number() OVER (PARTITION BY block_number, block_hash, state_path
  ORDER BY seq DESC, node_type DESC, coalesce(leaf_key, '') DESC, balance DESC NULLS LAST,
           nonce DESC NULLS LAST, code_hash DESC NULLS LAST, storage_root DESC NULLS LAST) = 1
"""

STORAGE_INDEX_SQL = """
SELECT block_number, block_hash, state_path, storage_path, seq, node_type,
       coalesce(slot_key, '') AS storage_leaf_key, true AS diff, slot_value
FROM storage_diffs
QUALIFY row_number() OVER (PARTITION BY block_number, block_hash, state_path, storage_path
  ORDER BY seq DESC, node_type DESC, coalesce(slot_key, '') DESC, slot_value DESC NULLS LAST) = 1
"""
