"""Point lookups, address and log search, and header joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import merge
from chainlake.operators.merge import B, latest_by_key
from chainlake.operators.ranges import match_ranges
from chainlake.plans import tables as t
from chainlake.plans.rewards import RECEIPT_TOPICS_SQL, receipt_topics
from chainlake.plans.tables import Index


def most_frequent(df: DataFrame, value: Column) -> Column:
    """Lazy scalar subquery: the most frequent non-null value, ties to the lowest."""
    counts = df.select(value.alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").count()
    return counts.orderBy(F.desc("count"), F.asc("_v")).limit(1).select("_v").scalar()


def hot_recipient(spark: SparkSession, root: str) -> Column:
    """The lower-cased recipient with the most transaction deliveries."""
    return most_frequent(Index(spark, root).feeds.tx_feed, F.lower("dst"))


def hot_event(spark: SparkSession, root: str) -> Column:
    """The most frequent first topic among log deliveries."""
    return most_frequent(Index(spark, root).feeds.log_feed, F.get("topics", 0))


HOT_RECIPIENT_SQL = """(SELECT lower(dst) FROM tx_feed WHERE dst IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1)"""
HOT_EVENT_SQL = """(SELECT topics[1] FROM log_feed WHERE len(topics) >= 1
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1)"""


def deliveries_of(feed: DataFrame, hit: Column, key: list[str]) -> DataFrame:
    """All deliveries of the rows that any delivery shows to match. Only these need merging before a lookup."""
    return feed.join(feed.where(hit).select(*key).distinct(), key, "left_semi")


def blocks_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Headers inside each resync request's inclusive height range."""
    idx = Index(spark, root)
    ranges = idx.feeds.resync_requests.select("request_id", "start_height", "stop_height")
    hits = match_ranges(idx.header_links, ranges, keep=["request_id"])
    return hits.select("request_id", *B, "block_time")


BLOCKS_IN_RANGE_SQL = """
SELECT r.request_id, h.block_number, h.block_hash, h.block_time
FROM (""" + t.HEADER_LATEST_SQL + """) h
JOIN resync_requests r ON h.block_number BETWEEN r.start_height AND r.stop_height
WHERE r.start_height <= r.stop_height
"""


def blocks_in_time_range(spark: SparkSession, root: str, start: int = 1_502_000_000,
                         stop: int = 1_505_000_000) -> DataFrame:
    """Headers whose block time (latest delivery) lies in ``[start, stop]``.

    A header whose latest delivery is in range has some delivery in range,
    so the time predicate is first pushed into the scan to find candidate
    headers; only their deliveries are then merged and checked again.
    """
    feed = Index(spark, root).feeds.header_feed
    in_range = F.col("block_time").between(start, stop)
    candidates = feed.where(in_range).select(*B).distinct()
    deliveries = feed.select(*B, "seq", "block_time").join(candidates, B, "left_semi")
    latest = latest_by_key(deliveries, B)
    return latest.where(in_range).select(*B, "block_time")


BLOCKS_IN_TIME_RANGE_SQL = """
SELECT block_number, block_hash, block_time FROM (""" + t.HEADER_LATEST_SQL + """)
WHERE block_time BETWEEN 1502000000 AND 1505000000
"""


def lookup_headers_by_hash(spark: SparkSession, root: str) -> DataFrame:
    """Header index rows for the block hash of every removal probe."""
    feeds = Index(spark, root).feeds
    keys = feeds.removal_probes.select("probe_id", "block_hash")
    wanted = feeds.header_feed.join(keys.select("block_hash").distinct(), "block_hash", "left_semi")
    return keys.join(Index.from_frames(spark, root, {"header_feed": wanted}).header_facts, "block_hash").select(
        "probe_id", "block_number", "block_hash", "parent_hash", "times_validated")


LOOKUP_HEADERS_BY_HASH_SQL = """
SELECT p.probe_id, h.block_number, h.block_hash, h.parent_hash, h.times_validated
FROM removal_probes p JOIN (""" + t.HEADER_INDEX_SQL + """) h USING (block_hash)
"""


def transactions_by_address(spark: SparkSession, root: str, address: str | None = None) -> DataFrame:
    """Indexed transactions sent or received by ``address`` (case ignored);
    by default the busiest recipient."""
    a = F.lit(address.lower()) if address else hot_recipient(spark, root)
    sent = F.lower("src") == a
    got = F.lower("dst") == a
    wanted = deliveries_of(Index(spark, root).feeds.tx_feed, sent | got, B + ["tx_hash"])
    tx = Index.from_frames(spark, root, {"tx_feed": wanted}).transaction_facts
    role = F.when(sent & got, "both").when(sent, "sender").otherwise("recipient")
    return tx.where(sent | got).select(*B, "tx_hash", "tx_index", role.alias("role"), "value")


TRANSACTIONS_BY_ADDRESS_SQL = """
WITH a AS (SELECT """ + HOT_RECIPIENT_SQL + """ AS a)
SELECT block_number, block_hash, tx_hash, tx_index,
       CASE WHEN lower(src) = a AND lower(dst) = a THEN 'both'
            WHEN lower(src) = a THEN 'sender' ELSE 'recipient' END AS role, value
FROM (""" + t.TX_INDEX_SQL + """), a WHERE lower(src) = a OR lower(dst) = a
"""


def receipts_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Receipts of contract creations, keyed by the lower-cased new address."""
    r = Index(spark, root).receipts_flat
    return r.where(F.col("contract") != "").select(F.lower("contract").alias("contract"), *B, "tx_hash")


RECEIPTS_BY_CONTRACT_SQL = """
SELECT lower(contract) AS contract, block_number, block_hash, tx_hash FROM (""" + t.RECEIPT_FLAT_SQL + """)
WHERE contract <> ''
"""


def filter_receipts_by_logs(receipts: DataFrame, contracts: Column | None, topics: list[Column | None]) -> DataFrame:
    """Receipts whose arrays overlap each non-empty filter list.

    ``contracts`` and each of the four ``topics`` entries are array columns
    (or None for no filter). Matching is OR within a list and AND across
    lists, and may combine different logs of one receipt.
    """
    cond = F.lit(True)
    if contracts is not None:
        cond = cond & F.coalesce(F.arrays_overlap("log_contracts", contracts), F.lit(False))
    for i, values in enumerate(topics):
        if values is not None:
            cond = cond & F.coalesce(F.arrays_overlap(f"topic{i}s", values), F.lit(False))
    return receipts.where(cond)


def receipts_by_logs(spark: SparkSession, root: str) -> DataFrame:
    """Receipts with a log from the busiest recipient and a log carrying the
    most frequent event signature as first topic."""
    arrays = receipt_topics(spark, root)
    out = filter_receipts_by_logs(arrays, F.array(hot_recipient(spark, root)),
                                  [F.array(hot_event(spark, root)), None, None, None])
    return out.select(*B, "tx_hash")


RECEIPTS_BY_LOGS_SQL = """
WITH r AS (""" + RECEIPT_TOPICS_SQL + """)
SELECT block_number, block_hash, tx_hash FROM r
WHERE list_contains(log_contracts, """ + HOT_RECIPIENT_SQL + """)
  AND coalesce(list_contains(topic0s, """ + HOT_EVENT_SQL + """), false)
"""


def logs_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Indexed logs of the busiest recipient whose first topic is the most
    frequent event signature (both in the same log)."""
    hit = (F.lower("address") == hot_recipient(spark, root)) & (F.get("topics", 0) == hot_event(spark, root))
    wanted = deliveries_of(Index(spark, root).feeds.log_feed, hit, B + ["log_index"])
    logs = Index.from_frames(spark, root, {"log_feed": wanted}).log_facts
    return logs.where(hit).select(*B, "log_index", "tx_hash", F.size("topics").alias("topic_count"))


LOGS_BY_TOPIC_SQL = """
SELECT block_number, block_hash, log_index, tx_hash, len(topics) AS topic_count FROM (""" + t.LOG_INDEX_SQL + """)
WHERE lower(address) = """ + HOT_RECIPIENT_SQL + " AND topics[1] = " + HOT_EVENT_SQL


def node_history(spark: SparkSession, root: str, leaf_key: str | None = None) -> DataFrame:
    """Every indexed change to one account's state node, on every fork;
    by default the account with the most state-diff rows."""
    idx = Index(spark, root)
    k = F.lit(leaf_key) if leaf_key else most_frequent(idx.feeds.state_diffs, F.col("leaf_key"))
    # A node whose latest delivery carries the key has some delivery with
    # it: the key filter goes into the scan to find candidate nodes, and
    # only their deliveries are merged.
    diffs = idx.feeds.state_diffs
    nodes = B + ["state_path"]
    candidates = diffs.where(F.col("leaf_key") == k).select(*nodes).distinct()
    state = merge.upsert_state(diffs.join(candidates, nodes, "left_semi"))
    return state.where(F.col("state_leaf_key") == k).select(
        *B, "state_path", "node_type",
        F.when(F.col("node_type") == 2, F.col("balance")).alias("balance"),
        F.when(F.col("node_type") == 2, F.col("nonce")).alias("nonce"))


NODE_HISTORY_SQL = """
SELECT block_number, block_hash, state_path, node_type,
       CASE WHEN node_type = 2 THEN balance END AS balance, CASE WHEN node_type = 2 THEN nonce END AS nonce
FROM (""" + t.STATE_INDEX_SQL + """)
WHERE state_leaf_key = (SELECT leaf_key FROM state_diffs WHERE leaf_key IS NOT NULL
                        GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1)
"""


def block_transactions(spark: SparkSession, root: str) -> DataFrame:
    idx = Index(spark, root)
    return idx.header_links.join(idx.transaction_facts, B).select(
        *B, "block_time", "tx_hash", "tx_index", "src", "dst")


BLOCK_TRANSACTIONS_SQL = """
SELECT h.block_number, h.block_hash, h.block_time, x.tx_hash, x.tx_index, x.src, x.dst
FROM (""" + t.HEADER_LATEST_SQL + ") h JOIN (" + t.TX_INDEX_SQL + """) x USING (block_number, block_hash)
"""


def block_receipts(spark: SparkSession, root: str) -> DataFrame:
    idx = Index(spark, root)
    txs = idx.header_keys.join(idx.transaction_facts.select(*B, "tx_hash", "tx_index"), B)
    return txs.join(idx.receipts_flat.select(*B, "tx_hash", "post_status", "post_state", "contract"),
                    B + ["tx_hash"]).select(*B, "tx_hash", "tx_index", "post_status", "post_state", "contract")


BLOCK_RECEIPTS_SQL = """
SELECT x.block_number, x.block_hash, x.tx_hash, x.tx_index, r.post_status, r.post_state, r.contract
FROM (SELECT DISTINCT block_number, block_hash FROM header_feed) h
JOIN (""" + t.TX_INDEX_SQL + """) x USING (block_number, block_hash)
JOIN (""" + t.RECEIPT_FLAT_SQL + """) r USING (block_number, block_hash, tx_hash)
"""


def block_accounts(spark: SparkSession, root: str) -> DataFrame:
    idx = Index(spark, root)
    st = idx.header_keys.join(idx.state.select(*B, "state_path", "node_type", "state_leaf_key"), B)
    acc = idx.accounts.select(*B, "state_path", "balance", "nonce")
    return st.join(acc, B + ["state_path"], "left").select(
        *B, "state_path", "node_type", "state_leaf_key", "balance", "nonce")


BLOCK_ACCOUNTS_SQL = """
SELECT s.block_number, s.block_hash, s.state_path, s.node_type, s.state_leaf_key,
       CASE WHEN s.node_type = 2 THEN s.balance END AS balance, CASE WHEN s.node_type = 2 THEN s.nonce END AS nonce
FROM (SELECT DISTINCT block_number, block_hash FROM header_feed) h
JOIN (""" + t.STATE_INDEX_SQL + """) s USING (block_number, block_hash)
"""


def block_storage(spark: SparkSession, root: str) -> DataFrame:
    idx = Index(spark, root)
    st = idx.header_keys.join(idx.state.select(*B, "state_path", "state_leaf_key"), B)
    sg = idx.storage.select(*B, "state_path", "storage_path", "storage_leaf_key", "node_type")
    return st.join(sg, B + ["state_path"]).select(
        *B, "state_path", "storage_path", "state_leaf_key", "storage_leaf_key", "node_type")


BLOCK_STORAGE_SQL = """
SELECT g.block_number, g.block_hash, g.state_path, g.storage_path, s.state_leaf_key, g.storage_leaf_key, g.node_type
FROM (SELECT DISTINCT block_number, block_hash FROM header_feed) h
JOIN (""" + t.STATE_INDEX_SQL + """) s USING (block_number, block_hash)
JOIN (""" + t.STORAGE_INDEX_SQL + """) g USING (block_number, block_hash, state_path)
"""
