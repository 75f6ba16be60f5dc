"""Keyed merges: turn feed deliveries into index tables.

Every index table is keyed by ``B = (block_number, block_hash)`` of its owning
header plus its own natural key. A delivery is identified by its ``seq``;
the row with the greatest ``seq`` wins, and rows are never removed for being
absent from a later delivery.

The merge is one ``groupBy(key).agg(max(struct(seq, values)))``: Spark runs
it as a partial (map-side) aggregation, so redeliveries and duplicate rows
collapse before the shuffle, and a hot key never has to be held whole in one
task. Nothing prunes columns inside that struct, so a job that needs no call
data, log data or bloom filters drops them from the feed first; the merges take
feeds without these columns. Ties on ``seq`` (one delivery holding a key twice) resolve to the
greatest value struct, which keeps the merge deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

B = ["block_number", "block_hash"]


def latest_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str] | None = None,
                  order: str = "seq", extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key with the non-key columns of the greatest-``order`` row.

    ``order`` is kept in the output (as the winning row's value).
    """
    if values is None:
        values = [c for c in df.columns if c not in keys and c != order]
    win = F.max(F.struct(order, *values)).alias("_win")
    out = df.groupBy(*keys).agg(win, *extra_aggs)
    rest = [c for c in out.columns if c not in set(keys) | {"_win"}]
    return out.select(*keys, *[F.col(f"_win.{n}").alias(n) for n in [order, *values]], *rest)


def merge_latest(existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                 order: str = "seq") -> DataFrame:
    """Upsert ``incoming`` rows into ``existing`` (same columns): last write wins."""
    rows = incoming if existing is None else existing.unionByName(incoming)
    return latest_by_key(rows, keys, order=order)


# ---------------------------------------------------------------- headers

HEADER_VALUES = ["parent_hash", "uncle_root", "state_root", "tx_root", "receipt_root", "coinbase",
                 "difficulty", "gas_limit", "gas_used", "block_time", "bloom", "extra_data",
                 "source_id", "delivered_at"]


def _header_aggregate(feed: DataFrame) -> DataFrame:
    """Per B: latest values, latest non-null total difficulty, delivery count."""
    td_seq = F.when(F.col("total_difficulty").isNotNull(), F.col("seq"))
    return latest_by_key(
        feed, B, [c for c in HEADER_VALUES if c in feed.columns],
        extra_aggs=[F.max_by("total_difficulty", td_seq).alias("td"),
                    F.max(td_seq).alias("td_seq"),
                    F.count(F.lit(1)).cast("int").alias("deliveries")])


def header_index(header_feed: DataFrame) -> DataFrame:
    """The header index built from scratch: one row per distinct B.

    ``times_validated`` counts every delivery of B; ``last_seq`` is the
    winning delivery.
    """
    agg = _header_aggregate(header_feed)
    return (agg.withColumnRenamed("seq", "last_seq")
               .withColumnRenamed("deliveries", "times_validated"))


def upsert_headers(existing: DataFrame | None, incoming_feed: DataFrame) -> DataFrame:
    """Merge header deliveries into an existing header index.

    A new key is inserted with ``times_validated`` 1 and every further
    delivery overwrites the values and adds one; ``td`` is only overwritten
    by a non-null value. The result depends only on the set of deliveries,
    not on how they were split between ``existing`` and ``incoming``.
    """
    inc = header_index(incoming_feed)
    return inc if existing is None else merge_header_indexes(existing, inc)


HEADER_STATE = ["last_seq"] + HEADER_VALUES


def merge_header_indexes(existing: DataFrame, inc: DataFrame) -> DataFrame:
    """Combine two header indexes built from disjoint sets of deliveries."""
    cols = [c for c in HEADER_STATE if c in inc.columns]
    e = existing.select(*B, F.struct(*cols).alias("e"), F.col("td").alias("e_td"),
                        F.col("td_seq").alias("e_td_seq"), F.col("times_validated").alias("e_n"))
    i = inc.select(*B, F.struct(*cols).alias("i"), F.col("td").alias("i_td"),
                   F.col("td_seq").alias("i_td_seq"), F.col("times_validated").alias("i_n"))
    j = e.join(i, B, "full_outer")
    newer = F.col("e").isNull() | (F.col("i").isNotNull() & (F.col("i.last_seq") > F.col("e.last_seq")))
    win = F.when(newer, F.col("i")).otherwise(F.col("e"))
    td_newer = F.coalesce(F.col("i_td_seq") > F.coalesce(F.col("e_td_seq"), F.lit(-1)), F.lit(False))
    return j.select(
        *B, *[win[c].alias(c) for c in cols],
        F.when(td_newer, F.col("i_td")).otherwise(F.col("e_td")).alias("td"),
        F.when(td_newer, F.col("i_td_seq")).otherwise(F.col("e_td_seq")).alias("td_seq"),
        (F.coalesce(F.col("e_n"), F.lit(0)) + F.coalesce(F.col("i_n"), F.lit(0))).cast("int")
        .alias("times_validated"))


# ---------------------------------------------------------------- child tables

def upsert_uncles(uncle_feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Uncle index: last write wins per including header and uncle hash."""
    rows = uncle_feed.select(*B, "uncle_hash", "seq",
                             F.col("uncle_parent_hash").alias("parent_hash"),
                             "uncle_number", "uncle_coinbase")
    return merge_latest(existing, rows, B + ["uncle_hash"])


def upsert_transactions(tx_feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Transaction index: last write wins per header and tx hash.

    A missing recipient (contract creation) is stored as the empty string.
    """
    rows = tx_feed.select(*B, "tx_hash", "seq", "tx_index", "src",
                          F.coalesce(F.col("dst"), F.lit("")).alias("dst"),
                          *[F.col("input").alias("tx_data") for c in tx_feed.columns if c == "input"],
                          "value", "gas_price", "gas", "nonce")
    return merge_latest(existing, rows, B + ["tx_hash"])


MAX_TOPICS = 4


def upsert_logs_all(log_feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merged logs per (B, log_index), before the topic-count check."""
    rows = log_feed.select(*B, "log_index", "seq", "tx_hash", "tx_index", "address", "topics",
                           *[c for c in log_feed.columns if c == "data"])
    return merge_latest(existing, rows, B + ["log_index"])


def upsert_logs(log_feed: DataFrame, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Flat log index and its rejects (logs with more than four topics)."""
    merged = upsert_logs_all(log_feed, existing)
    bad = F.size("topics") > MAX_TOPICS
    return merged.where(~bad), merged.where(bad)


def receipt_log_arrays(logs: DataFrame) -> DataFrame:
    """Per receipt (B, tx_hash): topic arrays by position and emitters.

    ``topic{i}s`` holds the i-th topic of each log that has one, in log
    order, duplicates kept, and is null when no log has position i.
    ``log_contracts`` holds the distinct lower-cased emitters, sorted.
    ``max_topics`` is the largest topic count of any of its logs.
    """
    per_log = F.sort_array(F.collect_list(F.struct("log_index", "topics", "address")))
    g = logs.groupBy(*B, "tx_hash").agg(per_log.alias("_logs"))

    def topic_at(i):
        return lambda x: F.get(x["topics"], i)

    topic_cols = []
    for i in range(MAX_TOPICS):
        picked = F.filter(F.transform("_logs", topic_at(i)), lambda t: t.isNotNull())
        topic_cols.append(F.when(F.size(picked) > 0, picked).alias(f"topic{i}s"))
    contracts = F.array_sort(F.array_distinct(F.transform("_logs", lambda x: F.lower(x["address"]))))
    return g.select(*B, "tx_hash", *topic_cols, contracts.alias("log_contracts"),
                    F.array_max(F.transform("_logs", lambda x: F.size(x["topics"]))).alias("max_topics"),
                    F.size("_logs").alias("log_count"))


def upsert_receipts(receipt_feed: DataFrame, log_index: DataFrame,
                    existing: DataFrame | None = None) -> DataFrame:
    """Receipt index: one per transaction of each header, outcome normalised.

    Before Byzantium a receipt carries a post-state root instead of a
    status; ``post_status`` is then 0, which does not mean failure.
    ``log_index`` is the flat log index whose logs fill the topic arrays.
    """
    rows = receipt_feed.select(
        *B, "tx_hash", "seq", "tx_index", "cumulative_gas",
        F.coalesce(F.col("status"), F.lit(0)).alias("post_status"),
        F.coalesce(F.regexp_replace("post_state", "^0x", ""), F.lit("")).alias("post_state"),
        F.coalesce(F.col("contract_address"), F.lit("")).alias("contract"),
        F.col("status").isNull().alias("pre_byzantium"))
    merged = merge_latest(existing, rows, B + ["tx_hash"])
    arrays = receipt_log_arrays(log_index).drop("max_topics", "log_count")
    out = merged.join(arrays, B + ["tx_hash"], "left")
    return out.withColumn("log_contracts", F.coalesce("log_contracts", F.array().cast("array<string>")))


def upsert_state(state_diffs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """State-node index: last write wins per header and trie path.

    The empty path is the root. A missing leaf key is stored as ``''``.
    Account fields of leaves ride along for ``upsert_accounts``.
    """
    rows = state_diffs.select(
        *B, "state_path", "seq", "node_type",
        F.coalesce(F.col("leaf_key"), F.lit("")).alias("state_leaf_key"),
        F.lit(True).alias("diff"), "balance", "nonce", "code_hash", "storage_root")
    return merge_latest(existing, rows, B + ["state_path"])


def upsert_accounts(state_index: DataFrame) -> DataFrame:
    """Account index: values of state nodes whose winning row is a leaf."""
    return state_index.where(F.col("node_type") == 2).select(
        *B, "state_path", "balance", "nonce", "code_hash", "storage_root")


def upsert_storage(storage_diffs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Storage-node index: last write wins per state node and storage path."""
    rows = storage_diffs.select(
        *B, "state_path", "storage_path", "seq", "node_type",
        F.coalesce(F.col("slot_key"), F.lit("")).alias("storage_leaf_key"),
        F.lit(True).alias("diff"), "slot_value")
    return merge_latest(existing, rows, B + ["state_path", "storage_path"])


SOURCE_KEY = ["genesis_block", "network_id", "node_id", "chain_id"]


def upsert_sources(data_sources: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Data-source registry: a repeat registration only changes the client name."""
    rows = data_sources.select(*SOURCE_KEY, "source_id", "client_name", "registered_at",
                               F.lit(1).cast("long").alias("registrations"))
    if existing is not None:
        rows = existing.select(*rows.columns).unionByName(rows)
    latest = F.max_by(F.struct("client_name", "source_id"),
                      F.struct("registered_at", "client_name", "source_id"))
    out = rows.groupBy(*SOURCE_KEY).agg(latest.alias("_w"), F.max("registered_at").alias("registered_at"),
                                        F.sum("registrations").alias("registrations"))
    return out.select("_w.source_id", *SOURCE_KEY, "_w.client_name", "registrations", "registered_at")
