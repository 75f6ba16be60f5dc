"""Upserting a set of deliveries into stored index tables.

Micro-batch sync, backfill and resync all end the same way: some header
deliveries (with the child rows delivered alongside them) must be merged
into index tables that already exist. ``apply_deliveries`` does that while
reading and rewriting only the height buckets the deliveries touch:

* child tables are last-write-wins by ``seq``, so applying the same
  deliveries twice changes nothing;
* accounts are re-derived from the merged state nodes of those buckets, and
  receipt topic arrays from the merged logs;
* headers add the new deliveries to ``times_validated``, and their rewards are
  recomputed from the merged child tables;
* all tables change in one step, so nobody sees half a block. The dataset
  records the last micro-batch applied to it in the same step, and a replay of
  that batch is skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import content, merge, rewards
from chainlake.operators.merge import B
from chainlake.plans.tables import HEADER_COLUMNS, Index
from chainlake.schemas import FEEDS
from chainlake.sources import store
from chainlake.sources.feeds import Feeds

CHILD_KEYS = {
    "uncles": B + ["uncle_hash"],
    "transactions": B + ["tx_hash"],
    "receipts": B + ["tx_hash"],
    "logs": B + ["log_index"],
    "state": B + ["state_path"],
    "storage": B + ["state_path", "storage_path"],
}

DELIVERY_FEEDS = ["header_feed", "uncle_feed", "tx_feed", "receipt_feed", "log_feed", "state_diffs",
                  "storage_diffs"]

# Stored header columns: the index columns plus the merge state that makes
# later upserts exact (winning delivery, td delivery).
HEADER_STORED = HEADER_COLUMNS + ["coinbase", "last_seq"] + \
    [c for c in merge.HEADER_VALUES if c not in HEADER_COLUMNS + ["coinbase"]] + ["td_seq"]


CHILD_FEEDS = DELIVERY_FEEDS[1:]


def archive_feeds(spark: SparkSession, root: str, archive: str, width: int | None = None) -> None:
    """Lay the delivery feeds of ``root`` out by height bucket in the dataset ``archive``, which ``delivered_with`` can read in parts."""
    feeds = Feeds(spark, root)
    with store.change(spark, archive, width) as tables:
        store.run_concurrently([lambda n=n: tables.write(n, getattr(feeds, n)) for n in DELIVERY_FEEDS])


def in_buckets(buckets: list[int], width: int) -> Column:
    """Whether a row's height is in one of the sorted buckets, as ranges that a scan can skip files and row groups by."""
    ends = [i for i in range(len(buckets)) if i + 1 == len(buckets) or buckets[i + 1] != buckets[i] + 1]
    starts = [0] + [i + 1 for i in ends[:-1]]
    runs = [F.col("block_number").between(buckets[i] * width, (buckets[j] + 1) * width - 1) for i, j in zip(starts, ends)]
    return reduce(Column.__or__, runs, F.lit(False))


def archived_headers(spark: SparkSession, root: str, ranges: DataFrame) -> DataFrame:
    """Header deliveries of a dataset root or archive that may lie in the ranges (``start_height``, ``stop_height``)."""
    archive = store.Tables(spark, root)
    if "header_feed" not in archive:
        return Feeds(spark, root).header_feed
    buckets = store.touched_buckets(ranges, archive.buckets("header_feed"), archive.width)
    return archive.read("header_feed", buckets).drop(store.BUCKET)


def delivered_with(spark: SparkSession, root: str, headers: DataFrame) -> dict[str, DataFrame]:
    """The given header deliveries and the child rows delivered with them.

    ``root`` holds feeds as files, or as an archive by height bucket. Only
    the buckets that the headers are in are read, however far they are apart.
    """
    archive, feeds = store.Tables(spark, root), Feeds(spark, root)
    frames = {"header_feed": headers}
    buckets = store.buckets_of(headers, width=archive.width)
    if not buckets:
        return frames
    seqs = headers.select("seq")
    for name in CHILD_FEEDS:
        child = archive.read(name, buckets).drop(store.BUCKET) if name in archive else getattr(feeds, name).where(
            in_buckets(buckets, archive.width))
        frames[name] = child.join(seqs, "seq", "left_semi")
    return frames


def child_tables(idx: Index) -> dict[str, DataFrame]:
    """Child index tables with the ``seq`` of their winning delivery."""
    return {"uncles": idx.uncles, "transactions": idx.transactions, "receipts": idx.receipts_flat,
            "logs": idx.logs, "state": idx.state, "storage": idx.storage}


def header_rows(idx: Index) -> DataFrame:
    """Stored header rows built from scratch (with rewards)."""
    return idx.headers.join(idx.block_rewards.select(*B, "reward"), B, "left").select(*HEADER_STORED)


def with_log_arrays(receipts: DataFrame, logs: DataFrame) -> DataFrame:
    """Receipts with their topic arrays and emitters, which come from the logs."""
    arrays = merge.receipt_log_arrays(logs).drop("max_topics", "log_count")
    return receipts.drop(*[c for c in arrays.columns if c not in B + ["tx_hash"]]).join(arrays, B + ["tx_hash"], "left") \
        .withColumn("log_contracts", F.coalesce("log_contracts", F.array().cast("array<string>")))


def _replace(tables: store.Tables, name: str, rows: DataFrame, buckets: list[int]) -> None:
    if name in tables:
        tables.replace(name, rows, buckets)
    else:
        tables.write(name, rows)


def _merge(tables: store.Tables, name: str, rows: DataFrame, buckets: list[int]) -> None:
    """Merge deliveries into the buckets they touch. Stored rows of other heights are copied without a shuffle."""
    if name not in tables:
        tables.write(name, rows)
        return
    stored, heights = tables.read(name, buckets).select(*rows.columns, store.BUCKET), rows.select("block_number").distinct()
    merged = merge.merge_latest(stored.join(heights, "block_number", "left_semi").select(*rows.columns), rows, CHILD_KEYS[name])
    merged = merged.withColumn(store.BUCKET, store.bucket_of("block_number", tables.width)).hint("rebalance", store.BUCKET)
    tables.replace(name, stored.join(heights, "block_number", "left_anti").unionByName(merged), buckets, placed=True)


def stored_rewards(tables: store.Tables, keys: DataFrame, buckets: list[int] | None = None) -> DataFrame:
    """Rewards of the given headers from the child tables (of the listed buckets, or all of them)."""
    logs, receipts, transactions, uncles = (tables.read(name, buckets).drop(store.BUCKET)
                                            for name in ("logs", "receipts", "transactions", "uncles"))
    derived = rewards.derive_receipt_fields(receipts, logs)
    fees = rewards.transaction_fees(keys, rewards.pair_receipts(transactions, derived))
    return rewards.block_rewards(fees, uncles).select(*B, "reward")


def apply_deliveries(spark: SparkSession, dataset: str, frames: dict[str, DataFrame], batch_id: int | None = None) -> None:
    """Merge deliveries (feed name -> rows) into the index tables of ``dataset``.

    ``frames`` must hold ``header_feed``; missing child feeds count as empty.
    Only the height buckets of the delivered headers are touched. A
    ``batch_id`` that the dataset has seen already changes nothing.
    """
    tables = store.Tables(spark, dataset)
    if batch_id is not None:
        if tables.batch is not None and batch_id <= tables.batch:
            return
        tables.batch = batch_id
    merge_deliveries(tables, frames)
    tables.commit()


def merge_deliveries(tables: store.Tables, frames: dict[str, DataFrame]) -> None:
    full = {name: frames.get(name, tables.spark.createDataFrame([], FEEDS[name])) for name in DELIVERY_FEEDS}
    idx = Index.from_frames(tables.spark, "", full)
    headers = frames["header_feed"]
    buckets = store.buckets_of(headers, width=tables.width)
    if not buckets and "headers" in tables:
        return
    children = child_tables(idx)
    if "terms" in tables:
        put_terms(tables, {"headers": headers, "transactions": children["transactions"], "logs": children["logs"]}, buckets)
    receipts = children.pop("receipts")
    store.run_concurrently([lambda n=n, r=r: _merge(tables, n, r, buckets) for n, r in children.items()])
    # Accounts follow from the merged state nodes, and receipts' topics from the merged logs.
    if "receipts" in tables:
        stored = tables.read("receipts", buckets).select(*receipts.columns)
        receipts = merge.merge_latest(stored, receipts, CHILD_KEYS["receipts"])
    state, logs = (tables.read(name, buckets).drop(store.BUCKET) for name in ("state", "logs"))
    store.run_concurrently([lambda: _replace(tables, "accounts", merge.upsert_accounts(state), buckets),
                            lambda: _replace(tables, "receipts", with_log_arrays(receipts, logs), buckets)])

    rows = merge.header_index(headers)
    new_rewards = stored_rewards(tables, rows.select(*B), buckets)
    if "headers" in tables:
        stored = tables.read("headers", buckets)
        rows = merge.merge_header_indexes(stored, rows).join(
            stored.select(*B, F.col("reward").alias("_stored")), B, "left").join(new_rewards, B, "left") \
            .withColumn("reward", F.coalesce("reward", "_stored"))
    else:
        rows = rows.join(new_rewards, B, "left")
    _replace(tables, "headers", rows.select(*HEADER_STORED), buckets)


def put_blobs(tables: store.Tables, writes: DataFrame) -> None:
    """Append blob writes whose key the blob table lacks; the first write of a key wins.

    Of the table only the keys are read, and only in buckets that the writes fall into.
    """
    if "blobs" in tables:
        buckets = [row[0] for row in writes.select(store.hash_bucket("blob_key")).distinct().collect()]  # 64 at most
        writes = content.blobs_to_append(writes, tables.read("blobs", buckets).select("blob_key"))
    else:
        writes = content.put_blobs(writes)
    tables.append("blobs", writes.withColumn(store.BUCKET, store.hash_bucket("blob_key")))


TERM_TABLES = ["headers", "transactions", "logs"]


def row_terms(name: str, rows: DataFrame) -> DataFrame:
    """What the rows of a table are looked up by: ``kind``, ``term`` and the row's ``block_number``."""
    def term(kind: str | Column, value: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("term"))

    if name == "headers":
        terms = F.array(term("block", F.col("block_hash")))
    elif name == "transactions":
        terms = F.array(term("transaction", F.col("tx_hash")), term("account", F.lower("src")), term("account", F.lower("dst")))
    else:
        topics = F.transform("topics", lambda topic, i: term(F.concat(F.lit("topic"), i.cast("string")), topic))
        terms = F.concat(F.array(term("emitter", F.lower("address"))), F.coalesce(topics, F.array().cast("array<struct<kind:string,term:string>>")))
    return rows.select("block_number", F.inline(terms)).where("term != ''")


def put_terms(tables: store.Tables, rows: dict[str, DataFrame], buckets: list[int] | None = None) -> None:
    """Add the height buckets of some rows' terms to the ``terms`` table. ``buckets`` lists them, if known: other terms are not read."""
    terms = reduce(DataFrame.unionByName, [row_terms(name, df) for name, df in rows.items()]).select(
        "kind", "term", store.bucket_of("block_number", tables.width).alias("height_bucket")).distinct()
    terms = terms.withColumn(store.BUCKET, store.hash_bucket("term"))
    if "terms" in tables:
        stored = tables.read("terms")
        stored = stored if buckets is None else stored.where(F.col("height_bucket").isin(buckets))
        terms = terms.join(stored, ["kind", "term", "height_bucket", store.BUCKET], "left_anti")
    tables.append("terms", terms)


def put_references(tables: store.Tables, references: DataFrame) -> None:
    """Note which index rows' bytes each blob holds, so that a blob can go when its last row does."""
    new = references.select("kind", *B, "blob_key")
    buckets = store.buckets_of(new, width=tables.width)
    if "references" in tables:
        new = new.unionByName(tables.read("references", buckets).select(*new.columns))
    _replace(tables, "references", new.distinct(), buckets)


def put_names(tables: store.Tables, names: DataFrame) -> None:
    """Add addresses to the directory from hashed account keys to plain addresses."""
    names = names.select("leaf_key", "address").withColumn(store.BUCKET, store.hash_bucket("leaf_key"))
    tables.append("names", names.join(tables.read("names").select("leaf_key"), "leaf_key", "left_anti") if "names" in tables else names)


def named_state(spark: SparkSession, dataset: str) -> DataFrame:
    """The state index with the plain ``address`` of each known account, whichever block it was first seen in; '' for others."""
    tables = store.Tables(spark, dataset)
    names = tables.read("names").select(F.col("leaf_key").alias("state_leaf_key"), "address")
    return tables.read("state").join(names, "state_leaf_key", "left").withColumn("address", F.coalesce("address", F.lit("")))


def index_rows(spark: SparkSession, frames: dict[str, DataFrame], blobs: DataFrame, dataset: str) -> DataFrame:
    """Load ready-made index rows (feed-shaped frames) whose blobs are stored.

    A delivery whose header blob (keyed by its block hash) is not in
    ``blobs`` is rejected whole: none of its rows is indexed. Storage rows
    are kept only under leaf state nodes of the same delivery. Returns the
    rejected deliveries (``seq``).
    """
    from chainlake.functions.cid import key_from_hash

    headers = frames["header_feed"]
    keys = headers.select("seq", key_from_hash(F.col("block_hash")).alias("blob_key"))
    missing = keys.join(blobs.select("blob_key"), "blob_key", "left_anti").select("seq").distinct()
    kept = {name: df.join(missing, "seq", "left_anti") for name, df in frames.items()}
    if "storage_diffs" in kept and "state_diffs" in kept:
        leaves = kept["state_diffs"].where(F.col("node_type") == 2).select("seq", "block_hash", "state_path")
        kept["storage_diffs"] = kept["storage_diffs"].join(leaves, ["seq", "block_hash", "state_path"], "left_semi")
    apply_deliveries(spark, dataset, kept)
    return missing
