"""Indexing header deliveries as they arrive, and the insert notification feed.

``sync_stream`` reads header deliveries as a stream. Each micro-batch picks
up the child rows delivered with those headers (joined by ``seq``), upserts
them and the headers into the stored index tables in one step, rewriting
only the height buckets the batch touches. There is no watermark and no
de-duplication: forks coexist and every delivery raises the validation
count. A replayed micro-batch must not count twice, so the dataset records
the last batch in the same step and skips a replay of it.

``insert_feed`` and ``insert_feed_children`` emit one notification per newly
inserted index key: a micro-batch's events are anti-joined against those of
earlier batches (pruned to the batch's height buckets) and appended under the
batch id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.operators.merge import B
from chainlake.plans import ingest
from chainlake.plans import tables as t
from chainlake.session import scratch_path
from chainlake.sources import store
from chainlake.streaming.runner import BATCH, read_feed_stream, run_available

TOPIC = "postgraphile:"

# Index tables that each child feed fills, and their keys within a block.
CHILD_TABLES = {
    "uncle_feed": {"uncle_cids": ["uncle_hash"]},
    "tx_feed": {"transaction_cids": ["tx_hash"]},
    "receipt_feed": {"receipt_cids": ["tx_hash"]},
    "state_diffs": {"state_cids": ["state_path"], "state_accounts": ["state_path"]},
    "storage_diffs": {"storage_cids": ["state_path", "storage_path"]},
}

EVENT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("body", T.StringType()), T.StructField(store.BUCKET, T.LongType()),
    T.StructField(BATCH, T.LongType()),
])


# ------------------------------------------------------------------ insert feed

def insert_events(rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """One notification per index key in ``rows``, with its smallest ``seq``.

    The body names the table, the block and the other keys; trie paths are
    written as hex.
    """
    if table == "state_accounts":
        rows = rows.where(F.col("node_type") == 2)
    first = rows.groupBy(*B, *keys).agg(F.min("seq").alias("seq"))
    binary = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.BinaryType)}
    others = [F.lower(F.hex(k)) if k in binary else F.col(k) for k in keys]
    body = F.concat(F.lit(f'{{"__node__":["{table}",'), F.col("block_number").cast("string"),
                    *[part for k in (F.col("block_hash"), *others) for part in (F.lit(',"'), k, F.lit('"'))], F.lit("]}"))
    return first.select(F.lit(TOPIC + table).alias("topic"), *B, "seq", body.alias("body"))


def notify(spark: SparkSession, root: str, feed: str, tables: dict[str, list[str]], out: str) -> DataFrame:
    """Stream one feed and append a notification for every key that is new to ``tables``."""
    events = f"{out}/events"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = reduce(DataFrame.unionByName, [insert_events(batch, table, keys) for table, keys in tables.items()]) \
            .withColumn(store.BUCKET, store.bucket_of("block_number"))
        if store.path_exists(spark, events):
            buckets = store.buckets_of(batch)
            prior = spark.read.schema(EVENT_SCHEMA).parquet(events) \
                .where((F.col(BATCH) < batch_id) & F.col(store.BUCKET).isin(*buckets))
            new = new.join(prior.select("topic", "body"), ["topic", "body"], "left_anti")
        new.select(*[f.name for f in EVENT_SCHEMA.fields if f.name != BATCH], F.lit(batch_id).cast("long").alias(BATCH)) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(store.BUCKET, BATCH).parquet(events)

    columns = {k for keys in tables.values() for k in keys} | ({"node_type"} if "state_accounts" in tables else set())
    run_available(read_feed_stream(spark, root, feed).select(*B, "seq", *sorted(columns)), f"{out}/checkpoint", on_batch,
                  output_mode="append")
    if not store.path_exists(spark, events):
        return spark.createDataFrame([], EVENT_SCHEMA).select("topic", *B, "seq", "body")
    return spark.read.schema(EVENT_SCHEMA).parquet(events).select("topic", *B, "seq", "body")


def insert_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the insert notification feed over all header deliveries in ``root``."""
    return notify(spark, root, "header_feed", {"header_cids": []}, out or scratch_path(spark, "insert-feed"))


def insert_feed_children(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the notification feeds of all tables below the headers. Each feed
    has its own stream, so a slow one doesn't hold up the others."""
    out = out or scratch_path(spark, "insert-feed-children")
    with ThreadPoolExecutor(len(CHILD_TABLES)) as pool:
        parts = pool.map(lambda feed: notify(spark, root, feed, CHILD_TABLES[feed], f"{out}/{feed}"), CHILD_TABLES)
        return reduce(DataFrame.unionByName, parts)


def _events_sql(feed: str, table: str, keys: list[str]) -> str:
    names = ", ".join(["block_number", "block_hash", *keys])
    texts = [f"lower(hex({k}))" if k.endswith("_path") else k for k in ("block_hash", *keys)]
    where = " WHERE node_type = 2" if table == "state_accounts" else ""
    body = " || ".join([f"""'{{"__node__":["{table}",' || block_number""", *[f"""',"' || {t} || '"'""" for t in texts], "']}'"])
    return (f"SELECT '{TOPIC}{table}' AS topic, block_number, block_hash, min(seq) AS seq, {body} AS body "
            f"FROM {feed}{where} GROUP BY {names}")


INSERT_FEED_CHILDREN_SQL = "\nUNION ALL ".join(
    _events_sql(feed, table, keys) for feed, tables in CHILD_TABLES.items() for table, keys in tables.items())


INSERT_FEED_SQL = """
SELECT 'postgraphile:header_cids' AS topic, block_number, block_hash, min(seq) AS seq,
       '{"__node__":["header_cids",' || block_number || ',"' || block_hash || '"]}' AS body
FROM header_feed GROUP BY block_number, block_hash
"""


# ------------------------------------------------------------------ sync

def sync_batch(spark: SparkSession, root: str, dataset: str, batch: DataFrame, batch_id: int) -> None:
    """Upsert one micro-batch of header deliveries and their child rows."""
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        ingest.apply_deliveries(spark, dataset, ingest.delivered_with(spark, root, batch), batch_id=batch_id)
    finally:
        batch.unpersist()


def sync_stream(spark: SparkSession, root: str, dataset: str | None = None,
                max_files_per_trigger: int | None = None, width: int | None = None) -> DataFrame:
    """Index every header delivery of ``root`` as a stream; return the header index.

    ``dataset`` holds the index tables and the stream's checkpoint; running
    again with the same folder resumes from the checkpoint.
    """
    dataset = dataset or scratch_path(spark, "sync")
    # A dataset that follows the chain head can ask for narrow height
    # buckets, so each micro-batch rewrites only a few thousand heights.
    store.dataset_width(spark, dataset, width)
    stream = read_feed_stream(spark, root, "header_feed", max_files_per_trigger)
    run_available(stream, f"{dataset}/_checkpoint",
                  lambda df, bid: sync_batch(spark, root, dataset, df, bid), output_mode="append")
    return store.read_table(spark, dataset, "headers").select(
        *B, "parent_hash", "times_validated", "source_id", "reward")


SYNC_STREAM_SQL = """
SELECT h.block_number, h.block_hash, h.parent_hash, h.times_validated, h.source_id, r.reward
FROM (""" + t.HEADER_INDEX_SQL + """) h
JOIN (""" + t.BLOCK_REWARDS_SQL + """) r USING (block_number, block_hash)
"""
