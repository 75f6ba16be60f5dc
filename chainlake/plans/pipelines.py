"""Indexing and table-maintenance pipelines that write index tables.

``index_feeds`` turns the raw feeds of a dataset root into the eight keyed
index tables and writes them, bucketed by height, into a dataset folder. All
tables change in one step, so a reader never sees half of a block. The maintenance jobs
(``reset_validation``, ``clean_range``) then rewrite only the height buckets
their requests touch.

Each job that writes takes an optional ``dataset`` folder; without one, a
fresh folder under the shared checkpoint folder is used for the run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.kinds import INDEX_TABLES
from chainlake.operators import maintenance, rebuild, validation
from chainlake.operators.merge import B
from chainlake.operators.ranges import match_ranges
from chainlake.operators import gaps
from chainlake.plans import gaps as GAPS_SQL
from chainlake.plans import ingest
from chainlake.plans import tables as t
from chainlake.plans.tables import HEADER_COLUMNS, Index
from chainlake.session import scratch_path
from chainlake.sources import store

def index_tables(idx: Index) -> dict[str, DataFrame]:
    """The eight stored index tables of a set of feeds, as DataFrames.

    Child tables keep the ``seq`` of their winning delivery and headers keep
    their merge state, so later deliveries can be merged in exactly.
    """
    tables = ingest.child_tables(idx)
    tables["receipts"] = idx.receipts
    tables["accounts"] = idx.accounts
    tables["headers"] = ingest.header_rows(idx)
    return tables


def run_dataset(spark: SparkSession, dataset: str | None, label: str) -> str:
    return dataset or scratch_path(spark, label)


def write_index(spark: SparkSession, idx: Index, dataset: str) -> None:
    """Write all index tables of ``idx`` into ``dataset`` (replacing them).

    Overwriting with the same input gives the same tables, so a re-run is
    idempotent.
    """
    rows = index_tables(idx)
    # Tables that come from one feed each: their rows are merged where they will be written, after one shuffle.
    by_height = {name: getattr(idx.feeds, name).repartitionByRange("block_number") for name in ("tx_feed", "log_feed", "state_diffs", "storage_diffs")}
    merged = Index.from_frames(spark, idx.root, by_height)
    placed = {"transactions": merged.transactions, "logs": merged.logs, "state": merged.state, "accounts": merged.accounts, "storage": merged.storage}
    idx.log_rejects.write.mode("overwrite").parquet(store.table_path(dataset, "log_rejects"))
    with store.change(spark, dataset) as tables:
        store.run_concurrently([lambda n=n: tables.write(n, placed.get(n, rows[n]), n in placed) for n in rows if n != "headers"])
        # Rewards come from the child tables just written (already merged and
        # compact) instead of merging the feeds a second time.
        rewards = ingest.stored_rewards(tables, idx.headers.select(*B))
        tables.write("headers", idx.headers.join(rewards, B, "left").select(*ingest.HEADER_STORED))
        if "terms" in tables:
            ingest.put_terms(tables, {name: tables.read(name) for name in ingest.TERM_TABLES})


def index_feeds(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Index every feed of ``root`` into ``dataset``; return the header index."""
    dataset = run_dataset(spark, dataset, "index")
    write_index(spark, Index(spark, root), dataset)
    return store.read_table(spark, dataset, "headers").select(*HEADER_COLUMNS)


INDEX_FEEDS_SQL = """
SELECT h.block_number, h.block_hash, h.parent_hash, h.state_root, h.tx_root, h.receipt_root, h.uncle_root,
       h.td, r.reward, h.block_time, h.times_validated, h.source_id
FROM (""" + t.HEADER_INDEX_SQL + """) h
JOIN (""" + t.BLOCK_REWARDS_SQL + """) r USING (block_number, block_hash)
"""


def rebuild_from_blobs(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Rebuild all index tables from stored object bytes, for when the index is lost.

    Objects that don't match their key or don't decode go to the dataset's
    ``rejects`` with a reason. Returns a summary per block.
    """
    dataset = run_dataset(spark, dataset, "rebuild")
    writes = Index(spark, root).feeds.object_writes.where(F.col("kind") != "code")
    # Eight tables come from the decoded objects, so they are written once.
    path = store.table_path(dataset, "objects")
    rebuild.read_objects(writes).write.mode("overwrite").parquet(path)
    objects = spark.read.parquet(path)
    objects.where(F.col("reason").isNotNull()).select(*rebuild.IDENTITY, "seq", "reason") \
        .write.mode("overwrite").parquet(store.table_path(dataset, "rejects"))
    write_index(spark, Index.from_frames(spark, root, rebuild.object_feeds(objects)), dataset)
    return rebuild.summarise(objects)


# ------------------------------------------------------------------ counts

FEED_TABLES = [("header_feed", "headers"), ("uncle_feed", "uncles"), ("tx_feed", "transactions"),
               ("receipt_feed", "receipts"), ("log_feed", "logs"), ("state_diffs", "state"),
               ("storage_diffs", "storage")]


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered per feed and rows its index table ends up with."""
    idx = Index(spark, root)
    indexed = {"headers": idx.header_keys, "uncles": idx.uncles, "transactions": idx.transaction_facts,
               "receipts": idx.receipts_flat, "logs": idx.log_facts, "state": idx.state, "storage": idx.storage}
    parts = []
    for feed, table in FEED_TABLES:
        delivered = getattr(idx.feeds, feed).agg(F.count(F.lit(1)).alias("delivered"))
        rows = indexed[table].agg(F.count(F.lit(1)).alias("indexed"))
        parts.append(delivered.crossJoin(rows).select(F.lit(feed).alias("table_name"), "delivered", "indexed"))
    return reduce(DataFrame.unionByName, parts)


INGEST_COUNTS_SQL = """
SELECT 'header_feed' AS table_name, (SELECT count(*) FROM header_feed) AS delivered,
       (SELECT count(*) FROM (SELECT DISTINCT block_number, block_hash FROM header_feed)) AS indexed
UNION ALL SELECT 'uncle_feed', (SELECT count(*) FROM uncle_feed),
       (SELECT count(*) FROM (SELECT DISTINCT block_number, block_hash, uncle_hash FROM uncle_feed))
UNION ALL SELECT 'tx_feed', (SELECT count(*) FROM tx_feed),
       (SELECT count(*) FROM (SELECT DISTINCT block_number, block_hash, tx_hash FROM tx_feed))
UNION ALL SELECT 'receipt_feed', (SELECT count(*) FROM receipt_feed),
       (SELECT count(*) FROM (SELECT DISTINCT block_number, block_hash, tx_hash FROM receipt_feed))
UNION ALL SELECT 'log_feed', (SELECT count(*) FROM log_feed), (SELECT count(*) FROM (""" + t.LOG_INDEX_SQL + """))
UNION ALL SELECT 'state_diffs', (SELECT count(*) FROM state_diffs),
       (SELECT count(*) FROM (SELECT DISTINCT block_number, block_hash, state_path FROM state_diffs))
UNION ALL SELECT 'storage_diffs', (SELECT count(*) FROM storage_diffs),
       (SELECT count(*) FROM (SELECT DISTINCT block_number, block_hash, state_path, storage_path
                              FROM storage_diffs))
"""


# ------------------------------------------------------------ resync requests

def resync_kind_aliases(spark: SparkSession, root: str) -> DataFrame:
    req = Index(spark, root).feeds.resync_requests
    return maintenance.resolve_requests(req).select("request_id", "data_kind", "reversed", "valid")


KIND_CASE_SQL = """CASE lower(trim(kind))
  WHEN 'full' THEN 'full' WHEN 'f' THEN 'full'
  WHEN 'headers' THEN 'headers' WHEN 'header' THEN 'headers' WHEN 'h' THEN 'headers'
  WHEN 'uncles' THEN 'uncles' WHEN 'u' THEN 'uncles'
  WHEN 'transactions' THEN 'transactions' WHEN 'transaction' THEN 'transactions' WHEN 'trxs' THEN 'transactions'
  WHEN 'txs' THEN 'transactions' WHEN 'trx' THEN 'transactions' WHEN 'tx' THEN 'transactions'
  WHEN 't' THEN 'transactions'
  WHEN 'receipts' THEN 'receipts' WHEN 'receipt' THEN 'receipts' WHEN 'rcts' THEN 'receipts'
  WHEN 'rct' THEN 'receipts' WHEN 'r' THEN 'receipts'
  WHEN 'state' THEN 'state' WHEN 'storage' THEN 'storage' END"""

RESYNC_KIND_ALIASES_SQL = """
SELECT request_id, data_kind, reversed, data_kind IS NOT NULL AND NOT reversed AS valid
FROM (SELECT request_id, """ + KIND_CASE_SQL + """ AS data_kind, start_height > stop_height AS reversed
      FROM resync_requests)
"""


def reset_validation(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Index the headers, then zero ``times_validated`` inside the requested
    ranges by rewriting only the touched height buckets."""
    dataset = run_dataset(spark, dataset, "reset")
    idx = Index(spark, root)
    store.write_table(index_tables(idx)["headers"], dataset, "headers")
    reset_stored_validation(spark, dataset, idx.feeds.resync_requests)
    return store.read_table(spark, dataset, "headers").select(*B, "times_validated")


def reset_stored_validation(spark: SparkSession, dataset: str, requests: DataFrame) -> None:
    """Apply every request with ``reset_validation`` to a stored header table."""
    ranges = requests.where(F.col("reset_validation") & (F.col("start_height") <= F.col("stop_height")))
    with store.change(spark, dataset) as tables:
        buckets = store.touched_buckets(ranges, tables.buckets("headers"), tables.width)
        if buckets:
            tables.replace("headers", maintenance.reset_validation(tables.read("headers", buckets), ranges), buckets)


RESET_VALIDATION_SQL = """
WITH r AS (SELECT start_height, stop_height FROM resync_requests
           WHERE reset_validation AND start_height <= stop_height)
SELECT block_number, block_hash,
       CASE WHEN EXISTS (SELECT 1 FROM r WHERE block_number BETWEEN start_height AND stop_height) THEN 0
            ELSE count(*)::INT END AS times_validated
FROM header_feed GROUP BY 1, 2
"""


def clean_range(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Index all feeds, apply every cleaning request, and count what is left."""
    dataset = run_dataset(spark, dataset, "clean")
    idx = Index(spark, root)
    rows = index_tables(idx)
    with store.change(spark, dataset) as tables:
        store.run_concurrently([lambda n=n: tables.write(n, rows[n]) for n in rows])
    ignored = clean_stored_range(spark, dataset, idx.feeds.resync_requests)
    ignored.write.mode("overwrite").parquet(store.table_path(dataset, "ignored_requests"))
    counts = [store.read_table(spark, dataset, name).agg(F.count(F.lit(1)).alias("rows_left"))
              .select(F.lit(name).alias("table_name"), "rows_left") for name in INDEX_TABLES]
    return reduce(DataFrame.unionByName, counts)


def clean_stored_range(spark: SparkSession, dataset: str, requests: DataFrame) -> DataFrame:
    """Remove the requested kinds of data from stored index tables.

    All tables are cleaned in one step, and buckets left without rows end.
    Returns the requests that asked to clean but were ignored (reversed range
    or unknown kind).
    """
    cleaning = maintenance.clean_requests(requests)
    with store.change(spark, dataset) as tables:
        clean_tables(tables, cleaning)
    return maintenance.ignored_requests(requests)


def clean_tables(tables: store.Tables, cleaning: DataFrame) -> None:
    # (kind, bucket) pairs of all cleaning requests: a short list, one job.
    stored = set().union(*map(tables.buckets, INDEX_TABLES))
    pairs = store.overlapped(cleaning, stored, tables.width).select("data_kind", store.BUCKET).distinct().collect()

    def clean(name: str) -> None:
        # Logs go with their receipts.
        kinds = maintenance.kinds_cleaning("receipts" if name == "logs" else name)
        buckets = sorted({p[store.BUCKET] for p in pairs if p["data_kind"] in kinds} & tables.buckets(name))
        if buckets:
            ranges = cleaning.where(F.col("data_kind").isin(kinds))
            tables.replace(name, match_ranges(tables.read(name, buckets), ranges, how="left_anti"), buckets, placed=True)

    store.run_concurrently([lambda n=n: clean(n) for n in [*INDEX_TABLES, "logs"]])
    if "references" in tables:
        clean_blobs(tables, cleaning)


def clean_blobs(tables: store.Tables, cleaning: DataFrame) -> None:
    """Remove references from cleaned index rows, and blobs that no other row refers to. Code stays."""
    stored = store.touched_buckets(cleaning, tables.buckets("references"), tables.width)
    if not stored:
        return
    touched = tables.read("references", stored)
    gone = maintenance.cleaned_references(touched, cleaning).select("blob_key").distinct()
    tables.replace("references", maintenance.cleaned_references(touched, cleaning, "left_anti"), stored)
    # A blob may be shared with rows of any height, so all references left are asked for these keys.
    dead = gone.join(tables.read("references").select("blob_key"), "blob_key", "left_anti")
    buckets = [row[0] for row in dead.select(store.hash_bucket("blob_key")).distinct().collect()]
    tables.replace("blobs", tables.read("blobs", buckets).join(dead, "blob_key", "left_anti"), buckets)


def _clean_sql() -> str:
    kinds = {
        "headers": "('full', 'headers')", "uncles": "('full', 'headers', 'uncles')",
        "transactions": "('full', 'headers', 'transactions')",
        "receipts": "('full', 'headers', 'transactions', 'receipts')",
        "state": "('full', 'headers', 'state')", "accounts": "('full', 'headers', 'state')",
        "storage": "('full', 'headers', 'state', 'storage')",
    }
    sources = {
        "headers": "SELECT DISTINCT block_number, block_hash FROM header_feed",
        "uncles": "SELECT DISTINCT block_number, block_hash, uncle_hash FROM uncle_feed",
        "transactions": "SELECT DISTINCT block_number, block_hash, tx_hash FROM tx_feed",
        "receipts": "SELECT DISTINCT block_number, block_hash, tx_hash FROM receipt_feed",
        "state": "SELECT DISTINCT block_number, block_hash, state_path FROM state_diffs",
        "accounts": "SELECT block_number FROM (" + t.STATE_INDEX_SQL + ") WHERE node_type = 2",
        "storage": "SELECT DISTINCT block_number, block_hash, state_path, storage_path FROM storage_diffs",
    }
    parts = []
    for name in INDEX_TABLES:
        parts.append(f"""SELECT '{name}' AS table_name, count(*) AS rows_left FROM ({sources[name]}) x
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.data_kind IN {kinds[name]}
                  AND x.block_number BETWEEN c.start_height AND c.stop_height)""")
    return ("WITH c AS (SELECT * FROM (SELECT start_height, stop_height, clear_old, " + KIND_CASE_SQL
            + " AS data_kind FROM resync_requests) WHERE clear_old AND start_height <= stop_height"
            + " AND data_kind IS NOT NULL)\n" + "\nUNION ALL ".join(parts))


CLEAN_RANGE_SQL = _clean_sql()


# ------------------------------------------------------------------ validation

def validate_blocks(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Check every header delivery and index those that pass. A failing
    delivery goes to the dataset's rejects and adds no row to any table."""
    f = Index(spark, root).feeds
    dataset = run_dataset(spark, dataset, "validate")
    path = store.table_path(dataset, "validation")  # read by the index of each feed
    validation.validate_blocks(f.header_feed, f.tx_feed, f.receipt_feed, f.log_feed, f.uncle_feed).write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    validation.rejected(result).write.mode("overwrite").parquet(store.table_path(dataset, "rejects"))
    passed = {name: validation.accepted(getattr(f, name), result) for name in ingest.DELIVERY_FEEDS}
    write_index(spark, Index.from_frames(spark, root, passed), dataset)
    return result


VALIDATE_BLOCKS_SQL = """
WITH tx AS (SELECT DISTINCT seq, tx_hash, tx_index FROM tx_feed),
ts AS (SELECT seq, count(*) AS n, count(DISTINCT tx_index) AS np, min(tx_index) AS lo, max(tx_index) AS hi
       FROM tx GROUP BY seq),
rc AS (SELECT DISTINCT seq, tx_hash, tx_index, cumulative_gas FROM receipt_feed),
rs AS (SELECT seq, count(*) AS n, bool_or(coalesce(cumulative_gas < pg, false)) AS falls
       FROM (SELECT *, lag(cumulative_gas) OVER (PARTITION BY seq ORDER BY tx_index, tx_hash) AS pg FROM rc)
       GROUP BY seq),
ls AS (SELECT seq, bool_or(len(topics) > 4) AS bad FROM log_feed GROUP BY seq),
us AS (SELECT seq, bool_or(block_number - uncle_number > 6 OR block_number - uncle_number < 1) AS bad
       FROM uncle_feed GROUP BY seq),
j AS (
  SELECT h.seq, h.block_number, h.block_hash, list_filter([
    CASE WHEN coalesce(ts.n, 0) <> coalesce(rs.n, 0) THEN 'receipt_count' END,
    CASE WHEN coalesce(ts.n, 0) > 0 AND (ts.np <> ts.n OR ts.lo <> 0 OR ts.hi <> ts.n - 1) THEN 'tx_index' END,
    CASE WHEN coalesce(rs.falls, false) THEN 'cumulative_gas' END,
    CASE WHEN coalesce(ls.bad, false) THEN 'topics' END,
    CASE WHEN coalesce(us.bad, false) THEN 'uncle_depth' END], lambda x: x IS NOT NULL) AS reasons
  FROM header_feed h LEFT JOIN ts USING (seq) LEFT JOIN rs USING (seq) LEFT JOIN ls USING (seq)
  LEFT JOIN us USING (seq))
SELECT seq, block_number, block_hash, len(reasons) = 0 AS ok, reasons FROM j
"""


# ------------------------------------------------------------ backfill, resync

BACKFILL_CUTOFF = "2026-03-01 03:00:00"


def backfill(spark: SparkSession, archive_root: str, dataset: str, level: int = 1, size: int = 100) -> None:
    """One backfill pass over a stored index.

    Find the gaps at ``level``, split them into bins of ``size`` heights,
    fetch every archived delivery (with its child rows) inside a bin and
    merge it into the stored tables. Heights the archive lacks stay gaps
    for the next pass. ``archive_root`` holds feeds as files, or by height
    bucket (``ingest.archive_feeds``), of which only those with gaps are read. Ranges and bins stay DataFrames throughout.
    """
    stored = store.read_table(spark, dataset, "headers").select(*B, "times_validated")
    bins = gaps.bin_ranges(gaps.find_gaps(stored, level), size)
    archive = ingest.archived_headers(spark, archive_root, bins.select(F.col("bin_start").alias("start_height"), F.col("bin_stop").alias("stop_height")))
    fetched = match_ranges(archive, bins, start="bin_start", stop="bin_stop", how="left_semi")
    ingest.apply_deliveries(spark, dataset, ingest.delivered_with(spark, archive_root, fetched))


def backfill_pass(spark: SparkSession, root: str, dataset: str | None = None,
                  cutoff: str = BACKFILL_CUTOFF) -> DataFrame:
    """Index the deliveries made before ``cutoff``, then run one backfill pass
    against the whole feed as the archive; return the header index."""
    dataset = run_dataset(spark, dataset, "backfill")
    early = Index(spark, root).feeds.header_feed.where(F.col("delivered_at") < F.lit(cutoff).cast("timestamp"))
    write_index(spark, Index.from_frames(spark, root, ingest.delivered_with(spark, root, early)), dataset)
    backfill(spark, root, dataset)
    return store.read_table(spark, dataset, "headers").select(*B, "parent_hash", "times_validated")


BACKFILL_PASS_SQL = """
WITH stored AS (SELECT * FROM header_feed WHERE delivered_at < TIMESTAMPTZ '2026-03-01 03:00:00+00'),
gaps AS (""" + GAPS_SQL.FIND_GAPS_SQL.replace("FROM header_feed", "FROM stored") + """),
fetched AS (SELECT a.* FROM header_feed a
            WHERE EXISTS (SELECT 1 FROM gaps g WHERE a.block_number BETWEEN g.start_height AND g.stop_height)),
rows AS (SELECT * FROM stored UNION ALL SELECT * FROM fetched)
SELECT block_number, block_hash, arg_max(parent_hash, seq) AS parent_hash, count(*)::INT AS times_validated
FROM rows GROUP BY 1, 2
"""


def refetch(spark: SparkSession, archive_root: str, dataset: str, requests: DataFrame, size: int = 100) -> None:
    """Index the requested heights again from the archive, whatever kind a request names."""
    archive = ingest.archived_headers(spark, archive_root, requests)
    bounds = archive.agg(F.min("block_number").alias("_low"), F.max("block_number").alias("_high"))  # one row
    # A request may end far above the chain; bins are made for archived heights only.
    ranges = requests.where(F.col("start_height") <= F.col("stop_height")).crossJoin(bounds).select(
        F.greatest("start_height", "_low").alias("start_height"), F.least("stop_height", "_high").alias("stop_height"))
    fetched = match_ranges(archive, gaps.bin_ranges(ranges, size), start="bin_start", stop="bin_stop", how="left_semi")
    ingest.apply_deliveries(spark, dataset, ingest.delivered_with(spark, archive_root, fetched))


def resync_ranges(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Index all feeds, apply the operator requests of ``root``, and report
    rows per index table after the clean and after the re-index.

    Requests with ``reset_validation`` zero the validation count in their range;
    those with ``clear_old`` and a known kind remove that kind of data, with the
    blobs that nothing else refers to; then every range is indexed again.
    """
    dataset = run_dataset(spark, dataset, "resync")
    idx = Index(spark, root)
    write_index(spark, idx, dataset)
    store_objects(spark, dataset, idx.feeds.object_writes)
    requests = idx.feeds.resync_requests
    reset_stored_validation(spark, dataset, requests)
    clean_stored_range(spark, dataset, requests)
    after_clean = _table_counts(spark, dataset, "rows_after_clean")
    refetch(spark, root, dataset, requests)
    again = requests.where(F.col("start_height") <= F.col("stop_height"))
    store_objects(spark, dataset, match_ranges(idx.feeds.object_writes, again, how="left_semi"))
    return after_clean.join(_table_counts(spark, dataset, "rows_after"), "table_name")


def store_objects(spark: SparkSession, dataset: str, writes: DataFrame) -> None:
    """Put encoded objects into the blob table, with the index rows they belong to."""
    with store.change(spark, dataset) as tables:
        ingest.put_blobs(tables, writes.drop("kind"))
        ingest.put_references(tables, writes)


def _table_counts(spark: SparkSession, dataset: str, label: str) -> DataFrame:
    counts = [store.read_table(spark, dataset, name).agg(F.count(F.lit(1)).alias(label))
              .select(F.lit(name).alias("table_name"), label) for name in [*INDEX_TABLES, "blobs"]]
    # Counted now: the tables are rewritten by the next step.
    return spark.createDataFrame(reduce(DataFrame.unionByName, counts).collect())
