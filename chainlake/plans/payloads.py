"""Jobs on raw per-block payloads: read, fetch, decode, verify and index them.

Every job takes a DataFrame of payloads (``decode.PAYLOAD_DDL``) or of
decoded blocks, however it was obtained (an archive folder, a fetch, a
stream). ``index_payloads`` is the whole ingest path of one delivery:

1. decode the three byte strings in one Arrow pass, computing the
   transaction and receipt trie roots and recovering senders on the way;
2. reject a payload that fails to decode, whose roots differ from its header or
   whose senders can't be recovered, alone and whole, into a reject table;
3. derive contract addresses and account values;
4. store every object's bytes in the content-addressed blob table (first
   write of a key wins) and upsert the index tables through the same path
   as every other ingest, touching only the height buckets involved. All
   tables change in one step.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.cid import CODECS, blob_key, checksum_address, keccak_hex
from chainlake.operators import content, decode
from chainlake.operators.merge import B
from chainlake.operators.ranges import match_ranges
from chainlake.plans import ingest
from chainlake.schemas import FEEDS
from chainlake.sources import store

PAYLOAD_COLUMNS = ["block_number", "seq", "source_id", "block_rlp", "receipts_rlp", "state_object_rlp",
                   "total_difficulty"]


# ------------------------------------------------------------------ sources

def write_archive(payloads: DataFrame, archive: str) -> None:
    """Store payloads in an archive folder, partitioned by height bucket."""
    payloads.select(*PAYLOAD_COLUMNS).withColumn(store.BUCKET, store.bucket_of("block_number")) \
        .hint("rebalance", store.BUCKET).sortWithinPartitions("block_number", "seq") \
        .write.mode("overwrite").partitionBy(store.BUCKET).parquet(archive)


def read_payloads(spark: SparkSession, archive: str, ranges: DataFrame | None = None) -> DataFrame:
    """Payloads of an archive folder with the declared schema, optionally
    only those whose height lies in some inclusive ``[start_height,
    stop_height]`` range. Bucket folders outside the ranges are not read."""
    schema = f"{decode.PAYLOAD_DDL}, {store.BUCKET} bigint"
    p = spark.read.schema(schema).parquet(archive)
    if ranges is None:
        return p.drop(store.BUCKET)
    buckets = store.touched_buckets(ranges, store.bucket_folders(spark, archive))
    p = p.where(F.col(store.BUCKET).isin(*buckets) if buckets else F.lit(False))
    return match_ranges(p, ranges, how="left_semi").drop(store.BUCKET)


class ArchiveClient:
    """A payload source answering batch requests for heights from an archive
    folder (as a node would over a batch call). Executors read the folder
    directly with a height filter, so the client must be a path they reach."""

    def __init__(self, archive: str):
        self.archive = archive

    def fetch(self, heights: list[int]) -> pd.DataFrame:
        import pyarrow.dataset as ds

        # Only the folders of these heights are listed.
        folders = [f"{self.archive}/{store.BUCKET}={b}" for b in sorted({h // store.WIDTH for h in heights})]
        parts = [ds.dataset(f, format="parquet").to_table(columns=PAYLOAD_COLUMNS, filter=ds.field("block_number").isin(heights)).to_pandas()
                 for f in folders if os.path.isdir(f)]
        return pd.concat(parts) if parts else pd.DataFrame(columns=PAYLOAD_COLUMNS)


def fetch_payloads(bins: DataFrame, client, require_all: bool = True, timeout: float | None = None) -> DataFrame:
    """One batch request per bin of heights (``bin_start``, ``bin_stop``).

    A bin whose request fails or takes more than ``timeout`` seconds, or (with
    ``require_all``) that lacks a height, becomes one error row per height; the others give their
    payloads. Bins are spread over as many tasks as the session has shuffle
    partitions; the client runs inside them.
    """
    out_ddl = f"{decode.PAYLOAD_DDL}, error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = PAYLOAD_COLUMNS + ["error"]
        for pdf in batches:
            for start, stop in zip(pdf["bin_start"], pdf["bin_stop"]):
                heights = list(range(int(start), int(stop) + 1))
                try:
                    # A request that hangs keeps its thread; the task goes on.
                    pool = ThreadPoolExecutor(1)
                    got = pool.submit(client.fetch, heights).result(timeout)
                    pool.shutdown(wait=False)
                    missing = set(heights) - set(int(h) for h in got["block_number"])
                    if require_all and missing:
                        raise LookupError(f"no payload for {len(missing)} heights")
                    got = got.assign(error=None)
                except Exception as exc:  # any failure of the request fails its bin
                    got = pd.DataFrame({"block_number": heights, "error": f"{type(exc).__name__}: {exc}"})
                    for c in PAYLOAD_COLUMNS:
                        if c not in got:
                            got[c] = None
                yield got[cols]

    # The bins of one long range come from one row, so they start in one partition.
    parts = int(bins.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bins.select("bin_start", "bin_stop").repartition(parts, "bin_start").mapInPandas(run, out_ddl)


# ------------------------------------------------------------------ derived rows

def payload_feeds(decoded: DataFrame, derive: bool = True, only_accepted: bool = True) -> dict[str, DataFrame]:
    """Feed-shaped frames of accepted decoded blocks, ready for ``ingest``.

    Addresses are checksummed, leaf keys have 32 bytes. With ``derive`` false
    (already decoded blocks published as they are), no contract address is
    derived. With ``only_accepted`` false, blocks whose roots do not verify are
    included too (they decoded, but were never stored).
    """
    ok = decode.accepted(decoded) if only_accepted else decoded.where(F.col("error").isNull())
    headers = decode.extract_headers(ok).withColumn("delivered_at", F.lit(None).cast("timestamp"))
    txs = decode.extract_transactions(ok)
    receipts, logs = decode.extract_receipts(ok)
    if derive:
        created = decode.contract_creations(txs.select(*B, "tx_hash", "dst", "src", "nonce"))
        created = content.normalize_keys(created, addresses=["contract_address"], blank_zero=["contract_address"])
        receipts = receipts.join(created.select(*B, "tx_hash", "contract_address").distinct(), B + ["tx_hash"], "left")
    else:
        receipts = receipts.withColumn("contract_address", F.lit(None).cast("string"))
    txs = content.normalize_keys(txs, addresses=["src", "dst"], blank_zero=["src"])
    state = decode.with_accounts(decode.extract_state_nodes(ok))
    uncles = decode.extract_uncles(ok)
    storage = decode.extract_storage_nodes(ok)

    def shaped(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns
                           else F.lit(None).cast(f.dataType).alias(f.name) for f in FEEDS[name].fields])

    return {"header_feed": shaped(headers, "header_feed"), "uncle_feed": shaped(uncles, "uncle_feed"),
            "tx_feed": shaped(txs, "tx_feed"), "receipt_feed": shaped(receipts, "receipt_feed"),
            "log_feed": shaped(logs, "log_feed"), "state_diffs": shaped(state, "state_diffs"),
            "storage_diffs": shaped(storage, "storage_diffs")}


def object_blobs(decoded: DataFrame, with_tries: bool = True, with_code: bool = True) -> DataFrame:
    """Every accepted payload's objects as blob writes: ``blob_key, seq, kind, codec, data``
    and the block's key.

    A blob is keyed by the hash of its bytes, contract code by its supplied hash.
    A removed node has no bytes. With ``with_tries``, the nodes of the block's
    transaction and receipt tries and the accounts in state leaves are written too.
    """
    def write(kind: str, codec: str, data: Column, given_hash: Column | None = None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(CODECS[codec]).alias("codec"), data.alias("data"),
                        (F.lit(None).cast("binary") if given_hash is None else given_hash).alias("given_hash"))

    def each(column: str, kind: str, codec: str, field: str = "raw") -> Column:
        return F.transform(column, lambda item: write(kind, codec, item[field]))

    storage = F.flatten(F.transform("state_nodes", lambda n: F.transform(
        n["storage_nodes"], lambda s: write("storage", "storage_trie", F.coalesce(s["value"], F.lit(b""))))))
    parts = [F.array(write("headers", "header", F.col("header.raw"))), each("uncles", "uncles", "header"),
             each("transactions", "transactions", "tx"), each("receipts", "receipts", "receipt"),
             each("state_nodes", "state", "state_trie", "value"), storage]
    if with_code:
        parts.append(F.transform("code", lambda c: write("code", "raw", c["code"], c["hash"])))
    if with_tries:
        parts += [F.transform("tx_trie", lambda node: write("transactions", "tx_trie", node)),
                  F.transform("receipt_trie", lambda node: write("receipts", "receipt_trie", node))]
    writes = decode.accepted(decoded).select("seq", *decode.block_key(decoded), F.inline(F.concat(*parts)))
    if with_tries:
        leaves = decode.extract_state_nodes(decode.accepted(decoded)).where(F.col("node_type") == decode.LEAF)
        writes = writes.unionByName(leaves.select("seq", *B, F.lit("state").alias("kind"), F.lit(CODECS["account"]).alias("codec"),
                                                  decode.account_bytes("value").alias("data"), F.lit(None).cast("binary").alias("given_hash")))
    return writes.select(blob_key(F.col("data"), F.col("given_hash")).alias("blob_key"), "seq", *B, "kind", "codec", "data")


# ------------------------------------------------------------------ pipelines

def index_payloads(spark: SparkSession, payloads: DataFrame, dataset: str, chain_id: int = 1,
                   batch_id: int | None = None) -> DataFrame:
    """Decode, verify, address and index payloads as whole blocks; return all
    rejects so far (a rejected payload contributes no row to any table).

    Rejects, blobs, the directory of account names and the index change in one
    step. A stream's micro-batch (``batch_id``) that was applied before changes nothing.
    """
    tables = store.Tables(spark, dataset)
    if batch_id is None or tables.batch is None or batch_id > tables.batch:
        tables.batch = tables.batch if batch_id is None else batch_id
        decoded = decode.decode_payloads(payloads, chain_id).persist()
        try:
            index_decoded(tables, decoded)
        finally:
            decoded.unpersist()
    return tables.read("rejects").drop(store.BUCKET)


def index_decoded(tables: store.Tables, decoded: DataFrame) -> None:
    """Index payloads that were decoded with their senders. They are read several times, so the caller keeps them."""
    tables.append("rejects", decode.rejected(decoded))
    blobs = object_blobs(decoded)
    ingest.put_blobs(tables, blobs)
    ingest.put_references(tables, blobs)
    ingest.put_names(tables, account_names(decoded))
    ingest.merge_deliveries(tables, payload_feeds(decoded))
    tables.commit()


def publish_decoded(spark: SparkSession, decoded: DataFrame, dataset: str) -> None:
    """Index already decoded blocks as they are: no contract address, no code blob."""
    decoded = decoded.persist()
    try:
        with store.change(spark, dataset) as tables:
            ingest.put_blobs(tables, object_blobs(decoded, with_code=False))
            ingest.merge_deliveries(tables, payload_feeds(decoded, derive=False))
    finally:
        decoded.unpersist()


def publish_objects(spark: SparkSession, payloads: DataFrame, dataset: str, chain_id: int = 1) -> DataFrame:
    """Store the objects of whole payloads in the blob table of ``dataset``, and return that table.

    A payload that doesn't decode or verify stores nothing; it is added to the rejects with its reason.
    """
    decoded = decode.decode_payloads(payloads, chain_id).persist()
    try:
        with store.change(spark, dataset) as tables:
            tables.append("rejects", decode.rejected(decoded))
            ingest.put_blobs(tables, object_blobs(decoded, with_tries=False))
    finally:
        decoded.unpersist()
    return tables.read("blobs").drop(store.BUCKET)


def account_names(decoded: DataFrame) -> DataFrame:
    """Every address in accepted payloads with its roles: ``leaf_key`` (its hash, by which state knows it), ``address``, ``roles``."""
    def named(role: str, address: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), address.alias("address"))

    ok = decode.accepted(decoded)
    emitters = F.flatten(F.transform("receipts", lambda r: F.transform(r["logs"], lambda log: named("emitter", log["address"]))))
    parts = [F.array(named("coinbase", F.col("header.coinbase"))), F.transform("uncles", lambda u: named("coinbase", u["coinbase"])),
             F.transform("transactions", lambda t: named("sender", t["src"])), F.transform("transactions", lambda t: named("recipient", t["to"])), emitters]
    seen = ok.select(F.inline(F.array_distinct(F.concat(*parts)))).where("address is not null")
    # Without a sender there is no address. A filter on the address itself would derive each one twice, in two Python workers a task.
    creations = decode.contract_creations(decode.extract_transactions(ok).where("src is not null"))
    seen = seen.unionByName(creations.select(F.lit("contract").alias("role"), F.col("contract_address").alias("address")))
    roles = seen.groupBy("address").agg(F.sort_array(F.collect_set("role")).alias("roles"))
    return roles.select(keccak_hex(F.unhex(F.substring("address", 3, 40))).alias("leaf_key"), checksum_address(F.col("address")).alias("address"), "roles")


def name_accounts(decoded: DataFrame) -> DataFrame:
    """Accounts that the state diffs change, with the plain address behind each hashed key, if any payload shows it."""
    leaves = decode.extract_state_nodes(decode.accepted(decoded)).where((F.col("node_type") == decode.LEAF) & F.col("leaf_key").isNotNull())
    changed = leaves.select("leaf_key", "block_hash").distinct().groupBy("leaf_key").agg(F.count("*").alias("blocks"))
    return changed.join(account_names(decoded), "leaf_key", "left").select(
        "leaf_key", F.coalesce("address", F.lit("")).alias("address"), F.coalesce("roles", F.array().cast("array<string>")).alias("roles"), "blocks")


def transaction_keys(decoded: DataFrame) -> DataFrame:
    """Transactions of accepted payloads with normalised keys, one row per block and transaction."""
    txs = decode.extract_transactions(decode.accepted(decoded)).select(*B, "tx_hash", "tx_index", "src", "dst", "nonce").dropDuplicates(B + ["tx_hash"])
    created = decode.with_creations(txs).withColumnRenamed("contract_address", "contract")
    keys = content.normalize_keys(created, addresses=["src", "dst", "contract"], blank_zero=["src", "contract"])
    return keys.select(*B, "tx_hash", "tx_index", "src", F.coalesce("dst", F.lit("")).alias("dst"), "contract",
                       F.when(F.col("contract") == "", "").otherwise(F.col("contract_hash")).alias("contract_hash"))


def receipt_proofs(decoded: DataFrame) -> DataFrame:
    """For every receipt of an accepted payload, the trie nodes from the header's receipt root down to it."""
    ways = F.arrays_zip(F.col("transactions.hash").alias("tx_hash"), F.col("receipt_proofs").alias("places"))
    proof = F.transform("way.places", lambda place: F.get("receipt_trie", place))
    return decode.accepted(decoded).select(*decode.block_key(decoded), F.col("header.receipt_root").alias("root"), "receipt_trie", F.explode(ways).alias("way")).select(
        *B, "way.tx_hash", "root", proof.alias("proof")).dropDuplicates(B + ["tx_hash"])


def sync_payloads(spark: SparkSession, landing: str, dataset: str, chain_id: int = 1,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Index payloads as they land in a folder (an archive laid out by
    ``write_archive``), one micro-batch at a time, exactly once per
    delivery; returns the header index. No watermark and no de-duplication:
    a repeated delivery raises its header's validation count."""
    from chainlake.streaming.runner import run_available

    reader = spark.readStream.schema(f"{decode.PAYLOAD_DDL}, {store.BUCKET} bigint")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing).drop(store.BUCKET)
    run_available(stream, f"{dataset}/_checkpoint",
                  lambda df, bid: index_payloads(spark, df, dataset, chain_id, batch_id=bid), output_mode="append")
    return store.read_table(spark, dataset, "headers")
