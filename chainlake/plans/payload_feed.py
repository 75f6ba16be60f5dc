"""Jobs on the raw payloads of a dataset root, each ``(spark, root) -> DataFrame``.

``payload_feed`` holds one row per delivery of a block payload, as a node sends
it. What the jobs do with a payload is in ``plans.payloads``; transactions are
those of the main chain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.cid import CODECS
from chainlake.operators import decode, gaps, objects
from chainlake.operators.merge import B
from chainlake.plans import ingest, payloads
from chainlake.session import scratch_path
from chainlake.sources import store
from chainlake.sources.feeds import Feeds

CHAIN = 1


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return Feeds(spark, root).payload_feed


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    """Payloads decoded without their senders."""
    return decode.decode_payloads(_feed(spark, root))


def _verified(spark: SparkSession, root: str) -> DataFrame:
    """Payloads decoded with their senders. Several parts of a job read them, so they are kept where they fit."""
    return decode.decode_payloads(_feed(spark, root), CHAIN).persist()


def _archive(spark: SparkSession, root: str) -> str:
    path = scratch_path(spark, "payload-archive")
    payloads.write_archive(_feed(spark, root), path)
    return path


# ------------------------------------------------------------------ sources

def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads of heights that were delivered once, from an archive by height: candidates for another fetch."""
    once = _feed(spark, root).groupBy("block_number").count().where("count = 1").select("block_number")
    return payloads.read_payloads(spark, _archive(spark, root), gaps.heights_to_ranges(once))


def fetch_payloads(spark: SparkSession, root: str) -> DataFrame:
    """All stored runs of heights, fetched bin by bin, and the height after each run, which the archive may lack yet."""
    runs = gaps.heights_to_ranges(_feed(spark, root).select("block_number").distinct())
    bins = gaps.bin_ranges(runs, 100).select("bin_start", "bin_stop")
    after = runs.select((F.col("stop_height") + 1).alias("bin_start"), (F.col("stop_height") + 1).alias("bin_stop"))
    return payloads.fetch_payloads(bins.unionByName(after), payloads.ArchiveClient(_archive(spark, root)), timeout=600)


# ------------------------------------------------------------------ parts of payloads

def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root).drop("tx_trie", "receipt_trie", "receipt_proofs")


def extract_headers(spark: SparkSession, root: str) -> DataFrame:
    return decode.extract_headers(_decoded(spark, root))


def extract_uncles(spark: SparkSession, root: str) -> DataFrame:
    return decode.extract_uncles(_decoded(spark, root))


def extract_transactions(spark: SparkSession, root: str) -> DataFrame:
    return decode.extract_transactions(_decoded(spark, root)).drop("src")


def recover_senders(spark: SparkSession, root: str) -> DataFrame:
    """Who signed each transaction, or why nobody can be named."""
    txs = decode.extract_transactions(_decoded(spark, root))
    return decode.recover_senders(txs, CHAIN).select(*B, "tx_index", "tx_hash", "src", "sender_error")


def extract_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts with the number of their logs."""
    receipts, logs = decode.extract_receipts(_decoded(spark, root))
    key = ["seq", *B, "tx_index"]
    return receipts.join(logs.groupBy(*key).agg(F.count("*").alias("log_count")), key, "left").fillna(0, "log_count")


def contract_creations(spark: SparkSession, root: str) -> DataFrame:
    txs = decode.recover_senders(decode.extract_transactions(_decoded(spark, root)).where("dst is null"), CHAIN)
    return decode.contract_creations(txs).select(*B, "tx_hash", "src", "nonce", "contract_address", "contract_hash")


def extract_state_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Changed state nodes with the plain address of each known account."""
    decoded = _verified(spark, root)
    names = payloads.account_names(decoded).select("leaf_key", "address")
    return decode.extract_state_nodes(decoded).join(names, "leaf_key", "left").withColumn("address", F.coalesce("address", F.lit("")))


def decode_accounts(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_accounts(decode.extract_state_nodes(_decoded(spark, root)))


def extract_storage_nodes(spark: SparkSession, root: str) -> DataFrame:
    return decode.extract_storage_nodes(_decoded(spark, root))


def extract_code(spark: SparkSession, root: str) -> DataFrame:
    return decode.extract_code(_decoded(spark, root))


def verify_transaction_roots(spark: SparkSession, root: str) -> DataFrame:
    return decode.verify_roots(_decoded(spark, root), "tx")


def verify_receipt_roots(spark: SparkSession, root: str) -> DataFrame:
    return decode.verify_roots(_decoded(spark, root), "receipt")


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of whole payloads, by checksummed addresses."""
    return payloads.transaction_keys(decode.decode_payloads(_feed(spark, root), CHAIN))


def prove_receipts(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle proof for every receipt of whole payloads."""
    return payloads.receipt_proofs(decode.decode_payloads(_feed(spark, root), CHAIN))


def name_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The plain address behind each changed account."""
    return payloads.name_accounts(_verified(spark, root))


# ------------------------------------------------------------------ index and blobs

HEADERS = [*B, "parent_hash", "times_validated", "reward"]


def _indexed(spark: SparkSession, root: str) -> store.Tables:
    """A new dataset with all payloads indexed."""
    dataset = scratch_path(spark, "payload-index")
    payloads.index_payloads(spark, _feed(spark, root), dataset, CHAIN)
    return store.Tables(spark, dataset)


def index_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _indexed(spark, root).read("headers").select(*HEADERS)


def sync_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The same index, from a stream of the payloads as they land in a folder."""
    return payloads.sync_payloads(spark, _archive(spark, root), scratch_path(spark, "payload-sync"), CHAIN, max_files_per_trigger=4).select(*HEADERS)


def publish_decoded(spark: SparkSession, root: str) -> DataFrame:
    dataset = scratch_path(spark, "payload-publish")
    payloads.publish_decoded(spark, _decoded(spark, root), dataset)
    return store.read_table(spark, dataset, "headers").select(*HEADERS)


def publish_objects(spark: SparkSession, root: str) -> DataFrame:
    """The blob table after storing every object of whole payloads."""
    return payloads.publish_objects(spark, _feed(spark, root), scratch_path(spark, "payload-objects"), CHAIN).select(
        "blob_key", "data", "first_seq", "kinds")


def index_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ready-made index rows of every decodable payload, loaded against the blob table that indexing
    fills: blocks that did not verify have no stored header, so their rows are rejected whole."""
    blobs = _indexed(spark, root).read("blobs")
    dataset = scratch_path(spark, "payload-rows")
    # Every table's rows come from the decoded payloads. They are spread over tasks, so that none holds a whole file's.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    decoded = decode.decode_payloads(_feed(spark, root).repartition(parts, "block_number", "seq")).persist()
    try:
        ingest.index_rows(spark, payloads.payload_feeds(decoded, derive=False, only_accepted=False), blobs, dataset)
    finally:
        decoded.unpersist()
    return store.read_table(spark, dataset, "headers").select(*B, "parent_hash", "times_validated")


def decode_blobs(spark: SparkSession, root: str) -> DataFrame:
    return objects.decode_blobs(_indexed(spark, root).read("blobs"))


def decode_trie_nodes(spark: SparkSession, root: str) -> DataFrame:
    return objects.decode_trie_nodes(_indexed(spark, root).read("blobs"))


def link_trie_edges(spark: SparkSession, root: str) -> DataFrame:
    return objects.trie_edges(decode_trie_nodes(spark, root))


def export_json(spark: SparkSession, root: str) -> DataFrame:
    return objects.export_json(decode_blobs(spark, root))


def export_trie_nodes(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """State and storage trie nodes of the object writes as JSON; those that can't be written go to the dataset's rejects."""
    codec = F.when(F.col("kind") == "state", CODECS["state_trie"]).when(F.col("kind") == "storage", CODECS["storage_trie"])
    nodes = Feeds(spark, root).object_writes.withColumn("codec", codec).where("codec is not null and length(data) > 0")
    written = objects.export_trie_nodes(nodes.groupBy("blob_key", "codec").agg(F.min_by("data", "seq").alias("data")))
    # Written once for both: good nodes and rejects.
    path = store.table_path(dataset or scratch_path(spark, "trie-nodes"), "trie_nodes")
    written.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(path)
    return spark.read.schema(f"{', '.join(f'{c} string' for c in written.columns)}, rejected boolean").parquet(path).where("not rejected").select(
        "cid", "type", "json")


def path_probes(decoded: DataFrame) -> DataFrame:
    """What can be looked up in accepted payloads, with the value that should be there: each transaction by its
    position (and one position past the last), each changed account, and each changed storage slot."""
    ok = decode.accepted(decoded)

    def digest(text: str) -> Column:
        return F.unhex(F.substring(text, 3, 64))

    blocks = ok.select(F.col("header.hash").alias("block_hash"), "header.state_root", "header.tx_root", F.size("transactions").alias("n")).distinct()
    txs = decode.extract_transactions(ok).join(blocks, "block_hash").select(
        "block_hash", F.lit("transaction").alias("kind"), digest("tx_root").alias("root"), objects.position_key("tx_index").alias("key"), F.col("raw").alias("expected"))
    past = blocks.select("block_hash", F.lit("none").alias("kind"), digest("tx_root").alias("root"), objects.position_key("n").alias("key"),
                         F.lit(None).cast("binary").alias("expected"))
    leaves = decode.extract_state_nodes(ok).where((F.col("node_type") == decode.LEAF) & F.col("leaf_key").isNotNull())
    accounts = leaves.join(blocks, "block_hash").select(
        "block_hash", F.lit("account").alias("kind"), digest("state_root").alias("root"), digest("leaf_key").alias("key"),
        decode.account_bytes("value").alias("expected"))
    roots = decode.decode_accounts(leaves).select("block_hash", "state_path", "storage_root")
    slots = decode.extract_storage_nodes(ok).where((F.col("node_type") == decode.LEAF) & F.col("slot_key").isNotNull()).join(
        roots, ["block_hash", "state_path"]).select("block_hash", F.lit("slot").alias("kind"), digest("storage_root").alias("root"),
                                                    digest("slot_key").alias("key"), F.col("slot_value").alias("expected"))
    probes = reduce(DataFrame.unionByName, [txs, past, accounts, slots])
    return probes.withColumn("probe_id", F.concat_ws(":", "block_hash", "kind", F.hex("root"), F.hex("key"))).dropDuplicates(["probe_id"])


def resolve_paths(spark: SparkSession, root: str) -> DataFrame:
    """Walk from the roots in the headers to every transaction, changed account and changed slot in the blob table."""
    decoded = _verified(spark, root)  # for the probes and the index
    tables = store.Tables(spark, scratch_path(spark, "payload-index"))
    payloads.index_decoded(tables, decoded)
    probes = path_probes(decoded).persist()
    walked = objects.resolve_paths(probes.select("probe_id", "root", objects.key_path("key").alias("path")), tables.read("blobs"), store.hash_bucket)
    return walked.join(probes, "probe_id").select("probe_id", "kind", "status", "hops", (F.col("value") == F.col("expected")).alias("matches"))
