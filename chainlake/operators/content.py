"""The content-addressed blob store: put, get, verify and re-key blobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.cid import (CODECS, checksum_address, cid_from_hash, cid_from_key, content_address,
                                     key_from_hash)


def address_blobs(writes: DataFrame) -> DataFrame:
    """Adds ``mh_key``, ``cid`` and ``key_ok`` (stored key equals the key of the bytes)."""
    a = writes.withColumn("_a", content_address(F.col("data"), F.col("codec")))
    return a.select(*writes.columns, "_a.mh_key", "_a.cid") \
        .withColumn("key_ok", F.coalesce(F.col("blob_key") == F.col("mh_key"), F.lit(False)))


def put_blobs(writes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The blob table after applying ``writes`` in ``seq`` order: one row per
    key, whose bytes and codec come from its first write; later writes of a
    key change nothing. Keys are compared exactly and not checked here. If the
    writes say what ``kind`` each object is, ``kinds`` lists those of a key."""
    kinds = [F.array("kind").alias("kinds")] if "kind" in writes.columns else []
    rows = writes.select("blob_key", "seq", "codec", "data", F.lit(1).cast("long").alias("writes"), *kinds)
    if existing is not None:
        rows = existing.select("blob_key", F.col("first_seq").alias("seq"), *rows.columns[2:]).unionByName(rows)
    first = F.min_by(F.struct("data", "codec"), F.struct("seq", "codec"))  # one write may come under several codecs
    all_kinds = [F.sort_array(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds")] if kinds else []
    return rows.groupBy("blob_key").agg(first.alias("_f"), F.min("seq").alias("first_seq"),
                                        F.sum("writes").alias("writes"), *all_kinds) \
        .select("blob_key", "_f.data", "_f.codec", "first_seq", "writes", *(["kinds"] if kinds else []))


def blobs_to_append(writes: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """New blob rows whose key is not stored yet (the only rows an append adds)."""
    return put_blobs(writes).join(stored_keys.select("blob_key"), "blob_key", "left_anti")


def get_blobs(refs: DataFrame, blobs: DataFrame, key: str = "mh_key") -> DataFrame:
    """``refs`` with the stored ``data`` of their key; null bytes mark a miss."""
    return refs.join(blobs.select(F.col("blob_key").alias(key), "data"), key, "left")


def blob_integrity(writes: DataFrame) -> DataFrame:
    """Per stored key: does it match its bytes, which codecs were used for
    those bytes across all writes, and how many writes used the key.

    Each write is hashed once: a first aggregation per (key, digest key)
    pair feeds both the per-key and the per-content summaries, and Spark
    reuses its shuffle for the two.
    """
    addressed = address_blobs(writes).select("seq", "blob_key", "codec", "mh_key")
    pairs = addressed.groupBy("blob_key", "mh_key").agg(
        F.min("seq").alias("_first"), F.count(F.lit(1)).alias("_n"), F.collect_set("codec").alias("_c"))
    stored = pairs.groupBy("blob_key").agg(
        F.min_by("mh_key", "_first").alias("mh_key"), F.sum("_n").alias("writes"))
    codecs = pairs.groupBy("mh_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_c")))).alias("codecs"))
    return stored.join(codecs, "mh_key", "left").select(
        "blob_key", (F.col("blob_key") == F.col("mh_key")).alias("key_ok"), "codecs", "writes")


def rekey_blobs(writes: DataFrame) -> DataFrame:
    """CID of each write rebuilt from its key and codec alone."""
    return writes.select("seq", cid_from_key(F.col("blob_key"), F.col("codec")).alias("cid"))


HEADER_LINKS = [("parent", "header", "parent_hash"), ("tx", "tx_trie", "tx_root"),
                ("receipts", "receipt_trie", "receipt_root"), ("root", "state_trie", "state_root"),
                ("uncles", "header_list", "uncle_root")]


def link_header_edges(headers: DataFrame) -> DataFrame:
    """Merkle-graph edges ``src -label-> dst`` from each header, as CIDs."""
    links = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(CODECS[kind]).alias("codec"),
                               F.col(col).alias("hash")) for label, kind, col in HEADER_LINKS])
    e = headers.select("block_number", "block_hash", F.inline(links))
    return e.select(cid_from_hash(F.lit(CODECS["header"]), F.col("block_hash")).alias("src"), "label",
                    cid_from_hash(F.col("codec"), F.col("hash")).alias("dst"), "block_number")


def checksum_addresses(addresses: DataFrame, col: str = "address") -> DataFrame:
    """Distinct lower-cased addresses with their EIP-55 checksummed form."""
    d = addresses.select(F.lower(col).alias("address")).where(F.col("address").isNotNull()).distinct()
    return d.withColumn("checksummed", checksum_address(F.col("address")))


ZERO_ADDRESS = "0x" + "0" * 40


def normalize_keys(df: DataFrame, addresses: list[str] = (), blank_zero: list[str] = (),
                   leaf_keys: list[str] = ()) -> DataFrame:
    """Normalise key columns the way the index stores them.

    ``blank_zero`` columns (sender, contract) turn null or the zero address
    into ``""``; ``leaf_keys`` columns turn null or an all-zero key into
    ``""`` and left-pad the rest to 32 bytes of hex; ``addresses`` columns
    get their EIP-55 checksummed spelling.
    """
    out = df
    for c in blank_zero:
        low = F.lower(F.col(c))
        out = out.withColumn(c, F.when(F.col(c).isNull() | (low == ZERO_ADDRESS), F.lit("")).otherwise(F.col(c)))
    for c in leaf_keys:
        digits = F.regexp_replace(F.lower(F.col(c)), "^0x", "")
        zero = F.col(c).isNull() | (F.regexp_replace(digits, "0", "") == "")
        out = out.withColumn(c, F.when(zero, F.lit("")).otherwise(F.concat(F.lit("0x"), F.lpad(digits, 64, "0"))))
    for c in addresses:
        out = out.withColumn(c, F.coalesce(checksum_address(F.col(c)), F.col(c)))
    return out
