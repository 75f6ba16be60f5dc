"""From identifiers to blocks, and from index rows to the bytes behind them."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.functions import rlp
from chainlake.functions.cid import CODECS, KECCAK_256, cid_from_key, cid_of
from chainlake.functions.keccak import keccak256_batch
from chainlake.operators.content import ZERO_ADDRESS, address_blobs
from chainlake.operators.merge import B
from chainlake.sources.feeds import Feeds

LEAF = 2


def _hex(path: str) -> Column:
    return F.lower(F.hex(path))


def _storage_node() -> Column:
    return F.concat(_hex("state_path"), F.lit("/"), _hex("storage_path"))


def index_objects(feeds: Feeds, blocks: DataFrame) -> DataFrame:
    """One row per index row of the given blocks: ``kind``, block and ``object``.

    ``object`` names the row within its block: a hash, or the hex of a trie path
    (for storage, the owner's path and its own).
    """
    named = {"headers": (feeds.header_feed, F.col("block_hash")), "uncles": (feeds.uncle_feed, F.col("uncle_hash")),
             "transactions": (feeds.tx_feed, F.col("tx_hash")), "receipts": (feeds.receipt_feed, F.col("tx_hash")),
             "state": (feeds.state_diffs, _hex("state_path")), "storage": (feeds.storage_diffs, _storage_node())}
    rows = [feed.select(F.lit(kind).alias("kind"), *B, name.alias("object")) for kind, (feed, name) in named.items()]
    return reduce(DataFrame.unionByName, rows).join(blocks, B, "left_semi").distinct()


def link_blobs(rows: DataFrame, writes: DataFrame) -> DataFrame:
    """Index rows with the blob key and content identifier of their bytes.

    The object delivered last counts, ties going to the lowest key. ``status``
    is ``missing`` when nothing was written for a row, ``damaged`` when the
    bytes don't hash to their key, else ``ok``. Bytes are hashed where they are
    read; only keys are shuffled.
    """
    name = F.when(F.col("kind") == "state", _hex("state_path")).when(F.col("kind") == "storage", _storage_node()).otherwise(
        F.col("object_hash"))
    last = address_blobs(writes).groupBy("kind", *B, name.alias("object")).agg(
        F.min(F.struct((-F.col("seq")).alias("age"), "blob_key", "codec", "key_ok")).alias("last"))
    return rows.join(last, ["kind", *B, "object"], "left").select(
        "kind", *B, "object", "last.blob_key", cid_from_key(F.col("last.blob_key"), F.col("last.codec")).alias("cid"),
        F.when(F.col("last").isNull(), "missing").when(F.col("last.key_ok"), "ok").otherwise("damaged").alias("status"))


@F.pandas_udf(T.StringType())
def _keccak_text(data: pd.Series) -> pd.Series:
    return pd.Series([None if d is None else "0x" + d.hex() for d in keccak256_batch(list(data))], dtype=object)


def identifier_directory(feeds: Feeds) -> DataFrame:
    """``identifier``, its ``role`` and each block it belongs to, forks included.

    Contracts are found by the hash of their address. Missing, malformed and
    zero addresses have no row.
    """
    def rows(feed: DataFrame, role: str, identifier: Column) -> DataFrame:
        return feed.select(identifier.alias("identifier"), F.lit(role).alias("role"), *B).where(
            F.col("identifier").isNotNull()).distinct()

    # Distinct before hashing: a contract or blob repeats with every delivery.
    address = F.col("contract_address")
    contracts = feeds.receipt_feed.where(address.rlike(r"\A0x[0-9a-fA-F]{40}\z") & (address != ZERO_ADDRESS)).select(
        *B, F.unhex(F.substring(address, 3, 40)).alias("address")).distinct()
    blobs = feeds.object_writes.select(*B, "blob_key", "codec").distinct()
    return reduce(DataFrame.unionByName, [
        rows(feeds.header_feed, "block", F.col("block_hash")), rows(feeds.header_feed, "state_root", F.col("state_root")),
        rows(feeds.tx_feed, "transaction", F.col("tx_hash")),
        rows(contracts, "contract_hash", _keccak_text("address")),
        rows(feeds.state_diffs.where(F.col("node_type") == LEAF), "storage_root", F.col("storage_root")),
        rows(blobs, "blob_key", F.col("blob_key")), rows(blobs, "cid", cid_from_key(F.col("blob_key"), F.col("codec")))])


LINKS = T.StructType([T.StructField(c, T.StringType()) for c in ("src", "root", "code")])


@F.pandas_udf(LINKS)
def _account_links(nonce: pd.Series, balance: pd.Series, root: pd.Series, code: pd.Series) -> pd.DataFrame:
    accounts = [(bytes.fromhex(r), bytes(c)) for r, c in zip(root, code)]
    encoded = [rlp.encode([rlp.from_int(int(n)), rlp.from_int(int(b)), r, c])
               for n, b, (r, c) in zip(nonce, balance, accounts)]
    return pd.DataFrame([(cid_of(CODECS["account"], KECCAK_256 + digest), cid_of(CODECS["storage_trie"], KECCAK_256 + r),
                          cid_of(CODECS["raw"], KECCAK_256 + c)) for digest, (r, c) in zip(keccak256_batch(encoded), accounts)],
                        columns=["src", "root", "code"])


def account_edges(accounts: DataFrame) -> DataFrame:
    """Merkle-graph edges from each account to its storage root and its code.

    Equal accounts have one node, so they share their edges. Accounts with a
    null, a negative number or a hash that isn't 32 bytes have none.
    """
    known = accounts.select("nonce", "balance", F.regexp_replace(F.lower("storage_root"), "^0x", "").alias("root"), "code_hash").where(
        (F.col("nonce") >= 0) & (F.col("balance") >= 0) & F.col("root").rlike(r"\A[0-9a-f]{64}\z")
        & (F.length("code_hash") == 32)).distinct()
    linked = known.select(_account_links("nonce", "balance", "root", "code_hash").alias("link"))
    edges = F.array(F.struct(F.lit("root").alias("label"), F.col("link.root").alias("dst")),
                    F.struct(F.lit("codeHash").alias("label"), F.col("link.code").alias("dst")))
    return linked.select(F.col("link.src").alias("src"), F.inline(edges))
