"""The feeds' rows read back from stored object bytes.

Bytes say what an object is, not where it stood: a transaction's place in its
block comes from the order of cumulative gas in the block's receipts. What no
object holds stays null: senders, total difficulty, sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chainlake.functions import rlp
from chainlake.functions.cid import KECCAK_256, mh_key_of
from chainlake.functions.keccak import keccak256_batch
from chainlake.functions.trie import decode_node
from chainlake.operators.decode import LOG_DDL, _receipt, account_fields, header_fields, transaction_fields
from chainlake.operators.merge import B
from chainlake.schemas import FEEDS

HEADER = ("struct<number:bigint, parent_hash:string, uncle_root:string, coinbase:string, state_root:string, tx_root:string, "
          "receipt_root:string, bloom:binary, difficulty:decimal(38,0), gas_limit:bigint, gas_used:bigint, timestamp:bigint, "
          "extra:binary>")
TRANSACTION = "struct<nonce:bigint, gas_price:decimal(38,0), gas:bigint, to:string, value:decimal(38,0), data:binary>"
RECEIPT = f"struct<post_state:binary, status:int, cumulative_gas:bigint, bloom:binary, logs:array<{LOG_DDL}>>"
NODE = ("struct<node_type:int, leaf_key:string, nonce:bigint, balance:decimal(38,0), storage_root:string, code_hash:binary, "
        "slot_value:binary>")
IDENTITY = [*B, "kind", "object_hash", "state_path", "storage_path", "blob_key"]
OBJECT = ("block_number bigint, block_hash string, kind string, object_hash string, state_path binary, storage_path binary, "
          f"blob_key string, seq bigint, header {HEADER}, transaction {TRANSACTION}, receipt {RECEIPT}, node {NODE}, reason string")

BRANCH, EXTENSION, LEAF, REMOVED = range(4)


def _node(kind: str, data: bytes, path: bytes) -> dict:
    if not data:
        return {"node_type": REMOVED}
    node = decode_node(data)
    if node["kind"] != "leaf":
        return {"node_type": BRANCH if node["kind"] == "branch" else EXTENSION}
    digits = "".join(f"{n:x}" for n in path + node["nibbles"])
    leaf = {"node_type": LEAF, "leaf_key": f"0x{digits}"}
    if kind == "storage":
        return {**leaf, "slot_value": node["value"]}
    return {**leaf, **account_fields(rlp.encode(node["value"]) if isinstance(node["value"], list) else node["value"])}


def read_object(kind: str, data: bytes, state_path: bytes | None = None, storage_path: bytes | None = None) -> dict:
    """The named fields in an object's bytes, under the column that its kind fills."""
    if kind in ("headers", "uncles"):
        return {"header": header_fields(rlp.decode(data))}
    if kind in ("transactions", "receipts"):
        item = rlp.decode(data) if data[:1] >= b"\xc0" else data
        return {"transaction": transaction_fields(item)} if kind == "transactions" else {"receipt": _receipt(item)}
    if kind in ("state", "storage"):
        return {"node": _node(kind, data, bytes((state_path if kind == "state" else storage_path) or b""))}
    raise rlp.RLPError(f"unknown kind {kind}")


def read_objects(writes: DataFrame) -> DataFrame:
    """Each distinct object of the writes, decoded, or with the ``reason`` why not.

    An object delivered several times counts once, and one good delivery is
    enough. Bytes are checked and decoded where they are read.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(OBJECT))
    columns = set(arrow.names)

    def fields(row: dict, digest: bytes | None) -> dict:
        if digest is None or mh_key_of(KECCAK_256 + digest) != row["blob_key"]:
            return {"reason": "bytes do not match their key"}
        try:
            return read_object(row["kind"], row["data"], row["state_path"], row["storage_path"])
        except (rlp.RLPError, ValueError, TypeError, IndexError) as error:
            return {"reason": f"{type(error).__name__}: {error}"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            digests = keccak256_batch([r["data"] for r in rows])
            yield pa.RecordBatch.from_pylist(
                [{**{c: v for c, v in r.items() if c in columns}, **fields(r, d)} for r, d in zip(rows, digests)], schema=arrow)

    objects = writes.select(*IDENTITY, "seq", "data").mapInArrow(read, OBJECT)
    values = [c for c in objects.columns if c not in IDENTITY]
    best = F.max_by(F.struct(*values), F.struct(F.col("reason").isNull(), "seq"))
    return objects.groupBy(*IDENTITY).agg(best.alias("best")).select(*IDENTITY, "best.*")


def object_feeds(objects: DataFrame) -> dict[str, DataFrame]:
    """Good objects as feed rows, for blocks whose header is among them."""
    good = objects.where(F.col("reason").isNull())
    blocks = good.where(F.col("kind") == "headers").select(*B).distinct()

    def of(kind: str) -> DataFrame:
        return good.where(F.col("kind") == kind).join(blocks, B, "left_semi")

    def shaped(rows: DataFrame, feed: str) -> DataFrame:
        return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in FEEDS[feed].fields])

    # A block's receipts are few, and cumulative gas puts them in order.
    order = Window.partitionBy(*B).orderBy("receipt.cumulative_gas", "object_hash")
    receipts = of("receipts").withColumn("tx_index", F.row_number().over(order) - 1).withColumn(
        "logs_before", F.coalesce(F.sum(F.size("receipt.logs")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    places = receipts.groupBy(*B, "object_hash").agg(F.min("tx_index").alias("tx_index"))
    logs = receipts.select(*B, "seq", "tx_index", "logs_before", F.col("object_hash").alias("tx_hash"),
                           F.posexplode("receipt.logs").alias("place", "log"))
    header = ["parent_hash", "uncle_root", "state_root", "tx_root", "receipt_root", "coinbase", "difficulty", "gas_limit",
              "gas_used", "bloom"]
    return {
        "header_feed": shaped(of("headers").select(
            *B, "seq", *[f"header.{c}" for c in header], F.col("header.timestamp").alias("block_time"),
            F.col("header.extra").alias("extra_data")), "header_feed"),
        "uncle_feed": shaped(of("uncles").select(
            *B, "seq", F.col("object_hash").alias("uncle_hash"), F.col("header.number").alias("uncle_number"),
            F.col("header.parent_hash").alias("uncle_parent_hash"), F.col("header.coinbase").alias("uncle_coinbase")), "uncle_feed"),
        "tx_feed": shaped(of("transactions").join(places, [*B, "object_hash"], "left").select(
            *B, "seq", "tx_index", F.col("object_hash").alias("tx_hash"), F.col("transaction.to").alias("dst"),
            F.col("transaction.data").alias("input"), *[f"transaction.{c}" for c in ("nonce", "value", "gas", "gas_price")]), "tx_feed"),
        "receipt_feed": shaped(receipts.select(
            *B, "seq", "tx_index", F.col("object_hash").alias("tx_hash"), "receipt.cumulative_gas", "receipt.status",
            F.lower(F.hex("receipt.post_state")).alias("post_state"), F.col("receipt.bloom").alias("logs_bloom")), "receipt_feed"),
        "log_feed": shaped(logs.select(
            *B, "seq", "tx_index", "tx_hash", (F.col("logs_before") + F.col("place")).alias("log_index"), "log.*"), "log_feed"),
        "state_diffs": shaped(of("state").select(*B, "seq", "state_path", "node.*"), "state_diffs"),
        "storage_diffs": shaped(of("storage").select(
            *B, "seq", "state_path", "storage_path", "node.node_type", F.col("node.leaf_key").alias("slot_key"), "node.slot_value"),
            "storage_diffs"),
    }


def summarise(objects: DataFrame) -> DataFrame:
    """One row per block whose header is good: its header's facts, and counts and totals of its other objects."""
    good = objects.where(F.col("reason").isNull())
    kind, leaf = F.col("kind"), F.col("node.node_type") == LEAF

    def count(those: Column) -> Column:
        return F.count(F.when(those, 1))

    def total(value: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,0)")

    return good.groupBy(*B).agg(
        F.max_by("header", F.when(kind == "headers", F.col("seq"))).alias("header"),
        count(kind == "headers").alias("headers"), count(kind == "transactions").alias("transactions"),
        total("transaction.value").alias("value"), F.coalesce(F.max("receipt.cumulative_gas"), F.lit(0)).alias("gas_used"),
        F.coalesce(F.sum(F.when(kind == "receipts", F.size("receipt.logs"))), F.lit(0)).alias("logs"),
        count((kind == "state") & leaf).alias("accounts"), total("node.balance").alias("balance"),
        count((kind == "storage") & leaf).alias("slots")).where("headers > 0").select(
        F.col("header.number").alias("block_number"), "block_hash", "header.parent_hash", "header.state_root",
        F.col("header.timestamp").alias("block_time"), "transactions", "value", "gas_used", "logs", "accounts", "balance", "slots")
