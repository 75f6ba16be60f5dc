"""Jobs on stored blobs: decode objects, classify trie nodes, export JSON and
walk trie paths.

The blob table holds each object's bytes under a key derived from their
Keccak-256 digest; the codec says what the bytes are. Decoding is one Arrow
pass per batch of blobs. Walking a path through a trie is a loop of joins:
every probe holds a reference to its current node (a 32-byte digest, or the
node itself when it is small enough to be embedded in its parent) and the
nibbles still to go; each round joins the probes with the nodes they point
to and takes one step. A path has at most 64 nibbles, so the loop is
bounded; lineage is cut with a checkpoint in every round.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chainlake.functions import rlp
from chainlake.functions.cid import CODECS, KECCAK_256, cid_of, key_from_hash, multihash_of_key
from chainlake.functions.trie import decode_node, nibbles, step
from chainlake.operators.decode import HEADER_DDL, RECEIPT_DDL, TX_DDL, _header, _receipt, _tx, account_fields, add_hashes
from chainlake.session import shared_dir

ACCOUNT_DDL = "struct<nonce:bigint, balance:decimal(38,0), storage_root:string, code_hash:binary>"
OBJECT_DDL = (f"blob_key string, codec int, kind string, header {HEADER_DDL}, transaction {TX_DDL}, "
              f"receipt {RECEIPT_DDL}, account {ACCOUNT_DDL}, error string")
NODE_DDL = "blob_key string, codec int, kind string, nibbles binary, children array<string>, value binary, error string"

KINDS = {CODECS["header"]: "header", CODECS["tx"]: "transaction", CODECS["receipt"]: "receipt",
         CODECS["account"]: "account"}
TRIE_CODECS = {CODECS["tx_trie"], CODECS["receipt_trie"], CODECS["state_trie"], CODECS["storage_trie"]}
MAX_PATH = 64


def _decode_object(codec: int, data: bytes) -> dict:
    kind = KINDS.get(codec)
    out = {"kind": kind, "error": None}
    try:
        if kind == "header":
            out["header"] = _header(rlp.decode(data))
        elif kind == "transaction":
            out["transaction"] = _tx(rlp.decode(data) if data[:1] >= b"\xc0" else data)
        elif kind == "receipt":
            out["receipt"] = _receipt(rlp.decode(data) if data[:1] >= b"\xc0" else data)
        elif kind == "account":
            out["account"] = account_fields(data)
        else:
            out["error"] = f"codec {codec} is not an object kind"
    except (rlp.RLPError, ValueError, TypeError, IndexError) as exc:
        out["error"] = f"{type(exc).__name__}: {exc}"
    return out


def decode_blobs(blobs: DataFrame) -> DataFrame:
    """Stored headers, transactions, receipts and accounts back to named
    fields, one struct column per kind; undecodable bytes carry ``error``.
    Blobs of other codecs (trie nodes, raw code) are not objects and are
    left out."""
    schema = T._parse_datatype_string(OBJECT_DDL)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                rows.append({"blob_key": r["blob_key"], "codec": r["codec"], **_decode_object(r["codec"], r["data"])})
            add_hashes([row[kind] for row in rows for kind in ("header", "transaction") if kind in row])
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return blobs.where(F.col("codec").isin(*KINDS)).select("blob_key", "codec", "data").mapInArrow(run, schema)


def _child_text(child: bytes, codec: int) -> str:
    """A hashed child as the CID of that node (same trie codec); an embedded
    child as the hex of its bytes."""
    return cid_of(codec, KECCAK_256 + child) if len(child) == 32 else "0x" + child.hex()


def decode_trie_nodes(blobs: DataFrame) -> DataFrame:
    """Trie-node blobs as ``kind`` (branch, extension, leaf), the node's
    nibbles, its children (CIDs, or hex when embedded) and its value."""
    schema = T._parse_datatype_string(NODE_DDL)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                out = {"blob_key": r["blob_key"], "codec": r["codec"], "error": None}
                try:
                    node = decode_node(r["data"])
                    out.update(kind=node["kind"], nibbles=node["nibbles"], value=node["value"],
                               children=[_child_text(c, r["codec"]) if c else None for c in node["children"]])
                except (rlp.RLPError, ValueError, IndexError) as exc:
                    out["error"] = f"{type(exc).__name__}: {exc}"
                rows.append(out)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return blobs.where(F.col("codec").isin(*TRIE_CODECS)).select("blob_key", "codec", "data").mapInArrow(run, schema)


def trie_edges(nodes: DataFrame) -> DataFrame:
    """Merkle-graph edges from each decoded trie node to its children:
    ``src`` is the node's CID, ``label`` the branch nibble (hex digit) or
    ``next`` for an extension, ``dst`` the child's CID (or the hex of an
    embedded child)."""
    from chainlake.functions.cid import cid_from_key

    ok = nodes.where(F.col("error").isNull() & (F.size("children") > 0))
    e = ok.select(cid_from_key(F.col("blob_key"), F.col("codec")).alias("src"), "kind",
                  F.posexplode("children").alias("slot", "dst")).where(F.col("dst").isNotNull())
    label = F.when(F.col("kind") == "branch", F.lower(F.hex("slot"))).otherwise(F.lit("next"))
    return e.select("src", label.alias("label"), "dst")


@F.pandas_udf(T.StringType())
def _cid_of_hash(codec: pd.Series, hash_hex: pd.Series) -> pd.Series:
    out = []
    for c, h in zip(codec, hash_hex):
        raw = bytes.fromhex(h[2:]) if isinstance(h, str) and h.startswith("0x") else None
        out.append(cid_of(int(c), KECCAK_256 + raw) if raw is not None and len(raw) == 32 else None)
    return pd.Series(out, dtype=object)


def export_json(objects: DataFrame) -> DataFrame:
    """JSON text of each decoded object, with links to other objects written
    as content identifiers (``{"/": cid}``) and bytes as 0x-hex."""
    def link(codec: int, col: str):
        return F.struct(_cid_of_hash(F.lit(codec), F.col(col)).alias("/"))

    def hexed(col: str):
        return F.concat(F.lit("0x"), F.lower(F.hex(F.col(col))))

    h = "header"
    header = F.struct(
        F.col(f"{h}.number").alias("number"), hexed(f"{h}.bloom").alias("bloom"),
        F.col(f"{h}.coinbase").alias("coinbase"), F.col(f"{h}.difficulty").cast("string").alias("difficulty"),
        hexed(f"{h}.extra").alias("extra"), F.col(f"{h}.gas_limit").alias("gaslimit"),
        F.col(f"{h}.gas_used").alias("gasused"), F.col(f"{h}.mix_digest").alias("mixdigest"),
        hexed(f"{h}.nonce").alias("nonce"), F.col(f"{h}.timestamp").alias("time"),
        link(CODECS["header"], f"{h}.parent_hash").alias("parent"),
        link(CODECS["receipt_trie"], f"{h}.receipt_root").alias("receipts"),
        link(CODECS["state_trie"], f"{h}.state_root").alias("root"),
        link(CODECS["tx_trie"], f"{h}.tx_root").alias("tx"),
        link(CODECS["header_list"], f"{h}.uncle_root").alias("uncles"))
    t = "transaction"
    tx = F.struct(F.col(f"{t}.gas").alias("gas"), F.col(f"{t}.gas_price").cast("string").alias("gasPrice"),
                  hexed(f"{t}.data").alias("input"), F.col(f"{t}.nonce").alias("nonce"),
                  hexed(f"{t}.r").alias("r"), hexed(f"{t}.s").alias("s"), F.col(f"{t}.to").alias("toAddress"),
                  F.col(f"{t}.v").alias("v"), F.col(f"{t}.value").cast("string").alias("value"))
    r = "receipt"
    receipt = F.struct(hexed(f"{r}.post_state").alias("root"), F.col(f"{r}.status").alias("status"),
                       F.col(f"{r}.cumulative_gas").alias("cumulativeGasUsed"), hexed(f"{r}.bloom").alias("logsBloom"),
                       F.transform(f"{r}.logs", lambda log: log.withField("data", F.concat(F.lit("0x"), F.lower(F.hex(log["data"]))))).alias("logs"))
    a = "account"
    account = F.struct(F.col(f"{a}.balance").cast("string").alias("balance"), F.col(f"{a}.nonce").alias("nonce"),
                       F.struct(_cid_of_hash(F.lit(CODECS["raw"]), hexed(f"{a}.code_hash")).alias("/")).alias("codeHash"),
                       link(CODECS["storage_trie"], f"{a}.storage_root").alias("root"))
    body = F.when(F.col("kind") == "header", F.to_json(header)) \
        .when(F.col("kind") == "transaction", F.to_json(tx)) \
        .when(F.col("kind") == "receipt", F.to_json(receipt)) \
        .when(F.col("kind") == "account", F.to_json(account))
    return objects.where(F.col("error").isNull()).select("blob_key", "kind", body.alias("json"))


STEP = T.StructType([T.StructField("ref", T.BinaryType()), T.StructField("rest", T.BinaryType()),
                     T.StructField("value", T.BinaryType()), T.StructField("status", T.StringType()),
                     T.StructField("hops", T.IntegerType())])


@F.pandas_udf(STEP)
def _step(enc: pd.Series, path: pd.Series) -> pd.DataFrame:
    """Steps from a stored node, through the short nodes that lie within it, to the next stored one."""
    rows = []
    for e, p in zip(enc, path):
        hops, at = 1, (None, p, None, "missing") if e is None else step(bytes(e), bytes(p))
        while at[3] == "next" and len(at[0]) < 32:
            hops, at = hops + 1, step(at[0], at[1])
        rows.append((*at, hops))
    return pd.DataFrame(rows, columns=STEP.names)


def nodes_at(keys: DataFrame, blobs: DataFrame, part_of: Callable[[str], Column] | None = None) -> DataFrame:
    """The blobs with the given keys (``blob_key``), each once, as ``blob_key`` and ``enc``.

    ``part_of`` tells the ``bucket`` that a key is stored in. With it, only buckets that hold one of the keys are read.
    """
    keys = keys.select("blob_key").distinct()
    if part_of:
        blobs = blobs.where(F.col("bucket").isin([row[0] for row in keys.select(part_of("blob_key")).distinct().collect()]))
    return blobs.join(keys, "blob_key", "left_semi").groupBy("blob_key").agg(F.first("data").alias("enc"))


def resolve_paths(probes: DataFrame, blobs: DataFrame, part_of: Callable[[str], Column] | None = None) -> DataFrame:
    """Walk each probe ``(probe_id, root, path)`` from the node whose digest
    is ``root`` along ``path`` (one nibble per byte) to the value there.

    Returns ``probe_id, status, value, hops``: status ``found``, ``absent``
    (the trie has no such path), ``missing`` (a node is not stored),
    ``invalid`` (a stored node does not decode) or ``endless`` (still walking
    after more hops than a path has nibbles). In each round, the nodes that
    probes point to are looked up once each, however many probes are there
    (``nodes_at``), and joined with the probes. Near the root these are few nodes,
    which Spark can broadcast. Nodes embedded in another are walked with it, so a
    round is one join and has no more partitions than the one before. The result is checkpointed, so every round plans
    against a small table, and the loop stops when no probe is left walking
    (at most one round per nibble).
    """
    spark = probes.sparkSession
    shared_dir(spark)
    key = F.when(F.length("ref") == 32, key_from_hash(F.concat(F.lit("0x"), F.lower(F.hex("ref"))))).alias("blob_key")
    live = probes.where(F.length("root") <= 32).select(
        "probe_id", F.col("root").alias("ref"), F.col("path").alias("rest"), F.lit(0).alias("hops")).select("*", key).checkpoint()
    finished = []
    for _ in range(MAX_PATH + 2):
        nodes = nodes_at(live.where(F.col("blob_key").isNotNull()), blobs, part_of)
        node = F.when(F.length("ref") < 32, F.col("ref")).otherwise(F.col("enc"))  # a root may be given as a short node
        stepped = live.join(nodes, "blob_key", "left").withColumn("_s", _step(node, "rest")).select(
            "probe_id", "_s.ref", "_s.rest", "_s.value", "_s.status", (F.col("hops") + F.col("_s.hops")).alias("hops")).select("*", key).checkpoint()
        finished.append(stepped.where(F.col("status") != "next").select("probe_id", "status", "value", "hops"))
        live = stepped.where(F.col("status") == "next").select("probe_id", "ref", "rest", "hops", "blob_key")
        if live.isEmpty():
            break
    else:
        finished.append(live.select("probe_id", F.lit("endless").alias("status"), F.lit(None).cast("binary").alias("value"), "hops"))
    return reduce(DataFrame.unionByName, finished)


def _node_json(codec: int, data: bytes) -> tuple[str, str]:
    """A trie node's type and JSON. Every child must be linked by its hash."""
    node = decode_node(data)

    def link(digest: bytes, under: int = codec) -> dict:
        if len(digest) != 32:
            raise rlp.RLPError("a link needs a hash")
        return {"/": cid_of(under, KECCAK_256 + digest)}

    if node["kind"] == "branch":
        body = {f"{i:x}": link(child) if child else None for i, child in enumerate(node["children"])}
    elif node["kind"] == "extension":
        value = link(node["children"][0])
    elif codec == CODECS["storage_trie"]:
        value = node["value"].hex()
    else:
        account = account_fields(node["value"])
        value = {"balance": int(account["balance"]), "codeHash": link(account["code_hash"], CODECS["raw"]), "nonce": account["nonce"],
                 "root": link(bytes.fromhex(account["storage_root"][2:]), CODECS["storage_trie"])}
    if node["kind"] != "branch":
        body = {"".join(f"{n:x}" for n in node["nibbles"]): value}
    return node["kind"], json.dumps(body | {"type": node["kind"]}, separators=(",", ":"), sort_keys=True)


def export_trie_nodes(nodes: DataFrame) -> DataFrame:
    """State and storage trie nodes (``blob_key``, ``codec``, ``data``) as JSON
    with links written as content identifiers: ``cid``, ``type``, ``json``. A
    node that can't be written has a ``reason`` instead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, codec, data in zip(*(batch.column(c).to_pylist() for c in ("blob_key", "codec", "data"))):
                multihash = multihash_of_key(key)
                row = {"blob_key": key, "cid": multihash and cid_of(codec, multihash)}
                try:
                    row["type"], row["json"] = _node_json(codec, data)
                    row["reason"] = None if multihash else "malformed key"
                except (rlp.RLPError, ValueError, TypeError, IndexError, AttributeError) as error:
                    row["reason"] = f"{type(error).__name__}: {error}"
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.string()) for c in ("blob_key", "cid", "type", "json", "reason")]))

    return nodes.select("blob_key", "codec", "data").mapInArrow(run, "blob_key string, cid string, type string, json string, reason string")


@F.pandas_udf(T.BinaryType())
def key_path(key: pd.Series) -> pd.Series:
    """The trie path of a key: its nibbles, one per byte."""
    return pd.Series([None if k is None else bytes(nibbles(k)) for k in key], dtype=object)


@F.pandas_udf(T.BinaryType())
def position_key(position: pd.Series) -> pd.Series:
    """The trie key of a transaction or receipt at a position."""
    return pd.Series([rlp.encode(rlp.from_int(int(i))) for i in position], dtype=object)
