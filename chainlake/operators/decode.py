"""Decoding raw per-block payloads into nested block rows, and the jobs on them.

A payload carries three encodings of one block: the block (header,
transactions, uncle headers), its receipts, and its state diff (changed state
nodes with their storage nodes, plus contract code), with the total
difficulty beside them. One ``mapInArrow`` pass decodes each payload into a
nested row and computes the transaction and receipt trie roots from the same
bytes; a payload that fails to decode gets an ``error`` and nothing else, so
it is rejected alone. Everything after that pass is column expressions
(``select``, ``posexplode``, ``transform``) on the nested row.

A state diff is ``[height, block_hash, [node...], [code...]]`` with ``node =
[type, path, bytes, [storage_node...], leaf_key]``, ``storage_node = [type, path,
bytes, leaf_key]`` and ``code = [code_hash, code]``. The type is a word, a path has
one nibble per byte, and the bytes are the encoded trie node. A state leaf holds
``account = [nonce, balance, storage_root, code_hash]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chainlake.functions import rlp
from chainlake.functions.keccak import keccak256, keccak256_batch
from chainlake.functions.signatures import SignatureError, recover_sender
from chainlake.functions.trie import build_tries, by_position, decode_node

PAYLOAD_DDL = ("block_number bigint, seq bigint, source_id string, block_rlp binary, receipts_rlp binary, "
               "state_object_rlp binary, total_difficulty decimal(38,0)")

HEADER_DDL = ("struct<number:bigint, hash:string, parent_hash:string, uncle_root:string, coinbase:string, "
              "state_root:string, tx_root:string, receipt_root:string, bloom:binary, difficulty:decimal(38,0), "
              "gas_limit:bigint, gas_used:bigint, timestamp:bigint, extra:binary, mix_digest:string, nonce:binary, "
              "base_fee:decimal(38,0), raw:binary>")
TX_DDL = ("struct<type:int, hash:string, chain_id:bigint, nonce:bigint, gas_price:decimal(38,0), gas:bigint, "
          "to:string, value:decimal(38,0), data:binary, v:bigint, r:binary, s:binary, raw:binary, src:string>")
LOG_DDL = "struct<address:string, topics:array<string>, data:binary>"
RECEIPT_DDL = (f"struct<type:int, post_state:binary, status:int, cumulative_gas:bigint, bloom:binary, raw:binary, "
               f"logs:array<{LOG_DDL}>>")
STORAGE_DDL = "struct<path:binary, node_type:int, leaf_key:string, value:binary, slot_value:binary>"
STATE_DDL = (f"struct<path:binary, node_type:int, leaf_key:string, value:binary, "
             f"storage_nodes:array<{STORAGE_DDL}>>")
CODE_DDL = "struct<hash:binary, code:binary>"

DECODED_DDL = (f"block_number bigint, seq bigint, source_id string, td decimal(38,0), header {HEADER_DDL}, "
               f"uncles array<{HEADER_DDL}>, transactions array<{TX_DDL}>, receipts array<{RECEIPT_DDL}>, "
               f"state_nodes array<{STATE_DDL}>, code array<{CODE_DDL}>, computed_tx_root string, "
               f"computed_receipt_root string, tx_trie array<binary>, receipt_trie array<binary>, "
               f"receipt_proofs array<array<int>>, error string")

MAX_WEI = 10**38 - 1
LEAF = 2  # node type
NODE_TYPES = {b"Branch": 0, b"Extension": 1, b"Leaf": LEAF, b"Removed": 3}


def _hex(b: bytes) -> str:
    return "0x" + bytes(b).hex()


def _wei(b: bytes) -> Decimal:
    """An amount. One that no column can hold rejects its object: it must not become another amount or null."""
    n = rlp.to_int(b)
    if n > MAX_WEI:
        raise rlp.RLPError("amount of more than 38 digits")
    return Decimal(n)


def _long(b: bytes) -> int:
    n = rlp.to_int(b)
    if n >= 2**63:
        raise rlp.RLPError("number of more than 63 bits")
    return n


def header_fields(fields: list) -> dict:
    """A header's named fields, without its hash."""
    if not isinstance(fields, list) or len(fields) < 15:
        raise rlp.RLPError("header needs 15 fields")
    return {
        "number": _long(fields[8]), "parent_hash": _hex(fields[0]), "uncle_root": _hex(fields[1]), "coinbase": _hex(fields[2]),
        "state_root": _hex(fields[3]), "tx_root": _hex(fields[4]), "receipt_root": _hex(fields[5]),
        "bloom": fields[6], "difficulty": _wei(fields[7]), "gas_limit": _long(fields[9]),
        "gas_used": _long(fields[10]), "timestamp": _long(fields[11]), "extra": fields[12],
        "mix_digest": _hex(fields[13]), "nonce": fields[14],
        "base_fee": _wei(fields[15]) if len(fields) > 15 else None,
    }


def _header(fields: list) -> dict:
    return {**header_fields(fields), "raw": rlp.encode(fields)}


def _tx(item) -> dict:
    return {**transaction_fields(item), "raw": rlp.encode(item) if isinstance(item, list) else item}


def add_hashes(objects: list[dict]) -> None:
    """Give headers and transactions the hash of their bytes, all in one call."""
    for obj, digest in zip(objects, keccak256_batch([obj["raw"] for obj in objects])):
        obj["hash"] = _hex(digest)


def transaction_fields(item) -> dict:
    """A transaction's named fields, without its hash.

    Legacy transactions are RLP lists; typed ones are ``type || rlp(fields)``.
    """
    kind, fields = (0, item) if isinstance(item, list) else (item[0], rlp.decode(item[1:]))
    if kind == 0:
        nonce, price, gas, to, value, data, v, r, s = fields
        v_int = _long(v)
        chain = (v_int - 35) // 2 if v_int >= 35 else None
    elif kind in (1, 2):
        chain = _long(fields[0])
        nonce = fields[1]
        price = fields[2] if kind == 1 else fields[3]
        gas, to, value, data = (fields[3:7] if kind == 1 else fields[4:8])
        v, r, s = fields[-3:]
        v_int = _long(v)
    else:
        raise rlp.RLPError(f"unknown transaction type {kind}")
    return {"type": kind, "chain_id": chain, "nonce": _long(nonce), "gas_price": _wei(price), "gas": _long(gas),
            "to": _hex(to) if to else None, "value": _wei(value), "data": data, "v": v_int, "r": r, "s": s}


def _receipt(item) -> dict:
    if isinstance(item, list):
        kind, fields, raw = 0, item, rlp.encode(item)
    else:
        kind, raw = item[0], item
        fields = rlp.decode(item[1:])
    outcome, cumulative, bloom, logs = fields
    post_state = outcome if len(outcome) == 32 else None
    return {"type": kind, "post_state": post_state, "status": None if post_state else _long(outcome),
            "cumulative_gas": _long(cumulative), "bloom": bloom, "raw": raw,
            "logs": [{"address": _hex(a), "topics": [_hex(t) for t in topics], "data": d} for a, topics, d in logs]}


def account_fields(value: bytes) -> dict:
    """The account in a state leaf: a node of two items with the account as its second, or the account alone."""
    items = rlp.decode(value)
    if isinstance(items, list) and len(items) == 2:
        items = rlp.decode(items[1])
    if not isinstance(items, list) or len(items) != 4:
        raise rlp.RLPError("an account has four fields")
    nonce, balance, root, code_hash = items
    return {"nonce": _long(nonce), "balance": _wei(balance), "storage_root": _hex(root), "code_hash": bytes(code_hash)}


def _node(fields: list) -> dict:
    """A state or storage node. Leaf keys have 32 bytes."""
    kind, path, value, *storage, leaf_key = fields
    out = {"path": path, "node_type": NODE_TYPES.get(kind, -1), "leaf_key": _hex(leaf_key.rjust(32, b"\0")) if leaf_key else None, "value": value}
    if storage:
        if out["node_type"] == LEAF:
            account_fields(value)  # a block with a bad account is rejected whole
        out["storage_nodes"] = list(map(_node, storage[0]))
    elif out["node_type"] == LEAF:
        out["slot_value"] = decode_node(value)["value"]
    return out


def _objects(row: dict) -> dict:
    """A payload's objects, without what takes hashing."""
    header, txs, uncles = rlp.decode(row["block_rlp"])
    receipts = rlp.decode(row["receipts_rlp"])
    state = rlp.decode(row["state_object_rlp"]) if row["state_object_rlp"] is not None else [b"", b"", [], []]
    if len(receipts) != len(txs):
        raise rlp.RLPError(f"{len(txs)} transactions with {len(receipts)} receipts")
    return {"header": _header(header), "uncles": list(map(_header, uncles)), "transactions": list(map(_tx, txs)),
            "receipts": list(map(_receipt, receipts)), "state_nodes": list(map(_node, state[2])),
            "code": [{"hash": code_hash, "code": code} for code_hash, code in state[3]]}


def decode_batch(rows: list[dict], chain_id: int | None = None) -> list[dict]:
    """Decode payloads together, so that a call of the hash function serves all of them."""
    out, good = [], []
    for row in rows:
        out.append({**{k: row[k] for k in ("block_number", "seq", "source_id")}, "td": row["total_difficulty"], "error": None})
        try:
            out[-1].update(_objects(row))
            good.append(out[-1])
        except (rlp.RLPError, ValueError, TypeError, IndexError) as exc:
            out[-1]["error"] = f"{type(exc).__name__}: {exc}"
    add_hashes([obj for row in good for obj in (row["header"], *row["uncles"], *row["transactions"])])
    tries = build_tries([by_position([obj["raw"] for obj in row[kind]]) for row in good for kind in ("transactions", "receipts")])
    for row, txs, receipts in zip(good, tries[::2], tries[1::2]):
        row.update(computed_tx_root=_hex(txs.root), computed_receipt_root=_hex(receipts.root),
                   tx_trie=txs.nodes, receipt_trie=receipts.nodes, receipt_proofs=receipts.proofs)
        if chain_id is not None and row["header"]["tx_root"] == row["computed_tx_root"]:
            try:
                for tx in row["transactions"]:
                    tx["src"] = sender(tx["raw"], chain_id, row["header"]["number"])
            except (SignatureError, rlp.RLPError, ValueError) as exc:
                row["error"] = f"{type(exc).__name__}: {exc}"
    return out


def decode_payloads(payloads: DataFrame, chain_id: int | None = None) -> DataFrame:
    """One nested row per payload; undecodable payloads carry ``error``.

    With a ``chain_id``, senders are recovered under that chain's rules, and a
    payload with a sender that can't be recovered carries ``error``, too. That
    takes milliseconds a transaction, so the payloads are first spread over as
    many tasks as the session has shuffle partitions.

    Filters on payload columns (heights, sources) should be applied before
    this step: they are pushed into the scan, while nothing is pushed
    through the Python pass.
    """
    schema = T._parse_datatype_string(DECODED_DDL)
    arrow_schema = to_arrow_schema(schema)
    payloads = payloads.select("block_number", "seq", "source_id", "block_rlp", "receipts_rlp", "state_object_rlp", "total_difficulty")
    if chain_id is not None:
        payloads = payloads.repartition(int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block_number", "seq")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = decode_batch(batch.slice(start, 64).to_pylist(), chain_id)
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return payloads.mapInArrow(run, schema)


# ------------------------------------------------------------------ projections

def block_key(decoded: DataFrame) -> list[Column]:
    return [F.col("header.number").alias("block_number"), F.col("header.hash").alias("block_hash")]


def accepted(decoded: DataFrame) -> DataFrame:
    """Payloads that decoded and whose transaction and receipt tries hash
    to the header's roots."""
    return decoded.where(F.col("error").isNull() & (F.col("header.tx_root") == F.col("computed_tx_root"))
                         & (F.col("header.receipt_root") == F.col("computed_receipt_root")))


def rejected(decoded: DataFrame) -> DataFrame:
    """Payloads that fail to decode or to verify, with the reason."""
    reason = F.coalesce(F.col("error"), F.when(F.col("header.tx_root") != F.col("computed_tx_root"),
                                               F.lit("transaction root mismatch")),
                        F.when(F.col("header.receipt_root") != F.col("computed_receipt_root"),
                               F.lit("receipt root mismatch")))
    return decoded.select("block_number", "seq", "source_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def verify_roots(decoded: DataFrame, kind: str) -> DataFrame:
    """Per decoded block: the header's transaction (``kind="tx"``) or
    receipt (``kind="receipt"``) root, the root of the trie of its objects,
    and whether they agree. Undecodable payloads are not verified."""
    stated, computed = f"header.{kind}_root", f"computed_{kind}_root"
    return decoded.where(F.col("error").isNull()).select(
        "seq", *block_key(decoded), F.col(stated).alias("stated_root"), F.col(computed).alias("computed_root"),
        (F.col(stated) == F.col(computed)).alias("ok"))


def extract_headers(decoded: DataFrame) -> DataFrame:
    h = "header"
    return decoded.where(F.col("error").isNull()).select(
        "seq", "source_id", F.col(f"{h}.number").alias("block_number"), F.col(f"{h}.hash").alias("block_hash"),
        *[F.col(f"{h}.{c}").alias(c) for c in ("parent_hash", "uncle_root", "state_root", "tx_root",
                                               "receipt_root", "coinbase", "difficulty", "gas_limit",
                                               "gas_used", "bloom")],
        F.col(f"{h}.timestamp").alias("block_time"), F.col(f"{h}.extra").alias("extra_data"),
        F.col("td").alias("total_difficulty"))


def extract_uncles(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).select(
        "seq", *block_key(decoded), F.posexplode("uncles").alias("uncle_index", "u")).select(
        "seq", "block_number", "block_hash", "uncle_index", F.col("u.hash").alias("uncle_hash"),
        F.col("u.parent_hash").alias("uncle_parent_hash"), F.col("u.number").alias("uncle_number"),
        F.col("u.coinbase").alias("uncle_coinbase"))


def extract_transactions(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).select(
        "seq", *block_key(decoded), F.posexplode("transactions").alias("tx_index", "t")).select(
        "seq", "block_number", "block_hash", "tx_index", F.col("t.hash").alias("tx_hash"),
        F.col("t.type").alias("tx_type"), F.col("t.chain_id").alias("chain_id"), F.col("t.nonce").alias("nonce"),
        F.col("t.to").alias("dst"), F.col("t.value").alias("value"), F.col("t.gas").alias("gas"),
        F.col("t.gas_price").alias("gas_price"), F.col("t.data").alias("input"), F.col("t.raw").alias("raw"), "t.src")


def extract_receipts(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Receipts paired with their transactions by position, and their logs
    (``log_index`` is the log's position in the block)."""
    ok = decoded.where(F.col("error").isNull())
    pairs = F.arrays_zip(F.col("receipts").alias("r"), F.col("transactions").alias("t"))
    receipts = ok.select("seq", *block_key(decoded), F.posexplode(pairs).alias("tx_index", "p")).select(
        "seq", "block_number", "block_hash", "tx_index", F.col("p.t.hash").alias("tx_hash"),
        F.col("p.r.cumulative_gas").alias("cumulative_gas"), F.col("p.r.status").alias("status"),
        F.when(F.col("p.r.post_state").isNotNull(), F.hex("p.r.post_state")).alias("post_state_raw"),
        F.col("p.r.bloom").alias("logs_bloom"))
    receipts = receipts.withColumn("post_state", F.lower("post_state_raw")).drop("post_state_raw")
    flat = F.flatten(F.transform(pairs, lambda p, i: F.transform(
        p["r"]["logs"], lambda lg: F.struct(i.alias("tx_index"), p["t"]["hash"].alias("tx_hash"),
                                            lg["address"].alias("address"), lg["topics"].alias("topics"),
                                            lg["data"].alias("data")))))
    logs = ok.select("seq", *block_key(decoded), F.posexplode(flat).alias("log_index", "l")).select(
        "seq", "block_number", "block_hash", "log_index", "l.tx_index", "l.tx_hash", "l.address", "l.topics",
        "l.data")
    return receipts, logs


def extract_state_nodes(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).select(
        "seq", *block_key(decoded), F.explode("state_nodes").alias("n")).select(
        "seq", "block_number", "block_hash", F.col("n.path").alias("state_path"),
        F.col("n.node_type").alias("node_type"), F.col("n.leaf_key").alias("leaf_key"),
        F.col("n.value").alias("value"))


def extract_storage_nodes(decoded: DataFrame) -> DataFrame:
    """Storage nodes under their state node, whatever that node's type."""
    return decoded.where(F.col("error").isNull()).select(
        "seq", *block_key(decoded), F.explode("state_nodes").alias("n")).select(
        "seq", "block_number", "block_hash", F.col("n.path").alias("state_path"),
        F.explode("n.storage_nodes").alias("s")).select(
        "seq", "block_number", "block_hash", "state_path", F.col("s.path").alias("storage_path"),
        F.col("s.node_type").alias("node_type"), F.col("s.leaf_key").alias("slot_key"),
        "s.slot_value")


def extract_code(decoded: DataFrame) -> DataFrame:
    """Contract code keyed by the supplied code hash (not recomputed)."""
    from chainlake.functions.cid import key_from_hash
    code = decoded.where(F.col("error").isNull()).select("seq", F.explode("code").alias("c"))
    return code.select(key_from_hash(F.concat(F.lit("0x"), F.lower(F.hex("c.hash")))).alias("blob_key"),
                       "seq", F.lit(0x55).alias("codec"), F.col("c.code").alias("data"))


ACCOUNT = T.StructType([T.StructField("nonce", T.LongType()), T.StructField("balance", T.DecimalType(38, 0)),
                        T.StructField("storage_root", T.StringType()), T.StructField("code_hash", T.BinaryType())])


@F.pandas_udf(ACCOUNT)
def _account(value: pd.Series) -> pd.DataFrame:
    rows = []
    for v in value:
        try:
            rows.append(tuple(account_fields(v).values()))
        except (rlp.RLPError, ValueError, TypeError):  # null for other nodes, too
            rows.append((None, None, None, None))
    return pd.DataFrame(rows, columns=["nonce", "balance", "storage_root", "code_hash"])


@F.pandas_udf(T.BinaryType())
def account_bytes(leaf: pd.Series) -> pd.Series:
    """The encoded account inside each state leaf."""
    decoded = [(v, rlp.decode(v)) for v in leaf]
    return pd.Series([items[1] if len(items) == 2 else bytes(v) for v, items in decoded], dtype=object)


def with_accounts(state_nodes: DataFrame) -> DataFrame:
    """State nodes with the account fields of leaves; other nodes have nulls."""
    leaf = F.when(F.col("node_type") == LEAF, F.col("value"))
    return state_nodes.withColumn("_a", _account(leaf)).select(*[c for c in state_nodes.columns if c != "value"], "_a.*")


def decode_accounts(state_nodes: DataFrame) -> DataFrame:
    """Account fields of leaf nodes (type 2); other node types have none."""
    return with_accounts(state_nodes.where(F.col("node_type") == LEAF))


def sender(raw: bytes, chain_id: int, height: int) -> str:
    """Who signed an encoded transaction, under a chain's rules at a height."""
    fields = rlp.decode(raw if raw[0] >= 0xC0 else raw[1:])
    kind = 0 if raw[0] >= 0xC0 else raw[0]
    v = rlp.to_int(fields[6] if kind == 0 else fields[-3])
    return recover_sender({"type": kind, "fields": fields, "v": v}, chain_id, height)


SENDER = T.StructType([T.StructField("src", T.StringType()), T.StructField("sender_error", T.StringType())])


@F.pandas_udf(SENDER)
def _senders(raw: pd.Series, chain_id: pd.Series, height: pd.Series) -> pd.DataFrame:
    out = []
    for r, chain, h in zip(raw, chain_id, height):
        try:
            out.append((sender(bytes(r), int(chain), int(h)), None))
        except (SignatureError, rlp.RLPError, ValueError, IndexError) as exc:
            out.append((None, str(exc)))
    return pd.DataFrame(out, columns=["src", "sender_error"])


def recover_senders(txs: DataFrame, chain_id: int | Column = 1) -> DataFrame:
    """Adds ``src`` (recovered sender) and ``sender_error`` to each transaction, where it is."""
    chain = chain_id if isinstance(chain_id, Column) else F.lit(chain_id)
    kept = [c for c in txs.columns if c != "src"]
    return txs.withColumn("_s", _senders("raw", chain.cast("long"), "block_number")).select(*kept, "_s.src", "_s.sender_error")


CREATED = T.StructType([T.StructField("contract_address", T.StringType()),
                        T.StructField("contract_hash", T.StringType())])


@F.pandas_udf(CREATED)
def _creation_address(src: pd.Series, nonce: pd.Series) -> pd.DataFrame:
    out = []
    for s, n in zip(src, nonce):
        if s is None or n is None:
            out.append((None, None))
            continue
        sender = bytes.fromhex(s[2:] if s.startswith("0x") else s)
        address = keccak256(rlp.encode([sender, rlp.from_int(int(n))]))[12:]
        out.append(("0x" + address.hex(), "0x" + keccak256(address).hex()))
    return pd.DataFrame(out, columns=["contract_address", "contract_hash"])


def with_creations(txs: DataFrame) -> DataFrame:
    """Transactions with the address of the contract that each one without a
    recipient creates (the last 20 bytes of Keccak-256 of ``rlp([sender, nonce])``)
    and the Keccak-256 of that address."""
    creator = F.when(F.col("dst").isNull() | (F.col("dst") == ""), F.col("src"))
    return txs.withColumn("_c", _creation_address(creator, F.col("nonce"))).select(*txs.columns, "_c.contract_address", "_c.contract_hash")


def contract_creations(txs: DataFrame) -> DataFrame:
    """Transactions without a recipient, with the contracts they create."""
    return with_creations(txs.where(F.col("dst").isNull() | (F.col("dst") == "")))
