"""Blob-store jobs on the real blob writes against a brute force in plain
Python: keys and identifiers recomputed with the one-message Keccak path and
the standard library's base32, and per-key summaries built with dicts."""

import base64
import os
from collections import defaultdict

import pyarrow.parquet as pq

from chainlake.functions.keccak import keccak256
from chainlake.plans import content
from datasets import data_root

ROOT = os.path.join(data_root(), "sf0.01")


def _b32(b: bytes) -> str:
    return base64.b32encode(b).decode().rstrip("=")


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        out.append((n & 0x7F) | (0x80 if n > 0x7F else 0))
        n >>= 7
        if not n:
            return bytes(out)


def _writes():
    return pq.read_table(f"{ROOT}/raw_blobs.parquet").to_pylist()


def _expected(w):
    mh = b"\x1b\x20" + keccak256(w["data"])
    return "/blocks/" + _b32(mh), "b" + _b32(b"\x01" + _varint(w["codec"]) + mh).lower()


def test_content_address_and_rekey(spark):
    writes = _writes()
    got = {r.seq: (r.mh_key, r.cid, r.key_ok) for r in content.content_address(spark, ROOT).collect()}
    rekeyed = {r.seq: r.cid for r in content.rekey_blobs(spark, ROOT).collect()}
    for w in writes:
        key, cid = _expected(w)
        assert got[w["seq"]] == (key, cid, key == w["blob_key"])
        if key == w["blob_key"]:
            assert rekeyed[w["seq"]] == cid


def test_get_blobs_and_integrity(spark):
    writes = sorted(_writes(), key=lambda w: w["seq"])
    first = {}
    for w in writes:
        first.setdefault(w["blob_key"], w)
    got = {r.seq: r.data for r in content.get_blobs(spark, ROOT).collect()}
    for w in writes:
        key, _ = _expected(w)
        assert got[w["seq"]] == (first[key]["data"] if key in first else None)
    codecs = defaultdict(set)
    for w in writes:
        codecs[_expected(w)[0]].add(w["codec"])
    counts = defaultdict(int)
    for w in writes:
        counts[w["blob_key"]] += 1
    out = {r.blob_key: (r.key_ok, r.codecs, r.writes) for r in content.blob_integrity(spark, ROOT).collect()}
    assert set(out) == set(first)
    for key, w in first.items():
        digest_key = _expected(w)[0]
        assert out[key] == (key == digest_key, sorted(codecs[digest_key]), counts[key])


def _eip55(address: str) -> str:
    hexed = address[2:].lower()
    digest = keccak256(hexed.encode()).hex()
    return "0x" + "".join(c.upper() if c.isalpha() and int(digest[i], 16) >= 8 else c for i, c in enumerate(hexed))


def test_checksum_addresses(spark):
    txs = pq.read_table(f"{ROOT}/tx_feed.parquet", columns=["src", "dst"]).to_pylist()
    want = {a.lower() for t in txs for a in (t["src"], t["dst"]) if a}
    got = {r.address: r.checksummed for r in content.checksum_addresses(spark, ROOT).collect()}
    assert got == {a: _eip55(a) for a in want}


def test_link_header_edges(spark):
    codecs = {"parent": (0x90, "parent_hash"), "tx": (0x92, "tx_root"), "receipts": (0x94, "receipt_root"),
              "root": (0x96, "state_root"), "uncles": (0x91, "uncle_root")}

    def cid(codec, h):
        return "b" + _b32(b"\x01" + _varint(codec) + b"\x1b\x20" + bytes.fromhex(h[2:])).lower()

    headers = {}
    for h in sorted(pq.read_table(f"{ROOT}/header_feed.parquet").to_pylist(), key=lambda r: r["seq"]):
        headers[(h["block_number"], h["block_hash"])] = h
    want = {(cid(0x90, h["block_hash"]), label, cid(codec, h[col]), n)
            for (n, _), h in headers.items() for label, (codec, col) in codecs.items()}
    got = {(r.src, r.label, r.dst, r.block_number) for r in content.link_header_edges(spark, ROOT).collect()}
    assert got == want
