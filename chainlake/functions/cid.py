"""Content addresses of blobs: multihash, blob-store key and CID text.

* multihash = ``1b 20`` (Keccak-256, 32 bytes) followed by the digest;
* blob key  = ``/blocks/`` + upper-case unpadded RFC 4648 base32 of the multihash;
* CID (v1)  = ``b`` + lower-case unpadded base32 of ``01``, the unsigned
  varint of the codec, and the multihash.

The key depends on the bytes only, so equal bytes written under several
codecs share one key, while their CIDs differ by codec.
"""

from __future__ import annotations

import base64
import binascii

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.functions.keccak import keccak256_batch

KECCAK_256 = b"\x1b\x20"
KEY_PREFIX = "/blocks/"

# Multicodec codes of the chain object kinds.
CODECS = {
    "raw": 0x55,
    "header": 0x90,
    "header_list": 0x91,
    "tx_trie": 0x92,
    "tx": 0x93,
    "receipt_trie": 0x94,
    "receipt": 0x95,
    "state_trie": 0x96,
    "account": 0x97,
    "storage_trie": 0x98,
}


def varint(n: int) -> bytes:
    out = bytearray()
    while True:
        byte = n & 0x7F
        n >>= 7
        if n:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def b32(data: bytes) -> str:
    return base64.b32encode(data).decode("ascii").rstrip("=")


def unb32(text: str) -> bytes | None:
    try:
        return base64.b32decode(text + "=" * (-len(text) % 8))
    except (binascii.Error, ValueError):
        return None


def mh_key_of(multihash: bytes) -> str:
    return KEY_PREFIX + b32(multihash)


def cid_of(codec: int, multihash: bytes) -> str:
    return "b" + b32(b"\x01" + varint(int(codec)) + multihash).lower()


def multihash_of_key(key: str | None) -> bytes | None:
    """The multihash inside a blob key; None unless it is a Keccak-256 multihash."""
    if key is None or not key.startswith(KEY_PREFIX):
        return None
    text = key[len(KEY_PREFIX):]
    if text != text.upper() or "=" in text:
        return None
    mh = unb32(text)
    if mh is None or len(mh) != 34 or mh[:2] != KECCAK_256 or b32(mh) != text:
        return None
    return mh


ADDRESS = T.StructType([T.StructField("mh_key", T.StringType()), T.StructField("cid", T.StringType())])


@F.pandas_udf(T.StringType())
def keccak_hex(data: pd.Series) -> pd.Series:
    """Keccak-256 of bytes as 0x and lower-case hex; null stays null."""
    return pd.Series([None if d is None else "0x" + d.hex() for d in keccak256_batch(list(data))], dtype=object)


@F.pandas_udf(T.StringType())
def blob_key(data: pd.Series, given_hash: pd.Series) -> pd.Series:
    """Key of a blob by its given hash, or else by that of its bytes."""
    digests = keccak256_batch([d if h is None else None for d, h in zip(data, given_hash)])
    return pd.Series([mh_key_of(KECCAK_256 + (d if h is None else h)) for d, h in zip(digests, given_hash)], dtype=object)


@F.pandas_udf(ADDRESS)
def _address(data: pd.Series, codec: pd.Series) -> pd.DataFrame:
    digests = keccak256_batch(list(data))
    keys, cids = [], []
    for d, c in zip(digests, codec):
        if d is None:
            keys.append(None)
            cids.append(None)
            continue
        mh = KECCAK_256 + d
        keys.append(mh_key_of(mh))
        cids.append(None if pd.isna(c) else cid_of(int(c), mh))
    return pd.DataFrame({"mh_key": keys, "cid": cids})


def content_address(data: Column, codec: Column) -> Column:
    """``struct(mh_key, cid)`` of each blob's bytes under its codec."""
    return _address(data, codec)


@F.pandas_udf(T.StringType())
def _cid_from_key(key: pd.Series, codec: pd.Series) -> pd.Series:
    out = []
    for k, c in zip(key, codec):
        mh = multihash_of_key(k)
        out.append(None if mh is None or pd.isna(c) else cid_of(int(c), mh))
    return pd.Series(out, dtype=object)


def cid_from_key(key: Column, codec: Column) -> Column:
    """CID rebuilt from a blob key alone (no bytes read); null when malformed."""
    return _cid_from_key(key, codec)


@F.pandas_udf(T.StringType())
def _cid_from_hash(codec: pd.Series, hash_hex: pd.Series) -> pd.Series:
    out = []
    for c, h in zip(codec, hash_hex):
        try:
            raw = bytes.fromhex(h[2:] if h.startswith("0x") else h)
        except (AttributeError, ValueError):
            out.append(None)
            continue
        out.append(cid_of(int(c), KECCAK_256 + raw) if len(raw) == 32 else None)
    return pd.Series(out, dtype=object)


def cid_from_hash(codec: Column, hash_hex: Column) -> Column:
    """CID of an object known only by its 32-byte Keccak hash (hex text)."""
    return _cid_from_hash(codec, hash_hex)


@F.pandas_udf(T.StringType())
def _checksum(address: pd.Series) -> pd.Series:
    import numpy as np

    distinct = address.drop_duplicates()  # a hot address costs one hash a batch
    text = [None if a is None else a.lower().removeprefix("0x") for a in distinct]
    ok = [t is not None and len(t) == 40 for t in text]
    digests = keccak256_batch([t.encode("ascii") if good else None for t, good in zip(text, ok)])
    out = []
    for t, good, d in zip(text, ok, digests):
        if not good:
            out.append(None)
            continue
        chars = np.frombuffer(t.encode("ascii"), dtype=np.uint8).copy()
        nib = np.frombuffer(d, dtype=np.uint8)
        nibbles = np.empty(64, dtype=np.uint8)
        nibbles[0::2] = nib >> 4
        nibbles[1::2] = nib & 0x0F
        upper = (chars >= ord("a")) & (nibbles[:40] >= 8)
        chars[upper] -= 32
        out.append("0x" + chars.tobytes().decode("ascii"))
    return address.map(dict(zip(distinct, out))).astype(object)


def checksum_address(address: Column) -> Column:
    """EIP-55 mixed-case form of a 20-byte hex address; input case is ignored."""
    return _checksum(address)


@F.pandas_udf(T.StringType())
def _key_from_hash(hash_hex: pd.Series) -> pd.Series:
    out = []
    for h in hash_hex:
        try:
            raw = bytes.fromhex(h[2:] if h.startswith("0x") else h)
        except (AttributeError, ValueError):
            out.append(None)
            continue
        out.append(mh_key_of(KECCAK_256 + raw) if len(raw) == 32 else None)
    return pd.Series(out, dtype=object)


def key_from_hash(hash_hex: Column) -> Column:
    """Blob key of an object known by its 32-byte Keccak hash (hex text):
    a header's blob is keyed by its block hash, a transaction's by its hash."""
    return _key_from_hash(hash_hex)
