"""Recursive-length-prefix (RLP) encoding, the byte format of chain objects.

An item is a byte string or a list of items. A single byte below 0x80 is its
own encoding; other strings get a 0x80-based length prefix and lists a
0xc0-based one, with long forms (0xb7 / 0xf7 plus the length of the length)
past 55 bytes. These helpers run inside Arrow-batched UDFs, one object at a
time; the jobs around them are Spark plans.
"""

from __future__ import annotations

Item = bytes | list


class RLPError(ValueError):
    """Bytes that are not one well-formed RLP item."""


def _length_prefix(length: int, offset: int) -> bytes:
    if length < 56:
        return bytes([offset + length])
    size = length.to_bytes((length.bit_length() + 7) // 8, "big")
    return bytes([offset + 55 + len(size)]) + size


def encode(item: Item) -> bytes:
    if isinstance(item, (bytes, bytearray)):
        item = bytes(item)
        if len(item) == 1 and item[0] < 0x80:
            return item
        return _length_prefix(len(item), 0x80) + item
    body = b"".join(encode(x) for x in item)
    return _length_prefix(len(body), 0xC0) + body


def _item_at(data: bytes, pos: int) -> tuple[Item, int]:
    if pos >= len(data):
        raise RLPError("truncated")
    b = data[pos]
    if b < 0x80:
        return data[pos:pos + 1], pos + 1
    if b < 0xB8:
        start, length = pos + 1, b - 0x80
        if length == 1 and start < len(data) and data[start] < 0x80:
            raise RLPError("non-canonical single byte")
    elif b < 0xC0:
        n = b - 0xB7
        start, length = pos + 1 + n, int.from_bytes(data[pos + 1:pos + 1 + n], "big")
    elif b < 0xF8:
        start, length = pos + 1, b - 0xC0
    else:
        n = b - 0xF7
        start, length = pos + 1 + n, int.from_bytes(data[pos + 1:pos + 1 + n], "big")
    end = start + length
    if end > len(data):
        raise RLPError("truncated")
    if b < 0xC0:
        return data[start:end], end
    items, p = [], start
    while p < end:
        x, p = _item_at(data, p)
        items.append(x)
    if p != end:
        raise RLPError("list length mismatch")
    return items, end


def decode(data: bytes) -> Item:
    """The one item encoded by ``data``; trailing bytes are an error."""
    item, end = _item_at(bytes(data), 0)
    if end != len(data):
        raise RLPError("trailing bytes")
    return item


def to_int(b: bytes) -> int:
    return int.from_bytes(b, "big") if b else 0


def from_int(n: int) -> bytes:
    return n.to_bytes((n.bit_length() + 7) // 8, "big") if n else b""
