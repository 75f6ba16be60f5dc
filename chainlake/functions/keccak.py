"""Keccak-256 over whole Arrow batches, vectorised with NumPy.

Ethereum hashes with the original Keccak padding (domain byte 0x01), which
differs from FIPS SHA3-256 (0x06), so ``hashlib.sha3_256`` cannot be used.
The permutation runs on a ``(25, n)`` array of 64-bit lanes, one column per
message, so a batch of n messages costs 24 rounds of array operations per
136-byte block instead of n Python-level hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

RATE = 136  # bytes absorbed per block for a 256-bit output

# Keccak-f[1600] round constants (the 24 iota values of the Keccak specification).
ROUND_CONSTANTS = [
    0x0000000000000001, 0x0000000000008082, 0x800000000000808A, 0x8000000080008000,
    0x000000000000808B, 0x0000000080000001, 0x8000000080008081, 0x8000000000008009,
    0x000000000000008A, 0x0000000000000088, 0x0000000080008009, 0x000000008000000A,
    0x000000008000808B, 0x800000000000008B, 0x8000000000008089, 0x8000000000008003,
    0x8000000000008002, 0x8000000000000080, 0x000000000000800A, 0x800000008000000A,
    0x8000000080008081, 0x8000000000008080, 0x0000000080000001, 0x8000000080008008,
]

# Rotation offsets r[x][y] of the rho step, indexed by lane column x then row y.
ROTATIONS = [
    [0, 36, 3, 41, 18],
    [1, 44, 10, 45, 2],
    [62, 6, 43, 15, 61],
    [28, 55, 25, 21, 56],
    [27, 20, 39, 8, 14],
]

_RC = [np.uint64(c) for c in ROUND_CONSTANTS]
# For lane (x, y) at index x + 5y: where rho+pi moves it, and by how much it rotates.
_PI_SRC = []
for _x in range(5):
    for _y in range(5):
        _PI_SRC.append((_x + 5 * _y, _y + 5 * ((2 * _x + 3 * _y) % 5), ROTATIONS[_x][_y]))


def _rotl(v: np.ndarray, n: int) -> np.ndarray:
    if n == 0:
        return v
    return (v << np.uint64(n)) | (v >> np.uint64(64 - n))


def _permute(a: np.ndarray) -> np.ndarray:
    """Keccak-f[1600] on a ``(25, n)`` uint64 array."""
    for rc in _RC:
        c = a[0:5] ^ a[5:10] ^ a[10:15] ^ a[15:20] ^ a[20:25]
        d = np.roll(c, 1, axis=0) ^ _rotl(np.roll(c, -1, axis=0), 1)
        a = a ^ np.tile(d, (5, 1))
        b = np.empty_like(a)
        for src, dst, rot in _PI_SRC:
            b[dst] = _rotl(a[src], rot)
        a = np.empty_like(b)
        for y in range(0, 25, 5):
            row = b[y:y + 5]
            a[y:y + 5] = row ^ (~np.roll(row, -1, axis=0) & np.roll(row, -2, axis=0))
        a[0] ^= rc
    return a


_MASK = (1 << 64) - 1
_PI_TABLE = [(src, dst, rot) for src, dst, rot in _PI_SRC]


def _permute_scalar(a: list[int]) -> list[int]:
    """Keccak-f[1600] on 25 Python integers (one message at a time).

    For a single short message this is far cheaper than array operations,
    whose fixed cost per call dominates when there is only one column.
    """
    for rc in ROUND_CONSTANTS:
        c = [a[x] ^ a[x + 5] ^ a[x + 10] ^ a[x + 15] ^ a[x + 20] for x in range(5)]
        d = [c[(x - 1) % 5] ^ (((c[(x + 1) % 5] << 1) | (c[(x + 1) % 5] >> 63)) & _MASK) for x in range(5)]
        a = [a[i] ^ d[i % 5] for i in range(25)]
        b = [0] * 25
        for src, dst, rot in _PI_TABLE:
            v = a[src]
            b[dst] = ((v << rot) | (v >> (64 - rot))) & _MASK if rot else v
        a = [b[i] ^ (~b[5 * (i // 5) + (i + 1) % 5] & b[5 * (i // 5) + (i + 2) % 5]) for i in range(25)]
        a[0] ^= rc
    return a


def _keccak_scalar(message: bytes, pad: int) -> bytes:
    m = bytes(message)
    nb = len(m) // RATE + 1
    buf = bytearray(nb * RATE)
    buf[:len(m)] = m
    buf[len(m)] ^= pad
    buf[-1] ^= 0x80
    state = [0] * 25
    for j in range(nb):
        block = buf[j * RATE:(j + 1) * RATE]
        for i in range(RATE // 8):
            state[i] ^= int.from_bytes(block[8 * i:8 * i + 8], "little")
        state = _permute_scalar(state)
    return b"".join(state[i].to_bytes(8, "little") for i in range(4))


# Below this many messages, hashing one by one on integers is faster.
SMALL_BATCH = 16


def keccak256_batch(messages: Sequence[bytes | None], pad: int = 0x01) -> list[bytes | None]:
    """Keccak-256 digests of a batch of messages (None stays None).

    ``pad`` is the domain byte: 0x01 for Keccak (Ethereum), 0x06 for SHA3.
    """
    if len(messages) < SMALL_BATCH:
        return [None if m is None else _keccak_scalar(m, pad) for m in messages]
    n = len(messages)
    out: list[bytes | None] = [None] * n
    idx = [i for i, m in enumerate(messages) if m is not None]
    if not idx:
        return out
    padded = []
    blocks = np.empty(len(idx), dtype=np.int64)
    for k, i in enumerate(idx):
        m = bytes(messages[i])
        nb = len(m) // RATE + 1
        buf = bytearray(nb * RATE)
        buf[:len(m)] = m
        buf[len(m)] ^= pad
        buf[-1] ^= 0x80
        padded.append(bytes(buf))
        blocks[k] = nb
    lanes = np.frombuffer(b"".join(padded), dtype="<u8")
    starts = np.concatenate([[0], np.cumsum(blocks)[:-1]]) * (RATE // 8)
    state = np.zeros((25, len(idx)), dtype=np.uint64)
    for j in range(int(blocks.max())):
        active = np.nonzero(blocks > j)[0]
        pos = starts[active] + j * (RATE // 8)
        block = lanes[pos[:, None] + np.arange(RATE // 8)].T
        sub = state[:, active]
        sub[:RATE // 8] ^= block
        state[:, active] = _permute(sub)
    digest = state[:4].T.astype("<u8").tobytes()
    for k, i in enumerate(idx):
        out[i] = digest[32 * k:32 * k + 32]
    return out


def keccak256(message: bytes) -> bytes:
    return _keccak_scalar(message, 0x01)
