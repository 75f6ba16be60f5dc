"""Reading documents inside tasks: row keys, words, rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Stands for a null document id; such rows come first in id order.
NO_ID = -(2**63)

_RANDOM = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_key(text: Column) -> Column:
    """A 128-bit digest of a text, which tells rows that share an id apart. A null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def keyed(docs: DataFrame) -> DataFrame:
    """Columns ``id``, ``twin`` and ``text`` of the documents.

    A null id becomes ``NO_ID`` and a null text an empty one. ``twin`` is
    the text's digest: it tells rows that share an id apart. Rows that repeat
    in full are one document, and each of them gets its result.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("id"),
                       text_key(text).alias("twin"), text.alias("text"))


def given_id(column: str = "id") -> Column:
    """The document id as it was given: ``NO_ID`` is null again."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def encoded(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The texts of a batch as UTF-8, a few at a time."""
    texts = batch.column(column)
    for start in range(0, len(texts), 64):
        yield from texts.slice(start, 64).cast(pa.binary()).to_pylist()


def decoded(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The texts of a batch, a few at a time."""
    texts = batch.column(column)
    for start in range(0, len(texts), 64):
        yield from texts.slice(start, 64).to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def byte_symbols(text: bytes) -> np.ndarray:
    """A fixed random number for every byte, as input for ``rolling``."""
    return _RANDOM[np.frombuffer(text, np.uint8)]


def rolling(symbols: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive symbols.

    Windows of 1, 2, 4, ... symbols are joined as the binary digits of
    ``size`` ask, so the work per symbol grows with the digits only.
    """
    count = len(symbols) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    part, width, done, total = symbols, 1, 0, None
    while True:
        if size & width:
            if total is None:
                total = part
            else:
                # ``total`` covers the first ``done`` symbols, ``part`` the next ones.
                kept = len(part) - done
                total = total[:kept] * _power(width) + part[done:]
            done += width
        width *= 2
        if width > size:
            break
        part = part[:-(width // 2)] * _power(width // 2) + part[width // 2:]
    total = total[:count]
    total = (total ^ (total >> np.uint64(31))) * _MIX
    return total ^ (total >> np.uint64(32))


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), exponent, 2**64))


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    count, width = len(values) - size + 1, 1
    if count <= 0:
        return values[:0]
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:count], values[size - width:size - width + count])


def runs(marked: np.ndarray) -> list[tuple[int, int]]:
    """Start and end (exclusive) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marked.view(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def planes(values: np.ndarray) -> bytes:
    """Little-endian numbers, all lowest bytes first. High bytes of small
    numbers are then long runs of zeros, which shuffle compression removes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def grouped(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 1) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut again so that no key is in two tables.

    Each table has ``least_rows`` rows at least, but for the last one.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            if rows + cut >= least_rows:
                if rows + cut:
                    yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, rows = [batch.slice(cut)], batch.num_rows - cut
                continue
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)
