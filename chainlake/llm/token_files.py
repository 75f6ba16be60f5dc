"""Token ids in compact binary files.

A file holds the ids of a range of documents, in document order. Ids lie in
blocks of 1,024. A block stores its smallest id, the differences to it in as
many bits as most of them need (a percentile says how many), and the few larger
ones in a list of exceptions. An index at the end of the file says where each
block starts and which ids belong to which document, so a reader can fetch any
block alone.

Layout, numbers little-endian:

    records   each followed by one line feed: that is how Spark's text writer
              ends a row, and through it files get to any storage Spark knows
    block     smallest u32, count u16, bits u8, exceptions u16, then the packed
              differences, the exceptions' places (u16) and high bits (u32)
    index     starts of blocks (u64), document ids (i64), ids per document (u64)
    trailer   blocks u64, documents u64, shard u64, b"PFORIDS1"
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.text import decoded, given_id, keyed
from chainlake.llm.tokens import Encoder, definition

BLOCK = 1024
_HEAD = "<IHBH"
_TRAILER = "<QQQ8s"
_MAGIC = b"PFORIDS1"


def pack(ids: np.ndarray, percentile: float = 99.0) -> list[bytes]:
    """Blocks of the ids; the last may be short."""
    whole = len(ids) // BLOCK * BLOCK
    blocks = _packed(ids[:whole].reshape(-1, BLOCK), percentile) if whole else []
    return blocks + (_packed(ids[whole:].reshape(1, -1), percentile) if whole < len(ids) else [])


def _packed(rows: np.ndarray, percentile: float) -> list[bytes]:
    count = rows.shape[1]
    least = rows.min(axis=1)
    above = rows - least[:, None]
    place = min(count - 1, int(count * percentile / 100))
    typical = np.partition(above, place, axis=1)[:, place]
    bits = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    out: list[bytes] = [b""] * len(rows)
    for width in np.unique(bits).tolist():
        for i, packed in _with_width(np.flatnonzero(bits == width), above, width):
            high = above[i] >> np.uint32(width) if width < 32 else np.zeros(count, np.uint32)
            places = np.flatnonzero(high)
            out[i] = (struct.pack(_HEAD, int(least[i]), count, width, len(places)) + packed
                      + places.astype("<u2").tobytes() + high[places].astype("<u4").tobytes())
    return out


def _with_width(which: np.ndarray, above: np.ndarray, width: int) -> Iterator[tuple[int, bytes]]:
    kind = "<u2" if width <= 16 else "<u4"
    for part in np.array_split(which, len(which) // 256 + 1):
        low = np.ascontiguousarray(above[part].astype(kind))
        digits = np.unpackbits(low.view(np.uint8).reshape(len(part), above.shape[1], -1), axis=2, bitorder="little")
        packed = np.packbits(digits[:, :, :width].reshape(len(part), -1), axis=1, bitorder="little")
        yield from zip(part.tolist(), map(bytes, packed))


def unpack(data: bytes, start: int) -> np.ndarray:
    """The ids of the block that starts at ``start``."""
    least, count, width, exceptions = struct.unpack_from(_HEAD, data, start)
    start += struct.calcsize(_HEAD)
    size = (count * width + 7) // 8
    ids = np.zeros(count, np.uint32)
    if width:
        digits = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=count * width, bitorder="little")
        padded = np.zeros((count, 16 if width <= 16 else 32), np.uint8)
        padded[:, :width] = digits.reshape(count, width)
        ids = np.packbits(padded, bitorder="little").view("<u2" if width <= 16 else "<u4").astype(np.uint32)
    start += size
    places = np.frombuffer(data, "<u2", exceptions, start)
    ids[places] |= np.frombuffer(data, "<u4", exceptions, start + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(least)


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, files: int | None = None) -> None:
    """Encode whole texts and write their ids to files under ``path``.

    Each document's ids end with ``end_id``. Documents are in ascending id
    order within and across files; rows with a null id come first, rows that
    share an id are ordered by a hash of their text, and a null text counts as
    empty. ``tokenizer`` is a file of the tokenizers library. Without
    ``files``, there are as many as the session has shuffle partitions.
    """
    model = definition(tokenizer)
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = Encoder(model), struct.pack("<I", end_id)
        starts, names, counts, held, size, at = [], [], [], [], 0, 0

        def row(blocks: list[bytes]) -> pa.RecordBatch:
            nonlocal at
            for block in blocks:
                starts.append(at)
                at += len(block)
            at += 1  # the line feed
            return pa.record_batch([pa.array([b"".join(blocks)], pa.binary())], ["record"])

        for batch in batches:
            for name, text in zip(batch.column("id").to_pylist(), decoded(batch)):
                ids = encode(text) + end
                names.append(name)
                counts.append(len(ids) // 4)
                held.append(ids)
                size += len(ids)
                if size >= 1024 * 4 * BLOCK:
                    data = b"".join(held)
                    whole = len(data) // (4 * BLOCK) * 4 * BLOCK
                    held, size = [data[whole:]], len(data) - whole
                    yield row(pack(np.frombuffer(data[:whole], "<u4")))
        if names:
            yield row(pack(np.frombuffer(b"".join(held), "<u4")))
            index = _index(starts, names, counts, TaskContext.get().partitionId())
            yield pa.record_batch([pa.array([index], pa.binary())], ["record"])

    rows = (keyed(docs).repartitionByRange(files, "id", "twin").sortWithinPartitions("id", "twin")
            .select("id", "text").mapInArrow(records, "record binary"))
    rows.select(F.col("record").cast("string")).write.text(path)


def _index(starts: list[int], names: list[int], counts: list[int], shard: int) -> bytes:
    columns = b"".join(np.array(x, "<i8").tobytes() for x in (starts, names, counts))
    return columns + struct.pack(_TRAILER, len(starts), len(names), shard, _MAGIC)


def file_index(data: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Shard number, starts of blocks, document ids and ids per document."""
    blocks, docs, shard, magic = struct.unpack_from(_TRAILER, data, len(data) - 1 - struct.calcsize(_TRAILER))
    if magic != _MAGIC:
        raise ValueError("not a file of token ids")
    at = len(data) - 1 - struct.calcsize(_TRAILER) - 8 * (blocks + 2 * docs)
    starts = np.frombuffer(data, "<i8", blocks, at)
    names = np.frombuffer(data, "<i8", docs, at + 8 * blocks)
    return shard, starts, names, np.frombuffer(data, "<i8", docs, at + 8 * (blocks + docs))


def documents_in(data: bytes) -> Iterator[np.ndarray]:
    """The ids of each document of a file, in file order."""
    _, starts, _, counts = file_index(data)
    held, at = np.empty(0, np.uint32), 0
    for count in counts.tolist():
        if len(held) < count:
            parts = [held]
            have = len(held)
            while have < count:
                parts.append(unpack(data, int(starts[at])))
                have += len(parts[-1])
                at += 1
            held = np.concatenate(parts)
        yield held[:count]
        held = held[count:]


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian
    32-bit integers.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in contents(batches):
            shard, _, names, counts = file_index(data)
            sums = [zlib.crc32(np.ascontiguousarray(ids, "<u4")) for ids in documents_in(data)]
            yield pa.record_batch([pa.array(np.full(len(names), shard, np.int64)), pa.array(names),
                                   pa.array(np.cumsum(counts) - counts), pa.array(counts),
                                   pa.array(sums, pa.int64())], ["shard", "id", "start", "n_tokens", "ids_crc32"])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in contents(batches):
            shard, _, _, counts = file_index(data)
            yield pa.record_batch([pa.array([shard]), pa.array([int(counts.sum())])], ["shard", "size"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        return (data for batch in batches for data in batch.column("content").to_pylist() if data)

    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(rows, "shard long, id long, start long, n_tokens long, ids_crc32 long")
    # One row per file: few enough for a window without partitions.
    before = files.mapInArrow(sizes, "shard long, size long").select(
        "shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    return found.join(before, "shard").select(given_id().alias("doc_id"), (F.col("start") + F.col("before")).alias("start"),
                                              "n_tokens", "ids_crc32")
