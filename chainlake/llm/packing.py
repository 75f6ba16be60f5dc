"""Packing documents into training sequences of a fixed length.

How many pieces there are of each length is all that decides how pieces share
sequences, and a sequence of 2,048 tokens allows 2,048 lengths only. So the
packing is worked out on counts by length, whatever the size of the corpus, and
every piece then finds its place from its number among those of its length.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.text import decoded, given_id, keyed
from chainlake.llm.tokens import Encoder, definition
from chainlake.session import shared_dir

# Lengths that share a sequence, and how many sequences hold just these.
Pattern = tuple[tuple[int, ...], int]


def reduce_instance(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Take out of ``counts`` the sets of pieces that no other choice can beat.

    A set with a given piece dominates when whatever else could share that
    piece's sequence fits in the set's place:

    - two pieces that fill a sequence exactly;
    - a piece beside which nothing fits;
    - a piece beside which one other piece fits at most, with the largest one
      that fits.
    """
    fixed: list[Pattern] = []

    def take(lengths: tuple[int, ...], times: int) -> None:
        if times > 0:
            fixed.append((lengths, times))
            for length in lengths:
                counts[length] -= times
                if not counts[length]:
                    del counts[length]

    take((capacity,), counts[capacity])
    for length in sorted(counts):
        other = capacity - length
        take((length, other), counts[length] // 2 if length == other else min(counts[length], counts[other]) if length < other else 0)
    while counts:
        large, small = max(counts), min(counts)
        second = small if counts[small] > 1 else min((x for x in counts if x > small), default=capacity)
        room = capacity - large
        if small > room or counts.total() == 1:
            take((large,), counts[large])
        elif small + second > room:
            partner = max(x for x in counts if x <= room and (x < large or counts[x] > 1))
            take((large, partner), counts[large] // 2 if partner == large else min(counts[large], counts[partner]))
        else:
            break
    return fixed


def best_fit(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that has room."""
    open_: dict[int, list[Pattern]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_ if r >= length):
            if not left:
                break
            waiting, open_[room] = open_[room], []
            for lengths, times in waiting:
                each = room // length
                full = min(times, left // each)
                rest = min(left - full * each, each) if full < times else 0
                for copies, share in ((each, full), (rest, 1 if rest else 0), (0, times - full - bool(rest))):
                    if share:
                        open_.setdefault(room - copies * length, []).append((lengths + (length,) * copies, share))
                left -= full * each + rest
        each = capacity // length
        for copies, share in ((each, left // each), (left % each, 1 if left % each else 0)):
            if share:
                open_.setdefault(capacity - copies * length, []).append(((length,) * copies, share))
    return [pattern for room in open_.values() for pattern in room]


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    left = Counter(counts)
    return reduce_instance(left, capacity) + best_fit(left, capacity)


def _slots(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first number, sequence of that number, offset), sorted."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces that documents are cut into, without their ids."""
    model = definition(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = Encoder(model), struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for name, twin, text in zip(batch.column("id").to_pylist(), batch.column("twin").to_pylist(), decoded(batch)):
                ids = encode(text) + end
                total = len(ids) // 4
                stop, piece, start = (total - 1) % capacity + 1, 0, 0
                while start < total:
                    rows.append((name, twin, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))] if rows else
                [pa.array([], t) for t in (pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64())],
                ["id", "twin", "piece", "start", "length", "ids_crc32"])

    return keyed(docs).mapInArrow(pieces, "id long, twin binary, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its text's ids with ``end_id`` behind them; a null text counts
    as empty. Only documents longer than a sequence are cut, and then their
    first piece takes the odd length. Returns one row per piece: ``doc_id``,
    ``piece``, ``start`` in its document, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` there. Repeated rows are packed each.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Text is encoded once; what stays of it is a few numbers a piece. Pieces
    # of one length may be a third of all, so they are numbered in parts.
    pieces = token_pieces(docs, tokenizer, capacity, end_id).withColumn(
        "part", F.pmod(F.xxhash64("id", "twin", "piece"), F.lit(parts))).checkpoint()
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = sizes.select("length", "part", (F.sum("size").over(Window.partitionBy("length").orderBy("part"))
                                             - F.col("size")).alias("before"))
    counts = {r["length"]: r["size"] for r in pieces.groupBy("length").agg(F.count("*").alias("size")).collect()}
    slots = _slots(plan(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A length and a number in one integer: lengths take the high bits.
        starts = (slots[:, 0] << 44) + slots[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(starts, (length << 44) + number, side="right") - 1
            table = pa.Table.from_batches([batch]).drop_columns(["number"])
            table = table.append_column("sequence_id", pa.array(slots[at, 2] + number - slots[at, 1]))
            yield from table.append_column("offset", pa.array(slots[at, 3])).to_batches()

    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "twin", "piece")) - 1
    numbered = pieces.withColumn("number", number).join(before, ["length", "part"]).select(
        given_id().alias("doc_id"), "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number"))
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")
