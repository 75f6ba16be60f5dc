"""Strings of 100 bytes that occur before, found by merging sorted suffixes.

Sorting the suffixes of a whole corpus is out of reach, and most of them are
unlike any other. Each string of 100 bytes therefore has an anchor, the 32 bytes
in it with the smallest hash; equal strings have equal anchors. Only text around
anchors that occur twice goes on. It is gathered by anchor, and there the sorted
suffixes of its pieces are merged (see ``suffix_merge``): intervals of suffixes
that share 100 bytes are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chainlake.llm.passages import PACKED, Outbox, decide, marks, shared, with_short_keys, with_texts
from chainlake.llm.suffix_merge import LETTER, equal_prefixes
from chainlake.llm.text import byte_symbols, encoded, given_id, keyed, rolling, window_minimum
from chainlake.llm.word_windows import RUNS

LENGTH = 4 * LETTER
GRAM = 32
PIECE = 1 << 22  # bytes of a text looked at together
NEAR = 1 << 22  # bytes of text within which equal pieces are sent on once
POOL = 1 << 18  # bytes of text whose suffixes are merged together
MANY = 20_000  # pieces around one anchor that are merged; if there are more, their strings are compared by digest

_PLACE = np.uint64((1 << 24) - 1)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor: first and last start (exclusive), the anchor's place and its hash."""
    out = []
    for at in range(0, len(text) - LENGTH + 1, PIECE):
        hashes = rolling(byte_symbols(text[at:at + PIECE + LENGTH - 1]), GRAM)
        # Of equal hashes the first counts: the place stands in the low bits.
        least = window_minimum((hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), LENGTH - GRAM + 1)
        first = np.flatnonzero(np.diff(least, prepend=~least[0]))
        anchor = (least[first] & _PLACE).astype(np.int64)
        out.append((first + at, np.append(first[1:], len(least)) + at, anchor + at, hashes[anchor]))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)


Piece = tuple[int, int, int]  # id and twin of a document, and where the piece starts


def _is_later(piece: Piece, first: Piece) -> bool:
    return piece[0] > first[0] or (piece[:2] == first[:2] and piece[2] > first[2])


class _Rows:
    """Rows for Arrow, column by column."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows = schema, []

    def __call__(self, *row) -> None:
        self.rows.append(row)

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(self.schema), self.schema)],
                                          schema=self.schema)


def _run(start: int, end: int) -> bytes:
    return start.to_bytes(4, "little") + end.to_bytes(4, "little")


_DOC = [("id", pa.int64()), ("twin", pa.int64())]
_PIECES = pa.schema([("anchor", pa.int64()), ("piece", pa.binary()), *_DOC, ("start", pa.int64()), ("places", pa.binary())])
_REPEATS = pa.schema([*_DOC, ("places", pa.binary())])
_STRINGS = pa.schema([("string", pa.binary()), *_DOC, ("start", pa.int64())])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around every shared anchor. Pieces equal to an earlier one nearby are repeats at once."""
    rows = _Rows(_PIECES)
    for batch in batches:
        docs = sorted(zip(batch.column("id").to_pylist(), batch.column("twin").to_pylist(), encoded(batch), batch.column("places").to_pylist()),
                      key=lambda d: d[:2])
        known: dict[bytes, Piece] = {}
        size = 0
        for id_, twin, text, places in docs:
            first, last, place, hashes = anchors(text)
            hit = marks(places, len(text))[place]
            repeats = []
            for start, end, anchor in zip(first[hit].tolist(), last[hit].tolist(), hashes[hit].view(np.int64).tolist()):
                piece, mine = text[start:end + LENGTH - 1], (id_, twin, start)
                if _is_later(mine, known.setdefault(piece, mine)):
                    repeats.append(_run(start, end))
                else:
                    rows(anchor, piece, *mine, None)
            if repeats:
                rows(hash((id_, twin)), None, id_, twin, None, b"".join(repeats))
            size += len(text)
            if size >= NEAR:
                known, size = {}, 0
                yield rows.batch()
        yield rows.batch()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among pieces that come sorted by anchor and text: runs of their starts."""
    rows = _Rows(_REPEATS)
    pool: list[tuple[bytes, Piece]] = []
    group: list[tuple[bytes, Piece]] = []
    anchor, size = None, 0
    for batch in batches:
        for key, text, id_, twin, start, places in zip(*(c.to_pylist() for c in batch.columns)):
            if text is None:
                rows(id_, twin, places)
                continue
            mine = (id_, twin, start)
            if key != anchor:
                # A piece without others around its anchor has no repeats but those equal to it.
                if len(group) > 1:
                    pool += group
                    size += sum(len(text) for text, _ in group)
                group, anchor = [], key
                if size >= POOL:
                    _merge_pool(pool, rows)
                    pool, size = [], 0
            if group and text == group[-1][0] and (mine == group[-1][1] or _is_later(mine, group[-1][1])):
                if mine != group[-1][1]:
                    rows(id_, twin, _run(start, start + len(text) - LENGTH + 1))
            else:
                group.append((text, mine))
        yield rows.batch()
    _merge_pool(pool + group, rows)
    yield rows.batch()


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all strings in the pieces. Runs of repeats that are known already have no string."""
    rows = _Rows(_STRINGS)
    for batch in batches:
        for text, id_, twin, start in zip(*(batch.column(c).to_pylist() for c in ("piece", "id", "twin", "start"))):
            for i in range(len(text) - LENGTH + 1):
                rows(xxh3_128_digest(text[i:i + LENGTH]), id_, twin, start + i)
        yield rows.batch()


def _merge_pool(pool: list[tuple[bytes, Piece]], rows: _Rows) -> None:
    if not pool:
        return
    interval, begins = equal_prefixes([text for text, _ in pool], LENGTH)
    count = np.array([len(text) - LENGTH + 1 for text, _ in pool])
    which = np.repeat(np.arange(len(pool)), count)
    offset = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    ids, twins, starts = np.array([p for _, p in pool], np.int64).T
    ids, twins, places, interval = ids[which], twins[which], starts[which] + offset, interval[begins[which] + offset]
    order = np.lexsort((places, twins, ids, interval))
    ids, twins, places, interval = ids[order], twins[order], places[order], interval[order]
    begin = np.flatnonzero(np.diff(interval, prepend=-1))
    least = np.repeat(ids[begin], np.diff(begin, append=len(ids)))
    same = np.zeros(len(ids), bool)
    same[1:] = (interval[1:] == interval[:-1]) & (ids[1:] == ids[:-1]) & (twins[1:] == twins[:-1]) & (places[1:] > places[:-1])
    found = np.empty(len(ids), bool)
    found[order] = (ids > least) | same
    edges = np.flatnonzero(np.diff(np.where(found, which, -1), prepend=-1, append=-1))
    for low, high in zip(edges, edges[1:]):
        if found[low]:
            id_, twin, start = pool[which[low]][1]
            rows(id_, twin, _run(start + int(offset[low]), start + int(offset[high - 1]) + 1))


def removed_runs(places: list[bytes] | None) -> list[tuple[int, int]]:
    """Bytes covered by strings that start in the runs: maximal runs, end exclusive."""
    if not places:
        return []
    runs = np.frombuffer(b"".join(places), np.uint32).astype(np.int64).reshape(-1, 2)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    ends = np.maximum.accumulate(runs[:, 1] + LENGTH - 1)
    first = np.flatnonzero(np.append(True, runs[1:, 0] > ends[:-1]))
    return list(zip(runs[first, 0].tolist(), ends[np.append(first[1:], len(runs)) - 1].tolist()))


def repeated_bytes(docs: DataFrame, many: int = MANY) -> DataFrame:
    """Remove every byte in a string of 100 bytes that also starts earlier.

    Earlier is in a document with a smaller id, or before it in the same text.
    Returns ``doc_id``, ``n_bytes``, ``removed`` (runs of removed bytes: start
    and end, exclusive) and ``kept``, the bytes left. Strings are judged on the
    texts as given, as UTF-8, and none spans two documents. A null text is empty.
    Documents that share an id do not count as earlier than each other; null ids
    come before all others; repeated rows get equal results. ``many`` bounds how
    many pieces around one anchor a task holds; the result is the same for any.
    """
    spark = docs.sparkSession
    texts = with_short_keys(keyed(docs))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Outbox(buckets, shared, short=True)
        for batch in batches:
            for id_, twin, text in zip(batch.column("id").to_pylist(), batch.column("twin").to_pylist(), encoded(batch)):
                _, _, place, hashes = anchors(text)
                yield from out.add(id_, twin, len(text), place, hashes)
        yield from out.send()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text, places in zip(encoded(batch), batch.column("places").to_pylist()):
                gone = removed_runs(places)
                edges = [0, *(x for run in gone for x in run), len(text)]
                sizes.append(len(text))
                runs.append([{"start": s, "end": e} for s, e in gone])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(runs, RUNS), pa.array(kept, pa.binary())],
                                  ["id", "n_bytes", "removed", "kept"])

    around = with_texts(decide(texts.mapInArrow(seeds, PACKED), shared, short=True), texts).mapInArrow(
        _pieces, "anchor long, piece binary, id long, twin long, start long, places binary")
    around = around.repartition("anchor").withColumn("pieces", F.count("piece").over(Window.partitionBy("anchor")))
    columns = [f.name for f in _PIECES]
    merged = around.where(F.col("pieces") <= many).select(columns).sortWithinPartitions("anchor", "piece", "id", "twin", "start").mapInArrow(
        _merged, "id long, twin long, places binary")

    # One string may stand in very many pieces: its first place is found by aggregation.
    strings = around.where(F.col("pieces") > many).select(columns).mapInArrow(_strings, "string binary, id long, twin long, start long")
    firsts = strings.groupBy("string").agg(F.min("id").alias("first_id"))
    own = strings.groupBy("string", "id", "twin").agg(F.min("start").alias("first_start"))
    late = strings.join(firsts, "string").join(own, ["string", "id", "twin"]).where("id > first_id or start > first_start").select(
        "id", "twin", F.concat(_little(F.col("start")), _little(F.col("start") + 1)).alias("places"))
    found = merged.unionByName(late)
    return with_texts(found, texts, "left").mapInArrow(
        cut, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary").select(
        given_id().alias("doc_id"), "n_bytes", "removed", "kept")


def _little(number):
    """A number as four bytes, lowest first."""
    digits = F.lpad(F.hex(number), 8, "0")
    return F.unhex(F.concat(*[F.substring(digits, i, 2) for i in (7, 5, 3, 1)]))
