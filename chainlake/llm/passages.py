"""Finding places of documents that share a hash, without a row for each place.

A corpus has about as many word windows as words. As rows of their own they
would outgrow the texts many times. So the places of a few million words are put
into one row for each hash bucket, as compact arrays, and a bucket is decided
on as a whole. Places that can be decided within their own row need not be sent:
of a hash that comes again and again, each such row holds one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.text import from_planes, planes

HELD = 1 << 20  # places that a task gathers before it sends them on

# ``batch`` is the same for all rows that were sent together.
PACKED = "batch long, bucket int, ids binary, twins binary, starts binary, places binary, hashes binary"
FOUND = "id long, twin long, places binary"


class Places(NamedTuple):
    """Places in several documents laid end to end.

    ``starts`` says where each document starts, ``places`` are ascending.
    """

    ids: np.ndarray
    twins: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    hashes: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.places, side="right") - 1

    def only(self, which: np.ndarray) -> Places:
        """Some of the places, and the documents that these are in."""
        places = self.places[which]
        docs = np.unique(np.searchsorted(self.starts, places, side="right") - 1)
        return Places(self.ids[docs], self.twins[docs], self.starts[docs], places, self.hashes[which])


# Says of each place whether it is sought, and whether other rows must know of it.
Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _first_of_runs(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)


def later(hashes: np.ndarray, ids: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose hash also stands in a document with a smaller id."""
    order = np.argsort(hashes, kind="stable")
    first = _first_of_runs(hashes[order])
    least = np.minimum.reduceat(ids[order], first) if len(first) else ids
    found = np.empty(len(hashes), bool)
    found[order] = ids[order] > np.repeat(least, np.diff(first, append=len(order)))
    return found, ~found


def shared(hashes: np.ndarray, _: np.ndarray, indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose hash stands in two places or more, one of them indexed.

    One indexed place of each such hash is still sent, for other rows to meet.
    """
    order = np.argsort(hashes, kind="stable")
    first = _first_of_runs(hashes[order])
    times = np.diff(first, append=len(order))
    marked = indexed[order]
    some = np.maximum.reduceat(marked, first) if len(first) else marked
    settled = np.repeat(some & (times > 1), times)
    # The first indexed place of a run: where the running count of them reaches one more than before the run.
    count = np.cumsum(marked)
    before = np.repeat(count[first] - marked[first], times) if len(first) else count
    found, sent = np.empty(len(hashes), bool), np.empty(len(hashes), bool)
    found[order] = settled
    sent[order] = ~settled | (marked & (count == before + 1))
    return found, sent


class Outbox:
    """Gathers places and packs them into one row for each bucket."""

    def __init__(self, buckets: int, rule: Rule, every: int = 1, short: bool = False):
        self.buckets, self.rule, self.every = buckets, rule, every
        self.kind = np.uint32 if short else np.uint64
        self.clear()

    def clear(self) -> None:
        self.docs: list[tuple[int, int, int]] = []
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = self.count = 0

    def add(self, id_: int, twin: int, length: int, places: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Places within one document of ``length`` symbols."""
        self.docs.append((id_, twin, self.size))
        self.parts.append((places + self.size, hashes))
        self.size += length
        self.count += len(places)
        if self.count >= HELD or self.size >= 1 << 31:
            yield from self.send()

    def send(self) -> Iterator[pa.RecordBatch]:
        if self.count:
            ids, twins, starts = (np.array(c, np.int64) for c in zip(*self.docs))
            places, hashes = (np.concatenate(c) for c in zip(*self.parts))
            all_ = Places(ids, twins, starts, places.astype(np.int64), hashes)
            owner = all_.owner
            found, sent = self.rule(hashes, ids[owner], (all_.places - starts[owner]) % self.every == 0)
            batch = int(ids[0] ^ twins[0])  # differs between batches without ids, too
            # What is known already goes to a bucket of its own.
            rows = [(batch, -1 - batch % self.buckets, all_.only(np.flatnonzero(found)))] if found.any() else []
            left = np.flatnonzero(sent)
            bucket = (hashes[left] >> np.uint64(40)) % np.uint64(self.buckets)
            order = np.argsort(bucket.astype(np.int32), kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(self.buckets + 1, dtype=np.uint64))
            rows += [(batch, b, all_.only(left[order[low:high]])) for b, (low, high) in enumerate(zip(edges, edges[1:])) if high > low]
            yield from _packed(rows, self.kind).to_batches()
        self.clear()


def _packed(rows: list[tuple[int, int, Places]], kind: type) -> pa.Table:
    columns = zip(*((batch, bucket, planes(p.ids), planes(p.twins), planes(p.starts), planes(np.diff(p.places, prepend=0)),
                     planes(p.hashes.astype(kind)) if bucket >= 0 else b"") for batch, bucket, p in rows))
    return pa.table([pa.array(c, t) for c, t in zip(columns if rows else [[]] * 7, (pa.int64(), pa.int32(), *[pa.binary()] * 5))],
                    ["batch", "bucket", "ids", "twins", "starts", "places", "hashes"])


def _unpacked(row: dict, kind: type) -> Places:
    places = np.cumsum(from_planes(row["places"], np.int64))
    return Places(from_planes(row["ids"], np.int64), from_planes(row["twins"], np.int64), from_planes(row["starts"], np.int64),
                  places, from_planes(row["hashes"], kind) if row["hashes"] else np.zeros(len(places), kind))


def decide(packed: DataFrame, rule: Rule, every: int = 1, short: bool = False) -> DataFrame:
    """Places that ``rule`` finds over all documents: ``id``, ``twin`` and ``places``.

    What was sent together comes back together, so a document has one row and
    not one for each bucket that its places were in.
    """
    kind = np.uint32 if short else np.uint64

    def bucket(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            return table
        rows = [_unpacked(row, kind) for row in table.to_pylist()]
        owners = [r.owner for r in rows]
        found, _ = rule(np.concatenate([r.hashes for r in rows]), np.concatenate([r.ids[o] for r, o in zip(rows, owners)]),
                        np.concatenate([(r.places - r.starts[o]) % every == 0 for r, o in zip(rows, owners)]))
        found = np.split(found, np.cumsum([len(r.places) for r in rows])[:-1])
        return _packed([(batch, -1, r.only(np.flatnonzero(mine))) for batch, r, mine in zip(table.column("batch").to_pylist(), rows, found)
                        if mine.any()], kind)

    return packed.groupBy("bucket").applyInArrow(bucket, PACKED).groupBy("batch").applyInArrow(_by_document, FOUND)


def _by_document(table: pa.Table) -> pa.Table:
    ids, twins, places = [], [], []
    for row in table.select(["ids", "twins", "starts", "places"]).to_pylist():
        mine = _unpacked(row | {"hashes": b""}, np.uint32)
        owner = mine.owner
        first = _first_of_runs(owner)
        ids.append(mine.ids[owner[first]])
        twins.append(mine.twins[owner[first]])
        places += np.split((mine.places - mine.starts[owner]).astype(np.uint32), first[1:])
    ids, twins = np.concatenate(ids), np.concatenate(twins)
    order = np.lexsort((twins, ids))
    first = _first_of_runs(np.rec.fromarrays([ids[order], twins[order]]))
    joined = [np.concatenate([places[i] for i in part]).tobytes() for part in np.split(order, first[1:])]
    return pa.table([pa.array(ids[order[first]]), pa.array(twins[order[first]]), pa.array(joined, pa.binary())], ["id", "twin", "places"])


def with_short_keys(texts: DataFrame) -> DataFrame:
    """The texts with 64-bit digests, since every place found carries one. They matter only among rows that share an id or have none."""
    return texts.withColumn("twin", F.xxhash64("text"))


def with_texts(found: DataFrame, texts: DataFrame, how: str = "inner") -> DataFrame:
    """The texts with all places found in them, as a list of packed parts."""
    gathered = found.groupBy("id", "twin").agg(F.collect_list("places").alias("places"))
    return texts.join(gathered, ["id", "twin"], how)


def marks(parts: list[bytes] | None, length: int) -> np.ndarray:
    """For each of ``length`` symbols, whether one of the places is there."""
    out = np.zeros(length, bool)
    if parts:
        out[np.frombuffer(b"".join(parts), np.uint32)] = True
    return out
