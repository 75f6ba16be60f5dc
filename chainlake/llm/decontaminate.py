"""Passages of a benchmark in documents, with a few edits allowed.

By the q-gram lemma, a passage of ``m`` characters that is at most ``e`` edits
away from its original still shares ``m + 1 - q - q * e`` strings of ``q``
characters with it, all close to one diagonal of the two texts. Shared strings
are counted in overlapping bands of diagonals, and only bands with that many go
to an alignment. ``q`` is chosen for each passage, so that some strings are left
to share after all the edits allowed. Case, punctuation and spacing do not count.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.text import given_id, keyed, rolling, text_key

LEAST = 8  # characters of the shortest passage looked for
GRAM = 8  # characters of the longest strings compared
SHARE = 0.1  # edits allowed per character of a passage
CHUNK = 1 << 20  # characters looked at together
PAIRS = 1 << 22  # shared strings counted together
_END = 0x110000  # stands between documents; no character has this number


def _folded(code: int) -> int:
    char = chr(code)
    low = char.lower()
    return ord(low) if len(low) == 1 and unicodedata.category(char)[0] in "LMN" else code if char.isalnum() else 0


_FOLD = np.array([_folded(c) for c in range(0x10000)], np.uint32)


def normalised(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits, with 0 for whatever separates them; and where each stood."""
    folded = _FOLD[np.minimum(codes, 0xFFFF)]
    high = codes > 0xFFFF
    if high.any():
        folded[high] = codes[high]
    kept = folded != 0
    kept[1:] |= folded[:-1] != 0
    places = np.flatnonzero(kept)
    return folded[places], places


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass
class Grams:
    """The q-grams of some items: distinct hashes, where their entries start, and the entries: item and place."""

    size: int
    distinct: np.ndarray
    starts: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @cached_property
    def likely(self) -> np.ndarray:
        """Whether any hash starts with these 20 bits."""
        flags = np.zeros(1 << 20, bool)
        flags[self.distinct >> np.uint64(44)] = True
        return flags


@dataclass
class Passages:
    """Benchmark items and an index of their q-grams."""

    items: list[tuple[int, str]]
    share: float = SHARE

    def __post_init__(self):
        if not 0 <= self.share < 1:
            raise ValueError(f"the share of edits must be at least 0 and below 1, not {self.share}")
        texts = [(name, normalised(code_points(text))[0]) for name, text in self.items]
        # A separator at either end says nothing.
        texts = [(name, codes[int(codes[:1].sum() == 0):len(codes) - int(codes[-1:].sum() == 0)]) for name, codes in texts if len(codes)]
        self.texts = [(name, codes) for name, codes in texts if len(codes) >= LEAST]
        self.length = np.array([len(c) for _, c in self.texts], np.int64)
        self.edits = (self.length * self.share + 1e-9).astype(np.int64)
        # The longest q-grams of which all these edits leave an eighth, or one at least.
        self.size = np.clip(7 * (self.length + 1) // (7 + 8 * self.edits), 1, GRAM)
        self.needed = self.length + 1 - self.size - self.size * self.edits
        self.step = np.maximum(2 * self.edits, 1)

    @cached_property
    def grams(self) -> list[Grams]:
        """An index for each size of q-grams."""
        return [self._index(size) for size in np.unique(self.size).tolist()]

    def _index(self, size: int) -> Grams:
        items = np.flatnonzero(self.size == size)
        hashes = [rolling(self.texts[i][1].astype(np.uint64), size) for i in items]
        item = np.repeat(items, [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        distinct, starts = np.unique(joined[order], return_index=True)
        return Grams(size, distinct, np.append(starts, len(joined)), item[order], place[order])

    def bands(self, text: np.ndarray, grams: Grams, offset: int = 0) -> Iterator[tuple[int, int]]:
        """Items and first diagonals of the bands with enough shared q-grams."""
        hashes = rolling(text.astype(np.uint64), grams.size)
        at = np.flatnonzero(grams.likely[hashes >> np.uint64(44)])
        which = np.minimum(np.searchsorted(grams.distinct, hashes[at]), len(grams.distinct) - 1)
        hit = grams.distinct[which] == hashes[at]
        at, which = at[hit], which[hit]
        times = grams.starts[which + 1] - grams.starts[which]
        half, longest = len(text) // 2, 2 * int(self.length.max())
        if times.sum() > PAIRS and half > 2 * longest:
            # Both halves hold whatever lies across the middle.
            yield from self.bands(text[:half + longest], grams, offset)
            yield from self.bands(text[half:], grams, offset + half)
            return
        entry = np.repeat(grams.starts[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = grams.item[entry]
        band = (np.repeat(at, times) - grams.place[entry]) // self.step[item] + (1 << 20)
        key = (item << 40) + band
        # A band is two steps wide and the next one starts a step further on.
        keys, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        for k in keys[counts >= self.needed[keys >> 40]].tolist():
            yield k >> 40, ((k & ((1 << 40) - 1)) - (1 << 20)) * int(self.step[k >> 40]) + offset

    def find(self, text: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Occurrences in a text: item, start, end and edits. None spans one of ``ends``."""
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        if not self.texts:
            return []
        for item, diagonal in chain.from_iterable(self.bands(text, grams) for grams in self.grams):
            edits, codes = int(self.edits[item]), self.texts[item][1]
            low, high = diagonal - edits, diagonal + 2 * int(self.step[item]) + edits
            inner = ends[np.searchsorted(ends, max(0, low)):np.searchsorted(ends, high + len(codes))]
            parts = list(zip([max(0, low), *(inner + 1).tolist()], [*inner.tolist(), min(len(text), high + len(codes))]))
            while parts:
                start, stop = parts.pop()
                match = align(codes, text[start:stop], edits)
                if match:
                    first, last = start + match[1], start + match[2]
                    found.setdefault((item, int(np.searchsorted(ends, start, side="right"))), []).append((first, last, match[0]))
                    parts += [(start, first), (last, stop)]  # with many edits allowed, there is room for another one
        out = []
        for (item, _), matches in found.items():
            best: list[tuple[int, int, int]] = []
            for start, stop, edits in sorted(matches):
                if best and start < best[-1][1]:
                    best[-1] = min(best[-1], (start, stop, edits), key=lambda m: m[2])
                else:
                    best.append((start, stop, edits))
            out += [(item, *m) for m in best]
        return out


def align(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Edits, start and end of the part of ``text`` closest to ``item``, if within ``most`` edits.

    Only alignments near the text's diagonals are looked at: row by row, each
    entry holds edits in its high half and where the alignment starts in its low
    half, so one minimum decides both.
    """
    exact = text.tobytes().find(item.tobytes())
    if exact >= 0 and exact % 4 == 0:
        return 0, exact // 4, exact // 4 + len(item)
    width = len(text) - len(item) + most + 1
    if width <= 0 or not most:
        return None
    one = np.int64(1 << 32)
    padded = np.concatenate([np.full(most, _END + 1, np.uint32), text, np.full(most, _END + 1, np.uint32)])
    width += most
    steps = np.arange(width, dtype=np.int64) * one
    row = np.maximum(np.arange(width, dtype=np.int64) - most, 0)  # an alignment may start anywhere
    row += np.maximum(most - np.arange(width, dtype=np.int64), 0) * one
    for i, code in enumerate(item.tolist()):
        new = row + (padded[i:i + width] != code) * one
        new[:-1] = np.minimum(new[:-1], row[1:] + one)
        row = np.minimum.accumulate(new - steps) + steps
        if int(row.min() >> 32) > most:
            return None
    best = int(np.argmin(row >> 32))
    edits, start = int(row[best] >> 32), int(row[best] & (one - 1))
    return (edits, start, min(len(text), max(0, best + len(item) - most))) if edits <= most else None


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE, block: int = 1 << 20) -> DataFrame:
    """Benchmark items in documents, within ``share`` edits per character.

    Returns ``doc_id``, ``twin``, ``item_id``, ``start`` and ``end`` (code
    points of the text) and ``edits``, one row per occurrence. Items are taken
    ``block`` characters at a time, and each block looks through all documents,
    so a large benchmark needs more passes and not more memory. Items with a
    null id or fewer than 8 characters in words are not looked for; a null text
    has no leaks. ``share`` must be below 1. Repeated documents give repeated rows.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item"), "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-size // block) or 1
    rows, found = keyed(docs), None
    for number in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()  # about ``block`` characters
        part = rows.mapInArrow(_search([(r["item"], r["text"]) for r in mine], share),
                               "id long, twin binary, item_id long, start long, end long, edits long")
        found = part if found is None else found.unionAll(part)
    return found.select(given_id().alias("doc_id"), "twin", "item_id", "start", "end", "edits")


def _search(items: list[tuple[int, str]], share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items, share)
        overlap = 4 * int(passages.length.max(initial=0)) + 64
        out: list[tuple[int, bytes, int, int, int, int]] = []
        held: list[tuple[int, bytes, int, bool, np.ndarray]] = []  # id, twin, offset, whether the text goes on, characters

        def flush() -> None:
            joined = np.concatenate([x for *_, codes in held for x in (codes, np.array([_END], np.uint32))])
            text, places = normalised(joined)
            starts = np.cumsum([0] + [len(codes) + 1 for *_, codes in held])
            for item, start, stop, edits in passages.find(text, np.flatnonzero(text == _END)):
                first, last = int(places[start]), int(places[stop - 1]) + 1
                which = int(np.searchsorted(starts, first, side="right")) - 1
                name, twin, offset, more, _ = held[which]
                first, last = first - int(starts[which]), last - int(starts[which])
                # What starts in the overlap is found again with the text's next part.
                if not (more and first >= CHUNK):
                    out.append((name, twin, passages.texts[item][0], offset + first, offset + last, edits))
            held.clear()

        for batch in batches:
            size = 0
            for name, twin, text in zip(*(batch.column(c).to_pylist() for c in ("id", "twin", "text"))):
                codes = code_points(text)
                for at in range(0, max(1, len(codes)), CHUNK):
                    part = codes[at:at + CHUNK + overlap]
                    held.append((name, twin, at, at + CHUNK < len(codes), part))
                    size += len(part)
                    if size >= CHUNK:
                        flush()
                        size = 0
            if held:
                flush()
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.binary(), *[pa.int64()] * 4))],
                                      ["id", "twin", "item_id", "start", "end", "edits"])
                out.clear()

    return search


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked_id"), F.col("twin").alias("_leaked_twin")).distinct()
    same = docs["doc_id"].eqNullSafe(leaked["_leaked_id"]) & (text_key(docs["text"]) == leaked["_leaked_twin"])
    return docs.join(leaked, same, "left_anti")
