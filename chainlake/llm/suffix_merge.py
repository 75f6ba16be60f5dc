"""Merging sorted suffixes of several texts by refining how they interleave.

Every shard of texts is sorted on its own once, and its Burrows-Wheeler
transform is kept: the letter in front of each suffix, in suffix order. To merge
shards, only the order in which they take turns is worked out. It starts with
one shard after the other. Each round reads the letters in front of all suffixes
in the order so far and deals them out by letter; what comes out is the order by
one letter more. No suffix is compared or sorted again. After ``n`` rounds,
suffixes that share ``n`` letters are next to each other, in one interval.

A letter here is a string of ``LETTER`` bytes, so four rounds tell which
strings of 100 bytes are equal.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from chainlake.llm.text import byte_symbols, rolling

LETTER = 25


class Shard(NamedTuple):
    """``suffixes`` are places in the text, sorted; ``before`` the letter in front of each, -1 for none."""

    suffixes: np.ndarray
    before: np.ndarray


def letters(texts: list[bytes], size: int = LETTER) -> tuple[np.ndarray, np.ndarray]:
    """For the texts end to end: the letter at every place, and where each text starts.

    A place for its end follows each text. Letters are numbered in one order for
    all texts. Where a text has fewer than ``size`` bytes left, the letter is 0.
    """
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    hashes = rolling(byte_symbols(b"\0".join([*texts, b""])), size)
    out = np.zeros(starts[-1], np.int64)
    whole = np.ones(len(hashes), bool)
    for end in starts[1:].tolist():
        whole[max(0, end - size):end] = False
    out[:len(hashes)][whole] = np.unique(hashes[whole], return_inverse=True)[1] + 1
    return out, starts


def _order(keys: np.ndarray) -> np.ndarray:
    """Stable order of small non-negative keys: key and place make one number each."""
    return np.sort((keys << 32) | np.arange(len(keys))) & 0xFFFFFFFF


def transform(code: np.ndarray, ends: np.ndarray, size: int = LETTER) -> Shard:
    """Sort the suffixes of a shard's texts. ``ends`` holds, per place, where its text ends."""
    place = np.arange(len(code))
    rank, step = code, size
    while True:
        following = place + step
        inside = following < ends
        ahead = np.zeros(len(code), np.int64)
        ahead[inside] = rank[following[inside]] + 1
        order = _order(ahead)
        order = order[_order(rank[order])]
        if not inside.any():
            break
        changed = (np.diff(rank[order], prepend=-1) != 0) | (np.diff(ahead[order], prepend=-1) != 0)
        rank = np.empty(len(code), np.int64)
        rank[order] = np.cumsum(changed)
        step *= 2
    starts = np.concatenate(([0], np.flatnonzero(np.diff(ends)) + 1))
    start = np.repeat(starts, np.diff(np.append(starts, len(code))))
    previous = order - size
    return Shard(order, np.where(previous >= start[order], code[np.maximum(previous, 0)], -1))


def merge(shards: list[Shard], last: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' suffixes by their first ``rounds`` letters.

    Returns the shard that each place of the merged order takes its next suffix
    from, and whether a new interval starts there. ``last`` is how many places
    per shard have no letter: these suffixes come first, each on its own.
    """
    source = np.repeat(np.arange(len(shards)), [len(s.suffixes) for s in shards])
    before = np.concatenate([s.before for s in shards])
    short = np.repeat(np.arange(len(shards)), last)
    # Where nothing is known yet, all suffixes are in one interval.
    new = np.zeros(len(source), bool)
    new[:1] = True
    for _ in range(rounds):
        front = np.empty(len(source), np.int64)
        front[_order(source)] = before  # each shard's letters, at its turns
        has = np.flatnonzero(front >= 0)
        order = has[_order(front[has])]
        interval = np.cumsum(new)[order]
        changed = (np.diff(front[order], prepend=-1) != 0) | (np.diff(interval, prepend=-1) != 0)
        source = np.concatenate([short, source[order]])
        new = np.concatenate([np.ones(len(short), bool), changed])
    return source, new


def equal_prefixes(texts: list[bytes], length: int, shards: int = 4, size: int = LETTER) -> tuple[np.ndarray, np.ndarray]:
    """Number of the interval that the string of ``length`` bytes at each place is in.

    Also returns where each text starts; a place for its end follows each text. Places with fewer bytes left in their
    text are in intervals of their own. ``length`` is a multiple of ``size``.
    """
    code, starts = letters(texts, size)
    ends = np.repeat(starts[1:], np.diff(starts))
    bounds = starts[np.linspace(0, len(texts), min(shards, len(texts)) + 1).astype(np.int64)]
    parts = [transform(code[a:b], ends[a:b] - a, size) for a, b in zip(bounds, bounds[1:])]
    source, new = merge(parts, np.array([np.count_nonzero(code[a:b] == 0) for a, b in zip(bounds, bounds[1:])]), length // size)
    merged = np.empty(len(code), np.int64)
    merged[_order(source)] = np.concatenate([p.suffixes + a for p, a in zip(parts, bounds)])
    interval = np.empty(len(code), np.int64)
    interval[merged] = np.cumsum(new)
    return interval, starts
