import random

import pytest

from chainlake.llm.byte_passages import repeated_bytes
from chainlake.llm.suffix_merge import equal_prefixes
from chainlake.llm.word_windows import repeated_passages


def brute_force(rows, symbols, size, within):
    """Kept symbols of each row; ``within``: whether an earlier place in the same text counts."""
    first = {}
    texts = [(-(2**63) if i is None else i, symbols(t or "")) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - size + 1):
            first[tuple(text[at:at + size])] = min(first.get(tuple(text[at:at + size]), i), i)
    for i, text in texts:
        gone, seen = set(), set()
        for at in range(len(text) - size + 1):
            key = tuple(text[at:at + size])
            if first[key] < i or (within and key in seen):
                gone.update(range(at, at + size))
            seen.add(key)
        yield [s for at, s in enumerate(text) if at not in gone]


@pytest.mark.parametrize("many", [20_000, 2])
def test_repeated_bytes(make_docs, odd_rows, many):
    got = repeated_bytes(make_docs(odd_rows), many).collect()
    want = [(i, bytes(kept)) for (i, _), kept in zip(odd_rows, brute_force(odd_rows, str.encode, 100, True))]
    assert sorted(((r.doc_id, bytes(r.kept)) for r in got), key=str) == sorted(want, key=str)
    for r in got:
        assert r.n_bytes - sum(x.end - x.start for x in r.removed) == len(r.kept)


def test_repeated_words(make_docs, odd_rows):
    got = repeated_passages(make_docs(odd_rows)).collect()
    want = [(i, b" ".join(kept).decode()) for (i, _), kept in zip(odd_rows, brute_force(odd_rows, lambda t: t.encode().split(), 13, False))]
    assert sorted(((r.doc_id, r.kept) for r in got), key=str) == sorted(want, key=str)


def test_no_documents(make_docs):
    assert repeated_bytes(make_docs([])).count() == repeated_passages(make_docs([])).count() == 0


def test_merged_intervals_hold_equal_strings():
    rng = random.Random(3)
    base = bytes(rng.choice(b"ab") for _ in range(300))
    for _ in range(100):
        size = rng.choice([1, 3, 5])
        texts = [base[a:a + rng.randint(0, 90)] for a in rng.choices(range(200), k=rng.randint(1, 9))]
        interval, starts = equal_prefixes(texts, 4 * size, rng.randint(1, 4), size)
        found = {}
        for n, text in enumerate(texts):
            for at in range(len(text)):
                key = text[at:at + 4 * size] if at + 4 * size <= len(text) else (n, at)
                found.setdefault(key, set()).add(int(interval[starts[n] + at]))
        assert all(len(v) == 1 for v in found.values())
        assert len(set.union(set(), *found.values())) == len(found)
