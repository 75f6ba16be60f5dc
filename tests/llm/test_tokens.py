import zlib
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainlake.llm.packing import pack_documents, plan
from chainlake.llm.token_files import pack, read_ids, unpack, write_ids
from chainlake.llm.tokens import Encoder, definition

# Made-up texts that are hard to cut: white space of all kinds, marks, the tokenizers' own special strings.
HARD = ["", " ", "a  b", "a \n b", " x y", "x\t\ty z", "it's  don't", "<|endoftext|> a<|endoftext|>b", "é a", "İ ΑΣ 12 345", "a\x1cb c", " lead", "trail "]


def whole(tokenizer, text):
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_pieces_encode_like_whole_texts(tokenizer):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encode, plain = Encoder(definition(tokenizer(name)), remembered=20), Tokenizer.from_file(tokenizer(name))

        @settings(max_examples=150, deadline=None)
        @given(st.text(st.sampled_from(" \n\t \x1cab'sé.,!_1")))
        def check(text):
            assert encode(text) == whole(plain, text)

        check()
        for text in HARD:
            assert encode(text) == whole(plain, text), text


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(1), np.full(3000, 7), rng.integers(0, 50_000, 5000), np.where(rng.random(4096) < 0.01, 2**32 - 1, rng.integers(5, 9, 4096))):
        blocks = pack(ids.astype(np.uint32))
        data, starts = b"".join(blocks), np.cumsum([0] + [len(b) for b in blocks])
        assert (np.concatenate([unpack(data, int(s)) for s in starts[:-1]]) == ids).all()


def test_files_hold_all_ids_in_order(spark, make_docs, odd_rows, tokenizer, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    write_ids(make_docs(odd_rows), str(tmp_path / "ids"), path, 2, files=3)
    got = read_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    plain, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in got] == sorted((i for i, _ in odd_rows), key=lambda i: (i is not None, i))
    sums = Counter((i, zlib.crc32(whole(plain, t or "") + b"\2\0\0\0")) for i, t in odd_rows)
    assert Counter((r.doc_id, r.ids_crc32) for r in got) == sums
    for r in got:
        assert r.start == start
        start += r.n_tokens
    write_ids(make_docs([]), str(tmp_path / "none"), path, 2)
    assert read_ids(spark, str(tmp_path / "none")).count() == 0


def fewest(lengths, capacity):
    """Fewest sequences, by trying every way to fill the one with the first piece."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    ways = [set_ for n in range(len(rest) + 1) for set_ in combinations(range(len(rest)), n) if first + sum(rest[i] for i in set_) <= capacity]
    return 1 + min(fewest([x for i, x in enumerate(rest) if i not in way], capacity) for way in ways)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_packing_plan(lengths):
    patterns = plan(dict(Counter(lengths)), 12)
    assert Counter(x for p, n in patterns for x in p * n) == Counter(lengths)
    assert all(sum(p) <= 12 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= fewest(sorted(lengths, reverse=True), 12) + 1


def test_packed_documents(make_docs, odd_rows, tokenizer):
    rows = pack_documents(make_docs(odd_rows), tokenizer("byte_bpe_50k.json"), capacity=100).toPandas()
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    assert rows.length.sum() == sum(len(whole(plain, t or "")) // 4 + 1 for _, t in odd_rows)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 100
    assert (rows[rows.piece > 0].length == 100).all()
    assert pack_documents(make_docs([]), tokenizer("byte_bpe_50k.json")).count() == 0
