import re
from collections import Counter
from decimal import Decimal
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainlake.llm import whitening
from chainlake.llm.fill_in_middle import fill_in_middle, output_text, restore, store_frames, text_digests
from chainlake.llm.token_counts import TokenCounter, count_tokens, whole_tokens
from chainlake.llm.tokens import definition
from chainlake.llm.whitening import leading_eigenvectors, whiten, write_blocks

# Made-up texts that are hard to cut or to split.
HARD = ["", " ", "\n", "\n\n", "a\n", "a\nb", "é\nü\n" * 50, "<P>\nx\n", "x<S>", "a<\nS>\nP<\n", "<|endoftext|> a.,<|endoftext|>.", "It's  DON'T, µª.", "İ ΑΣ 12 345",
        "a\x1cb c\tD\r\ne f", "word\n" * 3000 + "end"]


def rearranged(i, text):
    """Lines, form, characters of prefix and middle, and the output, by the plainest way."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
    a, b, _, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [5, 1 << 16])
def test_middles_move_to_the_end(spark, make_docs, odd_rows, tmp_path, frame_bytes):
    rows = odd_rows + [(100 + i, text) for i, text in enumerate(HARD)]
    store_frames(make_docs(rows), str(tmp_path / "frames"), frame_bytes)
    cut = fill_in_middle(spark.read.parquet(str(tmp_path / "frames")))
    got = cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", output_text("output"), text_digests("output", "form")).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter((i, *rearranged(i, text or "")) for i, text in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert Counter(r[6].restored for r in got) == Counter(sha256((text or "").encode()).hexdigest() for _, text in rows)
    assert all(r[6].output == sha256(r[5].encode()).hexdigest() for r in got)


def test_shares_and_seeds(spark, make_docs, tmp_path):
    store_frames(make_docs([(i, "one\ntwo\nthree\nfour\n") for i in range(400)]), str(tmp_path / "frames"))
    stored = spark.read.parquet(str(tmp_path / "frames"))
    forms = Counter(r.form for r in fill_in_middle(stored, percent=30, suffix_first=0).collect())
    assert set(forms) == {"plain", "psm"} and 80 < forms["psm"] < 160
    assert fill_in_middle(stored, seed=1).collect() != fill_in_middle(stored, seed=2).collect()
    store_frames(make_docs([]), str(tmp_path / "none"))
    assert fill_in_middle(spark.read.parquet(str(tmp_path / "none"))).count() == 0


@given(st.text("ab<>PSM\n"), st.integers(0, 9), st.integers(0, 9))
def test_restored_from_text_alone(text, low, length):
    if any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return
    prefix, middle, suffix = text[:low], text[low:low + length], text[low + length:]
    assert restore(f"<P>{prefix}<S>{suffix}<M>{middle}", "psm") == text
    assert restore(f"<S>{suffix}<P>{prefix}<M>{middle}", "spm") == text


def test_counts_equal_the_tokenizers(tokenizer):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = Tokenizer.from_file(tokenizer(name))
        whole = whole_tokens(plain)
        assert len(whole) > 30_000
        counter = TokenCounter(definition(tokenizer(name)), whole, remembered=20)
        assert counter.by_word == name.startswith("word")

        @settings(max_examples=200, deadline=None)
        @given(st.text(st.sampled_from(" \n\t \x1cAb'sé́ßµ.,!_1<|>")))
        def check(text):
            assert counter.count(text) == len(plain.encode(text, add_special_tokens=False).ids)

        check()
        for text in HARD:
            assert counter.count(text) == len(plain.encode(text, add_special_tokens=False).ids), text


def test_token_counts_of_documents(make_docs, odd_rows, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    got = count_tokens(make_docs(odd_rows), path).collect()
    assert Counter(map(tuple, got)) == Counter(
        (i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_rows)
    assert count_tokens(make_docs([]), path).count() == 0


def eigen(matrix, count):
    values, vectors = np.linalg.eigh(matrix)
    return values[::-1][:count], vectors[:, ::-1][:, :count]


@pytest.mark.parametrize("size", [1, 3, 20, 200])
def test_eigenvectors_from_products(size):
    rng = np.random.default_rng(size)
    data = rng.standard_normal((3 * size + 5, size)) * np.linspace(1, 2, size)
    matrix = data.T @ data
    values, vectors = leading_eigenvectors(lambda b: matrix @ b, size, 8)
    right, axes = eigen(matrix, 8)
    assert np.allclose(values, right, rtol=1e-12)
    assert np.allclose(np.abs((vectors * axes).sum(axis=0)), 1, atol=1e-10)


def test_eigenvalues_that_repeat():
    matrix = np.diag([5.0] * 12 + [1.0] * 30)
    values, vectors = leading_eigenvectors(lambda b: matrix @ b, 42, 8)
    assert np.allclose(values, 5) and np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)


VECTORS = "vec_id long, embedding array<float>, x int, ids string"


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 12)) * np.arange(1, 13) / 10).astype(np.float32).tolist()
    # Made-up faults: no vector, holes, values that are no numbers or far too large, another length, a repeated row, no id.
    bad = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [3e38] * 12, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(good)] + [(0, good[0]), (None, good[1])]
    data = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + [(1000 + i, v) for i, v in enumerate(bad)]], VECTORS).repartition(5)
    write_blocks(data, str(tmp_path / "blocks"))
    got = whiten(spark.read.parquet(str(tmp_path / "blocks"))).toPandas()

    x = np.floor(1024 * np.array([v for _, v in rows], float)).astype(int) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = eigen(centred.T @ centred / n, 8)
    assert len(got) == 8 * n and (got.n == n).all() and got.identity_error.max() < 1e-10
    exact = Counter((-1 if i is None else i, Decimal(int(d))) for (i, _), d in zip(rows, ((n * x - x.sum(axis=0))**2).sum(axis=1)))
    assert Counter(zip(got.vec_id[got.component == 1].fillna(-1), got.deviation[got.component == 1])) == exact
    for component in range(8):
        part = got[got.component == component + 1]
        right = np.abs(centred @ axes[:, component]) / np.sqrt(values[component])
        assert np.allclose(np.sort(part.whitened.abs()), np.sort(right), atol=1e-8)
        assert np.allclose(part.explained, values[component] / np.trace(centred.T @ centred / n), rtol=1e-10)


def test_vectors_without_variance(spark, tmp_path):
    for i, rows in enumerate(([], [[1.0, 2.0]], [[1.0, 2.0]] * 5)):
        write_blocks(spark.createDataFrame([(k, v, 1, "x") for k, v in enumerate(rows)], VECTORS), str(tmp_path / str(i)))
        assert whiten(spark.read.parquet(str(tmp_path / str(i)))).count() == 0
    # Two different vectors lie on one line. The large entries need more than 64 bits.
    write_blocks(spark.createDataFrame([(0, [1.0, 2e9], 1, "x"), (1, [3.0, -2e9], 1, "x")], VECTORS), str(tmp_path / "line"))
    got = whiten(spark.read.parquet(str(tmp_path / "line"))).collect()
    assert [abs(r.whitened) for r in got] == pytest.approx([1, 1]) and {r.component for r in got} == {1}
    assert {int(r.deviation) for r in got} == {2048**2 + (1024 * 4 * 10**9)**2}


def test_partial_sums_are_added_in_steps(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_MOST_PARTS", 2)
    parts = spark.createDataFrame([(bytearray(np.array([i, 1.0]).tobytes()),) for i in range(40)], "part binary").repartition(20)
    assert whitening._total(parts, 20).tolist() == [780, 40]
