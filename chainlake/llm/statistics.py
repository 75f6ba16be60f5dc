"""Counts over whole texts, and the ratios that quality rules work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.text import encoded, keyed, rolling, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_top",
          "n_echo", "n_upper", "n_digits", "n_marks", "n_bare")
REPEATED_WORDS = 8  # words in a window that counts as repeated

# Bytes to leave out when counting: white space, and all but the first byte of a character.
_SPACE = b"\t\n\v\f\r "
_NOT_COUNTED = _SPACE + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_MARKS = b"!?"
_PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())


def repeated_words(hashes: np.ndarray, size: int = REPEATED_WORDS) -> int:
    """Words in windows of ``size`` words that the text has twice or more."""
    windows = rolling(hashes, size)
    if len(windows) < 2:
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts, append=starts[-1] + size), size).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The numbers named in ``COUNTS``, for one text."""
    words = text.split()
    hashes = word_hashes(words)
    lines = text.split(b"\n")
    worded = [line for line in lines if line.strip(_SPACE)]
    times = np.unique(hashes, return_counts=True)[1]
    without = len(text)
    return (len(words), len(text.translate(None, _NOT_COUNTED)), without - len(text.translate(None, _SYMBOLS)),
            len(worded) - len(set(worded)), repeated_words(hashes), len(lines), len(times), int(times.max(initial=0)),
            int(np.count_nonzero(hashes[1:] == hashes[:-1])), without - len(text.translate(None, _UPPER)),
            without - len(text.translate(None, _DIGITS)), without - len(text.translate(None, _MARKS)),
            len(words) - len(text.translate(None, _PUNCTUATION).split()))


def statistics(docs: DataFrame) -> DataFrame:
    """``id``, ``twin`` and the counts of every document's whole text. A null text counts as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(text) for text in encoded(batch)], np.int64).reshape(-1, len(COUNTS))
            yield pa.record_batch([batch.column("id"), batch.column("twin"), *map(pa.array, rows.T.copy())],
                                  ["id", "twin", *COUNTS])

    return keyed(docs).mapInArrow(count, "id long, twin binary, " + ", ".join(f"{c} long" for c in COUNTS))


def ratios() -> dict[str, Column]:
    """Measures that do not grow with a text's length, but for its logarithm."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "word_length": share("word_chars", "n_words"), "symbols": share("n_symbols", "word_chars"),
        "upper": share("n_upper", "word_chars"), "digits": share("n_digits", "word_chars"),
        "marks": share("n_marks", "n_words"), "bare": share("n_bare", "n_words"), "distinct": share("n_distinct", "n_words"), "top": share("n_top", "n_words"),
        "echo": share("n_echo", "n_words"), "repeated": share("n_repeat_words", "n_words"),
        "dup_lines": share("n_dup_lines", "n_lines"), "line_words": share("n_words", "n_lines"),
        "length": F.log1p("n_words"),
    }


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows with ``id`` and ``twin``, all of them if there are fewer.

    A hash of the row decides, so a rerun takes the same rows.
    """
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("id", "twin", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
