"""Personal data in documents: patterns propose, checksums confirm, context weighs."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.text import given_id, keyed

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")

# An address is looked for at its "@": text without one costs nothing then.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No digit stands before an address or number: a longer run of digits fails as a whole.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Weaker patterns: kind, pattern, score alone, words nearby that raise it.
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_WEAK = [
    ("ssn", re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"), 0.4,
     re.compile(r"ssn|social security|tax id", re.I)),
    ("secret", re.compile(r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"), 0.9, re.compile(r"key|access", re.I)),
    # Any other token with letters and digits; the keys above are not named twice.
    ("secret", re.compile(r"(?<![A-Za-z0-9])(?!AKIA[0-9A-Z]{16}(?![A-Za-z0-9]))(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])"
                          r"[A-Za-z0-9]{16,64}(?![A-Za-z0-9])"), 0.3,
     re.compile(r"(?:password|passwd|token|secret|api.?key)\W{0,4}$", re.I)),
]
NEAR = 40  # characters before a span that count as its context


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number's check digits fit."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def personal_spans(text: str, least: float = 0.6) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score) by kind, then start. Code points, end exclusive."""
    spans = [("email", start, end, 1.0) for start, end in emails(text)]
    spans += [("ip", *m.span(), 0.8) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= low:
                digits = _NOT_DIGIT.sub("", m[0])
                if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                    spans.append((kind, *m.span(), 0.9))
    spans += [("iban", *m.span(), 0.95) for m in _IBAN.finditer(text) if mod_97(m[0])]
    for kind, pattern, score, context in _WEAK:
        for m in pattern.finditer(text):
            near = context.search(text[max(0, m.start() - NEAR):m.start()])
            if score + 0.5 * bool(near) >= least:
                spans.append((kind, *m.span(), min(1.0, score + 0.5 * bool(near))))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def masked(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with every span replaced by its kind in brackets. Of overlapping spans the first to start names it."""
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: ``doc_id`` and ``spans``.

    A span has a kind, start and end in code points (end exclusive), and a
    score. Spans are ordered by kind as in ``KINDS``, then by start. A null or
    empty text has none. Repeated rows give repeated results.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in personal_spans(text)]
                     for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(found, _SPANS)], ["id", "spans"])

    return keyed(docs).select("id", "text").mapInArrow(
        find, "id long, spans array<struct<kind:string,start:long,end:long,score:double>>").select(
        given_id().alias("doc_id"), "spans")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; other columns stay.

    A null text stays null.
    """
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else masked(text, personal_spans(text)))

    return docs.withColumn("text", mask("text"))
