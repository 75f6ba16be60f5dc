"""Licence notices in source files and documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.text import encoded, given_id, keyed

# Phrases that name a licence outright, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording of common notices: label, text, phrases that must stand in it.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction",
     ["hereby granted", "without restriction"]),
    ("apache", "licensed under the apache license version 2 0", ["apache license"]),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
     ["in compliance with the license"]),
    ("gpl", "this work is licensed under the gnu general public license version 3", ["general public license"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation", ["general public license"]),
    ("cc-by", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["creative commons attribution 4"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     ["attribution noncommercial"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", ["source and binary forms", "conditions are met"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted", ["with or without fee"]),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
]

# Lower-cases ASCII letters and turns every other ASCII character but digits to white space.
_WORDS = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
               for b in range(256))


def license_words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def word_weights(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of each word of the notices, over all documents."""
    known = {w for _, text, _ in NOTICES for w in text.encode().split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        total = 0
        for batch in batches:
            for text in encoded(batch):
                seen.update(known.intersection(license_words(text)))
                total += 1
        seen[b""] = total
        yield pa.record_batch([pa.array([w.decode() for w in seen]), pa.array(list(seen.values()), pa.int64())], ["word", "files"])

    rows = keyed(docs).select("text").mapInArrow(count, "word string, files long").groupBy("word").agg(
        F.sum("files").alias("files")).collect()  # the notices' words at most
    files = {r["word"].encode(): r["files"] for r in rows}
    return {w: log((1 + files.get(b"", 0)) / (1 + files.get(w, 0))) for w in known}


class Index:
    """Places of the notices' rarest words, to find where a notice may start."""

    def __init__(self, weights: dict[bytes, float], rare: int = 4, agreed: int = 2, share: float = 0.75):
        self.agreed, self.share = agreed, share
        self.notices = [(label, text.encode().split(), [p.encode().split() for p in keys]) for label, text, keys in NOTICES]
        self.places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, words, _) in enumerate(self.notices):
            for word in sorted(set(words), key=lambda w: (-weights[w], w))[:rare]:
                self.places[word] += [(n, i) for i, w in enumerate(words) if w == word]
        self.phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]
        # The last word of every phrase is "license"; it is looked at for them as well.
        self.wanted = self.places.keys() | {p[-1] for p, _ in self.phrases}

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """Phrases (start, label) and notices (start, end, label, share of words in place)."""
        phrases, votes = [], defaultdict(set)
        for at in [i for i, w in enumerate(words) if w in self.wanted]:
            for phrase, label in self.phrases:
                start = at - len(phrase) + 1
                if phrase[-1] == words[at] and start >= 0 and words[start:at + 1] == phrase:
                    phrases.append((start, label))
            for notice, place in self.places.get(words[at], ()):
                votes[notice, at - place].add(words[at])
        found = []
        for (notice, start), agreeing in votes.items():
            label, text, keys = self.notices[notice]
            if len(agreeing) < self.agreed or start < 0:
                continue
            window = words[start:start + len(text)]
            share = sum(map(bytes.__eq__, window, text)) / len(text)
            if share >= self.share and all(_holds(window, key) for key in keys):
                found.append((start, start + len(window), label, share))
        return sorted(phrases), sorted(found)


def _holds(words: list[bytes], phrase: list[bytes]) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in every whole text.

    Columns: ``doc_id``, ``n_words``, ``phrases`` (places of phrases that name a
    licence) and ``notices`` (places of known wording, with the share of words
    that stand where the notice has them). Words are numbered from 0. A null or
    empty text has none. Repeated rows give repeated results.
    """
    index = Index(word_weights(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, phrases, notices = [], [], []
            for text in encoded(batch):
                words = license_words(text)
                named, quoted = index.scan(words)
                counts.append(len(words))
                phrases.append([{"start": s, "label": x} for s, x in named])
                notices.append([{"start": s, "end": e, "label": x, "share": v} for s, e, x, v in quoted])
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(phrases, _PHRASES), pa.array(notices, _NOTICES)],
                                  ["id", "n_words", "phrases", "notices"])

    return keyed(docs).select("id", "text").mapInArrow(
        scan, "id long, n_words long, phrases array<struct<start:long,label:string>>, "
              "notices array<struct<start:long,end:long,label:string,share:double>>").select(
        given_id().alias("doc_id"), "n_words", "phrases", "notices")


_PHRASES = pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))
_NOTICES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))
