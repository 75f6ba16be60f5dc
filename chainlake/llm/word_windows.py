"""Passages of words that an earlier document has too.

Every document is cut into blocks of seven words that do not overlap, and these
are indexed. All windows of seven words, wherever they start, are looked up
there: any 13 words in a row hold a whole block, so a passage of that length
cannot be missed. Where a window is found, the passage is extended to all
windows of 13 words around it, and these are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.passages import PACKED, Outbox, decide, later, marks, shared, with_short_keys, with_texts
from chainlake.llm.text import encoded, given_id, keyed, rolling, window_minimum, word_hashes

WINDOW = 13


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove passages of ``window`` words or more that start in a document with a smaller id too.

    Words are what white space separates, unchanged. Returns ``doc_id``,
    ``n_words``, ``removed`` (runs of removed words: start and end, exclusive)
    and ``kept``, the words left with one space between them. Passages are
    judged on the texts as given. A null text has no words. Documents that share
    an id do not count as earlier than each other, and neither do null ids,
    which come before all others; repeated rows get equal results.
    """
    texts = with_short_keys(keyed(docs))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = (window + 1) // 2

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Outbox(buckets, shared, every=block, short=True)
        for batch in batches:
            for id_, twin, text in zip(batch.column("id").to_pylist(), batch.column("twin").to_pylist(), encoded(batch)):
                words = text.split()
                if len(words) >= window:
                    hashes = rolling(word_hashes(words), block)
                    yield from out.add(id_, twin, len(words), np.arange(len(hashes)), hashes)
        yield from out.send()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Outbox(buckets, later)
        for batch in batches:
            for id_, twin, text, places in zip(batch.column("id").to_pylist(), batch.column("twin").to_pylist(), encoded(batch),
                                               batch.column("places").to_pylist()):
                hashes = word_hashes(text.split())
                hit = marks(places, len(hashes) - block + 1)
                # A window counts if any of the blocks' windows in it was found.
                near = np.flatnonzero(~window_minimum(~hit, window - block + 1))
                yield from out.add(id_, twin, len(hashes), near, rolling(hashes, window)[near])
        yield from out.send()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, kept = [], [], []
            for text, places in zip(encoded(batch), batch.column("places").to_pylist()):
                words = text.split()
                gone = covered(marks(places, len(words)), window) if places else []
                left, at = [], 0
                for start, end in gone:
                    left += words[at:start]
                    at = end
                counts.append(len(words))
                runs.append([{"start": s, "end": e} for s, e in gone])
                kept.append(b" ".join(left + words[at:]))
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(runs, RUNS), pa.array(kept, pa.binary())],
                                  ["id", "n_words", "removed", "kept"])

    seeds = decide(texts.mapInArrow(probes, PACKED), shared, every=block, short=True)
    repeats = decide(with_texts(seeds, texts).mapInArrow(windows, PACKED), later)
    return with_texts(repeats, texts, "left").mapInArrow(
        cut, "id long, n_words long, removed array<struct<start:long,end:long>>, kept binary").select(
        given_id().alias("doc_id"), "n_words", "removed", F.col("kept").cast("string").alias("kept"))


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def covered(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Runs of symbols that windows of ``size`` with these starts cover."""
    at = np.flatnonzero(starts)
    if not len(at):
        return []
    gaps = np.flatnonzero(np.diff(at) > size)
    return list(zip(at[np.append(0, gaps + 1)].tolist(), (at[np.append(gaps, len(at) - 1)] + size).tolist()))
