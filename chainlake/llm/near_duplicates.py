"""Documents whose five-word shingles are alike, joined by their Jaccard similarity.

Texts with the same shingles are one class from the start. Classes that share a
band of MinHash values are gathered into groups. Within a group, pairs are
compared a few MinHash values at a time and dropped once it is improbable that
they reach the threshold; for the others the similarity is computed exactly.
Of a large group, most pairs are settled without a comparison (``large_groups``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import comb
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chainlake.llm.components import components
from chainlake.llm.large_groups import settle
from chainlake.llm.text import encoded, given_id, grouped, keyed, rolling, text_key, word_hashes
from chainlake.session import shared_dir

WORDS = 5
BANDS, ROWS = 32, 6  # a pair of similarity 0.8 is in no band together once in 16,000
STEP = 32  # MinHash values compared at a time
BLOCK = 256  # classes compared with each other in one go

_RANDOM = np.random.Generator(np.random.PCG64(9)).integers(0, 2**64, (2, BANDS * ROWS), dtype=np.uint64)


def shingles(text: bytes, size: int = WORDS) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words. A shorter text is one shingle."""
    words = word_hashes(text.split())
    return np.unique(rolling(words, size)) if len(words) >= size else rolling(words, len(words)) if len(words) else np.zeros(1, np.uint64)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 32-bit MinHash values for each set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    for i, (flip, factor) in enumerate(zip(_RANDOM[0], _RANDOM[1] | np.uint64(1))):
        out[:, i] = np.minimum.reduceat(((joined ^ flip) * factor) >> np.uint64(32), starts)
    return out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """How many of the first 32, 64, ... MinHash values must agree.

    With fewer, the similarity reaches the threshold with a probability below
    ``tolerance``, given the agreement seen and no other knowledge.
    """
    def reaches(agreed: int, seen: int) -> float:
        return sum(comb(seen + 1, k) * threshold**k * (1 - threshold)**(seen + 1 - k) for k in range(agreed + 1))

    return [next(m for m in range(seen + 1) if reaches(m, seen) >= tolerance) for seen in range(STEP, BANDS * ROWS + 1, STEP)]


def similar(sets: list[np.ndarray], pairs: tuple[np.ndarray, np.ndarray], threshold: float, least: list[int]) -> np.ndarray:
    """Which of the pairs have at least the threshold's similarity."""
    a, b = pairs
    signatures = minhashes(sets)
    agreed, alive = np.zeros(len(a), np.int64), np.arange(len(a))
    for i, enough in enumerate(least):
        part = signatures[:, i * STEP:(i + 1) * STEP]
        agreed = agreed + np.concatenate([np.count_nonzero(part[a[p]] == part[b[p]], axis=1)
                                          for p in np.array_split(alive, len(alive) // 50_000 + 1)])
        alive, agreed = alive[agreed >= enough], agreed[agreed >= enough]
    result = np.zeros(len(a), bool)
    if len(alive):
        common = _common(sets)[a[alive], b[alive]]
        sizes = np.array([len(s) for s in sets])
        result[alive] = common >= threshold * (sizes[a[alive]] + sizes[b[alive]] - common) - 1e-9
    return result


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    values, times = np.unique(np.concatenate(sets), return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.searchsorted(values[times > 1], np.concatenate(sets))
    shared = values[times > 1]
    held = np.zeros(len(column), bool) if not len(shared) else shared[np.minimum(column, len(shared) - 1)] == np.concatenate(sets)
    owner, column = owner[held], column[held]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(shared), 8192):
        low, high = np.searchsorted(column, (start, start + 8192))
        matrix = np.zeros((len(sets), min(8192, len(shared) - start)), np.float32)
        matrix[owner[low:high], column[low:high] - start] = 1
        common += matrix @ matrix.T
    return common


def _compare(threshold: float, tolerance: float):
    """Of each linked class ``a`` in a unit: ``b``, one class for all it is connected to there, and the documents it is linked to."""
    least = least_matches(threshold, tolerance)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "unit"):
            rows = table.to_pydict()
            units = np.array(rows["unit"])
            out = []
            for start, stop in zip(starts := np.flatnonzero(np.diff(units, prepend=units[0] - 1)), [*starts[1:], len(units)]):
                sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"][start:stop]]
                side, copies, name = (np.array(rows[c][start:stop]) for c in ("side", "copies", "class"))
                a, b = np.triu_indices(len(sets), 1)
                # A unit of two blocks compares one with the other; each block is also a unit of its own.
                other = (side[a] != side[b]) | (side[a] == 0)
                a, b = a[other], b[other]
                linked = similar(sets, (a, b), threshold, least)
                a, b = a[linked], b[linked]
                links = np.bincount(a, copies[b], len(sets)) + np.bincount(b, copies[a], len(sets))
                root = connected(len(sets), a, b)
                out += [(int(name[i]), int(name[root[i]]), int(links[i])) for i in np.flatnonzero(links)]
            if out:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b", "links"])

    return compare


def connected(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first of the items that each one is connected to by the pairs."""
    root = np.arange(count)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each text's shingles, and a hash for each band of its MinHash values."""
    for batch in batches:
        texts = encoded(batch)
        digests, bands = [], []
        while sets := [shingles(text) for text in islice(texts, 64)]:
            digests += [xxh3_128_digest(s.tobytes()) for s in sets]
            values = minhashes(sets).astype(np.uint64).reshape(len(sets), BANDS, ROWS)
            keys = np.stack([rolling(np.append(row, np.uint64(band)), ROWS + 1)[0] for band in range(BANDS) for row in values[:, band]])
            bands.append(keys.reshape(BANDS, len(sets)).T.view(np.int64))
        flat = pa.array(np.concatenate(bands).ravel() if bands else np.empty(0, np.int64))
        yield pa.record_batch([batch.column("id"), batch.column("twin"), pa.array(digests, pa.binary()),
                               pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), flat)],
                              ["id", "twin", "digest", "bands"])


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingles(text).tobytes() for text in encoded(batch)], pa.binary())
        yield from pa.Table.from_batches([batch]).drop_columns(["text"]).append_column("shingles", sets).to_batches()


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row per document: ``doc_id``, ``twin``, ``class_id`` and ``n_links``.

    Documents are linked when their distinct five-word shingles have a Jaccard
    similarity of ``threshold`` or more. ``n_links`` counts the other documents
    that one is linked to, ``class_id`` is the smallest id that links lead to,
    and ``first`` marks one document of each class, which has that id.
    Words are what white space separates, unchanged. A text of fewer than five
    words is one shingle; texts without words, null ones too, equal each other.
    Rows that repeat in full count as copies.

    Links between classes of equal documents are found with a probability above
    0.9999 at a similarity of 0.8, and higher above it; equal documents always.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = keyed(docs)
    sketches = rows.mapInArrow(_sketch, "id long, twin binary, digest binary, bands array<long>").checkpoint()
    classes = sketches.groupBy("digest").agg(F.min(F.struct("id", "twin")).alias("one"), F.count("*").alias("copies"),
                                             F.first("bands").alias("bands")).withColumn("class", F.monotonically_increasing_id()).checkpoint()

    # Classes that share a band are linked to the first of them.
    banded = classes.select("class", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("class").alias("b"), F.count("*").alias("size")).where("size > 1").select("band", "b")
    groups = components(banded.join(firsts, "band").select(F.col("class").alias("a"), "b"))

    # Large groups are cut into blocks.
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = groups.join(sizes, "root").join(classes.withColumnRenamed("class", "node"), "node").select(
        F.col("node").alias("class"), "root", "blocks", "copies", "one.id", "one.twin",
        F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("node"), "blocks")).otherwise(0).alias("block"))
    texts = rows.join(members, ["id", "twin"]).dropDuplicates(["class"]).select("class", "root", "blocks", "copies", "block", "text")
    sets = texts.mapInArrow(_with_shingles, "class long, root long, blocks long, copies long, block long, shingles binary").checkpoint()

    # Most links of a large group follow from distances to a few centres. What these leave open is compared block by block.
    proven, left = settle(sets.where("blocks > 1"), threshold, BLOCK)
    small = sets.where("blocks = 1").select("class", "copies", "shingles", F.xxhash64("root").alias("unit"), F.lit(0).alias("side"))
    large = left.join(sets.select("class", "root", "copies", "shingles"), "class").select(
        "class", "root", "copies", "shingles", "page", F.explode("others").alias("other")).select(
        "class", "copies", "shingles", F.xxhash64("root", F.least("page", "other"), F.greatest("page", "other")).alias("unit"),
        F.signum(F.col("page") - F.col("other")).cast("int").alias("side"))
    units = small.unionByName(large)
    links = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        _compare(threshold, tolerance), "a long, b long, links long").unionByName(proven).checkpoint()

    # Back from classes of equal documents to documents.
    roots = components(links.select("a", "b"))
    found = classes.join(links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links")), "class", "left").join(
        roots.withColumnRenamed("node", "class"), "class", "left").select(
        "digest", "one", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "class").alias("root"))
    heads = found.groupBy("root").agg(F.min("one").alias("head"))
    return sketches.select("id", "twin", "digest").join(found.join(heads, "root"), "digest").select(
        given_id().alias("doc_id"), "twin", given_id("head.id").alias("class_id"), (F.col("links") + F.col("copies") - 1).alias("n_links"),
        (F.struct("id", "twin") == F.col("head")).alias("first"))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id, with all its columns."""
    kept = near_duplicates(docs).where("first").select(F.col("doc_id").alias("_kept_id"), F.col("twin").alias("_kept_twin")).distinct()
    key = f"text_key_{uuid4().hex}"  # no column of the documents has this name
    marked = docs.withColumn(key, text_key(docs["text"]))
    same = marked["doc_id"].eqNullSafe(kept["_kept_id"]) & (marked[key] == kept["_kept_twin"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
