"""Fill-in-the-middle training texts, cut from seekable compressed documents.

``store_frames`` writes each text once, as zstandard frames that can be read
alone, with the number of line feeds and characters before each. ``fill_in_middle``
then finds the places to cut from these numbers, opens only the frames in which
a cut lies, and takes all others over as they are. So every epoch can cut the
same table anew, with another seed, without handling the texts again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.text import encoded, given_id, keyed

Codec = Callable[[bytes], bytes]

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
_FRAMES = ["frames", "lines_before", "chars_before"]


def _chars(data: bytes) -> int:
    return len(data.decode())


def _cut(text: bytes, size: int) -> Iterator[bytes]:
    """Parts of ``size`` bytes at most, none of which ends within a character."""
    start = 0
    while start < len(text):
        end = min(start + size, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        yield text[start:end]
        start = end


def store_frames(docs: DataFrame, path: str, frame_bytes: int = 1 << 16) -> None:
    """Write every whole text to a table of compressed frames under ``path``.

    A row has the document's id, its number of lines (each with its line feed),
    whether one of the three marks stands in it, its frames, and the line feeds
    and characters before each frame and in all. A null text
    counts as empty and has no frames. Repeated rows are stored repeatedly.
    """
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            rows = []
            for text in encoded(batch):
                parts = list(_cut(text, frame_bytes))
                rows.append((text.count(b"\n") + (text[-1:] not in (b"", b"\n")), any(mark in text for mark in _MARKS), list(map(pack, parts)),
                             list(accumulate((part.count(b"\n") for part in parts), initial=0)), list(accumulate(map(_chars, parts), initial=0))))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.bool_(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.record_batch([batch.column("id"), *map(pa.array, columns, kinds)], ["id", "n", "marked", *_FRAMES])

    keyed(docs).select("id", "text").mapInArrow(
        compress, "id long, n long, marked boolean, frames array<binary>, lines_before array<long>, chars_before array<long>").select(
        given_id().alias("doc_id"), "n", "marked", *_FRAMES).write.option("compression", "none").parquet(path)


class _Document:
    """A stored text that opens a frame only when a cut lies in it."""

    def __init__(self, frames: list[bytes], lines_before: list[int], chars_before: list[int], pack: Codec, unpack: Codec):
        self.frames, self.lines_before, self.chars_before = frames, lines_before, chars_before
        self.pack, self.unpack = pack, unpack
        self.opened: dict[int, bytes] = {}

    def after(self, lines: int, total: int) -> tuple[int, int]:
        """Where the first ``lines`` lines end: a frame and a place in it."""
        if lines == total:
            return len(self.frames), 0
        if not lines:
            return 0, 0
        frame = bisect_left(self.lines_before, lines) - 1
        if frame not in self.opened:
            self.opened[frame] = self.unpack(self.frames[frame])
        place = 0
        for _ in range(lines - self.lines_before[frame]):
            place = self.opened[frame].index(b"\n", place) + 1
        return frame, place

    def section(self, start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
        """Frames of the text between two places."""
        (first, left), (last, right) = start, end
        if first == last:
            return [self.pack(self.opened[first][left:right])] if left < right else []
        head = [self.pack(self.opened[first][left:])] if left else [self.frames[first]]
        return head + self.frames[first + 1:last] + ([self.pack(self.opened[last][:right])] if right else [])

    def chars(self, place: tuple[int, int]) -> int:
        """Characters before a place."""
        frame, offset = place
        return self.chars_before[frame] + (_chars(self.opened[frame][:offset]) if offset else 0)


def fill_in_middle(stored: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cut stored documents at two random line ends and put the middle last.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``: frames that hold the new text, one after
    the other (``output_text`` reads them). Of all documents ``percent`` in a
    hundred are cut; of these, ``suffix_first`` in a hundred have the form
    ``spm`` (suffix, prefix, middle), the others ``psm``. All else is ``plain``
    and stays as it is: so do empty texts and those that hold a mark already.
    The seed and the id alone decide, so rows that share an id, or have none,
    draw the same numbers.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [draw % (F.col("n") + 1) for draw in drawn[:2]]
    form = F.when((F.col("n") == 0) | F.col("marked") | (drawn[2] % 100 >= percent), "plain").when(
        drawn[3] % 100 < suffix_first, "spm").otherwise("psm")

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, unpack = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress
        prefix_mark, suffix_mark, middle_mark = map(pack, _MARKS)
        for batch in batches:
            rows = []
            for row in batch.select(["n", "form", "low", "high", *_FRAMES]).to_pylist():
                if row["form"] == "plain":
                    rows.append((None, None, row["frames"]))
                    continue
                text = _Document(*(row[name] for name in _FRAMES), pack, unpack)
                low, high = text.after(row["low"], row["n"]), text.after(row["high"], row["n"])
                prefix = [prefix_mark, *text.section((0, 0), low)]
                suffix = [suffix_mark, *text.section(high, (len(text.frames), 0))]
                middle = [middle_mark, *text.section(low, high)]
                rows.append((text.chars(low), text.chars(high) - text.chars(low),
                             (suffix + prefix if row["form"] == "spm" else prefix + suffix) + middle))
            columns = map(pa.array, zip(*rows), [pa.int64(), pa.int64(), pa.list_(pa.binary())])
            yield pa.record_batch([*(batch.column(name) for name in ("doc_id", "n", "form")), *columns],
                                  ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return stored.select("doc_id", "n", form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"), *_FRAMES).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def restore(output: str, form: str) -> str:
    """The document that an output was made from."""
    if form == "plain":
        return output
    first, second = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
    head, _, rest = output.removeprefix(first).partition(second)
    tail, _, middle = rest.partition(MIDDLE)
    return tail + middle + head if form == "spm" else head + middle + tail


def output_text(output: Column | str) -> Column:
    """The text that a column of frames holds."""
    @F.arrow_udf("string")
    def read(frames: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        return pa.array([b"".join(map(unpack, row)).decode() for row in frames.to_pylist()], pa.string())

    return read(output)


def text_digests(output: Column | str, form: Column | str) -> Column:
    """SHA-256 of the output's text and of the document restored from it, as ``output`` and ``restored``."""
    @F.arrow_udf("output string, restored string")
    def digest(frames: pa.Array, forms: pa.Array) -> pa.Array:
        rows, unpack = [], zstandard.ZstdDecompressor().decompress
        for row, kind in zip(frames.to_pylist(), forms.to_pylist()):
            whole, parts = sha256(), []
            for part in map(unpack, row):
                whole.update(part)
                parts.append(part)
            rows.append({"output": whole.hexdigest(), "restored": sha256(restore(b"".join(parts).decode(), kind).encode()).hexdigest()})
        return pa.array(rows, pa.struct([("output", pa.string()), ("restored", pa.string())]))

    return digest(output, form)
