"""Links within a large group of similar sets, most of them without a comparison.

The Jaccard distance obeys the triangle inequality. So each member of a group is
compared with a few centres only: two members that are both near a centre are
linked, and two whose distances differ much are not. Members are put into cells
of about the same distance to the same centre, and cells are decided on as a
whole. Pairs of cells that distances don't settle are left to be compared.

Centres may be any sets: bad ones cost comparisons, never links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.text import grouped

RINGS = 50  # distances are rounded up to 1/50
CENTERS = 8  # at most, in one group
DRAWN = 64  # members, about, that centres are made from
PARTS = 1 << 24  # parts of a cell, at most


def ring(a: np.ndarray, b: np.ndarray) -> int:
    """The Jaccard distance of two sorted sets, in rings."""
    if len(a) > len(b):
        a, b = b, a
    common = 0
    if len(a):
        common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return int(np.ceil((1 - common / max(len(a) + len(b) - common, 1)) * RINGS - 1e-9))


def find_centers(sets: list[np.ndarray], most: int) -> list[np.ndarray]:
    """Sets that many of the given ones are near to: what most members of a cluster hold."""
    centers: list[np.ndarray] = []
    while sets and len(centers) < most:
        near = [s for s in sets if ring(sets[0], s) <= RINGS // 2]
        values, times = np.unique(np.concatenate(near), return_counts=True)
        centers.append(values[2 * times > len(near)])
        sets = [s for s in sets[1:] if ring(centers[-1], s) > RINGS // 5]
    return centers


def _centers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in grouped(batches, "root"):
        roots = table.column("root").to_numpy()
        starts = np.flatnonzero(np.diff(roots, prepend=roots[0] - 1))
        for start, stop in zip(starts, [*starts[1:], len(roots)]):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")[start:stop]]
            blocks = table.column("blocks")[start].as_py()
            centers = find_centers(sets, min(CENTERS, 1 + blocks // 4))
            yield pa.record_batch([
                pa.array([roots[start]] * len(centers), pa.int64()), pa.array([blocks] * len(centers), pa.int64()),
                pa.array(range(len(centers)), pa.int32()), pa.array([c.tobytes() for c in centers], pa.binary()),
                pa.array([[ring(a, b) for b in centers] for a in centers], pa.list_(pa.int32()))],
                ["root", "blocks", "center", "shingles", "apart"])


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest centre of each member, and how far it is. Rows with a centre's number are centres."""
    for table in grouped(batches, "unit"):
        units, numbers = (table.column(c).to_numpy() for c in ("unit", "center"))
        centers, unit, found = {}, None, []
        for i in np.lexsort((-numbers, units)):
            if units[i] != unit:
                centers, unit = {}, units[i]
            members = np.frombuffer(table.column("shingles")[i].as_buffer(), np.uint64)
            if numbers[i] >= 0:
                centers[int(numbers[i])] = members
            else:
                found.append((i, *min(((ring(c, members), n) for n, c in centers.items()), default=(RINGS, 0))))
        if found:
            rows, rings, nearest = zip(*found)
            kept = table.select(["class", "root", "blocks", "block", "copies"]).take(pa.array(rows))
            yield from kept.append_column("center", pa.array(nearest, pa.int32())).append_column(
                "ring", pa.array(rings, pa.int32())).combine_chunks().to_batches()


def settle(sets: DataFrame, threshold: float, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Links that distances to centres prove, and the comparisons that are left.

    ``sets`` has a row for each member: ``class``, its group's ``root`` and number
    of ``blocks``, its ``block``, how many ``copies`` it stands for, and its sorted
    ``shingles``. The first result has links of ``a``: ``b``, one member that it is
    linked to, and the number of ``links``. The second has the ``page`` of
    about ``block_size`` members that a ``class`` is in, and each ``other``
    page that this one must be compared with.
    """
    limit = (1 - threshold) * RINGS + 1e-6
    drawn = sets.where(F.pmod(F.xxhash64("class", F.lit("drawn")), F.ceil(F.col("blocks") * block_size / DRAWN)) == 0)
    centers = drawn.select("root", "blocks", "shingles").repartition("root").sortWithinPartitions("root").mapInArrow(
        _centers, "root long, blocks long, center int, shingles binary, apart array<int>").checkpoint()

    # Every block of a group gets its own copy of the centres, so no task meets a whole group.
    unit = F.xxhash64("root", "block").alias("unit")
    columns = ["class", "root", "blocks", "block", "copies", "center", "shingles"]
    copied = centers.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    both = sets.withColumn("center", F.lit(-1)).select(*columns, unit).unionByName(
        copied.withColumn("class", F.lit(-1).cast("long")).withColumn("copies", F.lit(0).cast("long")).select(*columns, unit))
    placed = both.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        _place, "class long, root long, blocks long, block long, copies long, center int, ring int").checkpoint()

    # Neighbouring rings with few members share a cell. Those within half the limit all link to each other.
    rings = placed.groupBy("root", "center", "ring").agg(
        F.count("*").alias("n"), F.sum("copies").alias("copies"), F.min("class").alias("one"), F.first("blocks").alias("blocks"))
    core = (2 * F.col("ring") <= limit).alias("core")
    before = Window.partitionBy("root", "center", core).orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
    cells = rings.withColumn("run", F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / block_size)).groupBy(
        "root", "center", core, "run").agg(
        F.min("ring").alias("low"), F.max("ring").alias("high"), F.ceil(F.sum("n") / block_size).alias("parts"),
        F.sum("copies").alias("copies"), F.min("one").alias("one"), F.first("blocks").alias("blocks"), F.collect_list("ring").alias("rings")) \
        .join(centers.select("root", "center", "apart"), ["root", "center"], "left") \
        .withColumn("cell", F.col("center") * (RINGS + 1) + F.col("low")).checkpoint()

    x, y = cells.alias("x"), cells.alias("y")
    same = F.col("x.center") == F.col("y.center")
    reach = F.col("x.high") + F.col("y.high")
    apart = F.when(same, 0).otherwise(F.get("x.apart", F.col("y.center")))
    least = F.when(same, F.greatest(F.col("x.low") - F.col("y.high"), F.col("y.low") - F.col("x.high")) - 1).otherwise(apart - 1 - reach)
    pairs = x.join(y, F.col("x.root") == F.col("y.root")).withColumn("linked", apart + reach <= limit).where(F.col("linked") | (least <= limit))
    plan = pairs.groupBy("x.root", "x.center", "x.cell").agg(
        F.first("x.rings").alias("rings"), F.first("x.parts").alias("parts"), F.first("x.blocks").alias("blocks"),
        F.sum(F.when(F.col("linked"), F.col("y.copies")).otherwise(0)).alias("near"),
        F.min(F.when(F.col("linked"), F.col("y.one"))).alias("one"),
        F.max(F.col("linked") & (F.col("x.cell") == F.col("y.cell"))).alias("own"),
        F.collect_list(F.when(~F.col("linked"), F.struct("y.cell", "y.parts"))).alias("open"))
    members = placed.drop("blocks").join(
        plan.withColumn("ring", F.explode("rings")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .drop("rings", "blocks"), ["root", "center", "ring", "block"])

    proven = members.select(F.col("class").alias("a"), F.col("one").alias("b"),
                            (F.col("near") - F.when(F.col("own"), F.col("copies")).otherwise(0)).alias("links")).where("links > 0")
    joined = pairs.where(F.col("linked") & (F.col("x.cell") < F.col("y.cell"))).select(
        F.col("x.one").alias("a"), F.col("y.one").alias("b"), F.lit(0).cast("long").alias("links"))
    pages = F.flatten(F.transform("open", lambda c: F.transform(
        F.sequence(F.lit(0).cast("long"), c["parts"] - 1), lambda part: c["cell"].cast("long") * PARTS + part)))
    left = members.where(F.size("open") > 0).select(
        "class", (F.col("cell").cast("long") * PARTS + F.pmod("block", "parts")).alias("page"), pages.alias("others"))
    return proven.unionByName(joined), left
