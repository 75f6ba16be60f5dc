"""Whitened embeddings: leading principal components, scaled to unit variance.

The components are eigenvectors of the covariance, which is never formed. The
Jacobi-Davidson method asks only for its products with a few vectors, and each
such product is one pass of tasks over the centred embeddings. What is held on
the driver are vectors of the embeddings' length, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Product = Callable[[np.ndarray], np.ndarray]

_LIMIT = 2.0**45  # larger entries are no measurements, and sums of their squares would not be exact
_BLOCK = 1 << 19  # entries in a block
_MOST_PARTS = 256  # partial sums that are added on the driver


def _units(entries: np.ndarray) -> np.ndarray:
    return np.floor(1024 * entries) + 100_000


def write_blocks(vectors: DataFrame, path: str, column: str = "embedding") -> None:
    """Write usable vectors as blocks of whole numbers, with each block's sums.

    An entry c becomes floor(1024 c) + 100,000. Null vectors and those with a
    null, non-finite or huge (3e10) entry are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            entries = lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes[sizes > 0]).tolist():
                which = np.flatnonzero(sizes == size)
                for rows in np.array_split(which, len(which) * size // _BLOCK + 1):
                    with np.errstate(invalid="ignore", over="ignore"):
                        x = _units(entries[starts[rows][:, None] + np.arange(size)].astype(np.float64))
                        usable = (np.abs(x) < _LIMIT).all(axis=1)
                    if usable.any():
                        yield block(batch.column("id").take(pa.array(rows[usable])), x[usable].astype(np.int64))

    def block(ids: pa.Array, x: np.ndarray) -> pa.RecordBatch:
        narrow = x.astype(np.int32)
        exact = x if np.abs(x).max() < 2**20 else x.astype(object)
        row = {"size": x.shape[1], "ids": ids.to_pylist(), "x": (narrow if (narrow == x).all() else x).tobytes(),
               "sums": x.sum(axis=0).tolist(), "squares": str(int((exact * exact).sum())), "lowest": int(x.min()), "highest": int(x.max())}
        return pa.RecordBatch.from_pylist([row], pa.schema([("size", pa.int32()), ("ids", pa.list_(pa.int64())), ("x", pa.binary()),
                                                            ("sums", pa.list_(pa.int64())), ("squares", pa.string()), ("lowest", pa.int64()), ("highest", pa.int64())]))

    vectors.select(vectors["vec_id"].cast("long").alias("id"), vectors[column].alias("vector")).mapInArrow(
        pack, "size int, ids array<long>, x binary, sums array<long>, squares string, lowest long, highest long").write.parquet(path)


def _rows(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of each block."""
    for ids, data in zip(batch.column("ids"), batch.column("x")):
        kind = np.int32 if len(data.as_py()) == 4 * size * len(ids) else np.int64
        yield ids.values, np.frombuffer(data.as_buffer(), kind).reshape(-1, size)


def _total(parts: DataFrame, count: int) -> np.ndarray:
    """The sum of partial results, one from each of ``count`` tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(part) for batch in batches for part in batch.column("part").to_pylist())
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([total.tobytes()])], ["part"])

    while count > _MOST_PARTS:
        count = int(np.ceil(np.sqrt(count)))
        parts = parts.repartition(count).mapInArrow(add, "part binary")
    return sum(np.frombuffer(row["part"]) for row in parts.collect())


def covariance_product(blocks: DataFrame, n: int, mean: np.ndarray) -> Product:
    """Products of the blocks' covariance with the columns of a matrix."""
    size, tasks = len(mean), blocks.rdd.getNumPartitions()

    def product(matrix: np.ndarray) -> np.ndarray:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(matrix)
            for batch in batches:
                for _, x in _rows(batch, size):
                    centred = x - mean
                    total += centred.T @ (centred @ matrix)
            yield pa.record_batch([pa.array([total.tobytes()])], ["part"])

        return _total(blocks.select("ids", "x").mapInArrow(work, "part binary"), tasks).reshape(matrix.shape) / n

    return product


def _minres(product: Product, known: np.ndarray, shifts: np.ndarray, wanted: np.ndarray, steps: int) -> np.ndarray:
    """Roughly solve (V - shift) t = wanted, orthogonal to ``known``, for each shift and column; all share their products."""
    def projected(y: np.ndarray) -> np.ndarray:
        return y - known @ (known.T @ y)

    wanted = projected(wanted)
    rest = np.linalg.norm(wanted, axis=0)
    basis, before = wanted / np.where(rest > 0, rest, 1), np.zeros_like(wanted)
    solution, way, way_before = np.zeros_like(wanted), np.zeros_like(wanted), np.zeros_like(wanted)
    cos = cos_before = np.ones_like(shifts)
    sin = sin_before = beta = np.zeros_like(shifts)
    for _ in range(steps):
        y = projected(product(basis) - basis * shifts)
        alpha = (basis * y).sum(axis=0)
        y -= alpha * basis + beta * before
        beta_next = np.linalg.norm(y, axis=0)
        # One more column of the tridiagonal matrix, brought to triangular form by rotations.
        turned = cos * alpha - cos_before * sin * beta
        diagonal = np.hypot(turned, beta_next)
        diagonal = np.where(diagonal > 0, diagonal, 1)
        above, corner = sin * alpha + cos_before * cos * beta, sin_before * beta
        cos_before, cos, sin_before, sin = cos, turned / diagonal, sin, beta_next / diagonal
        way_before, way = way, (basis - corner * way_before - above * way) / diagonal
        solution += cos * rest * way
        rest = -sin * rest
        before, basis, beta = basis, y / np.where(beta_next > 0, beta_next, 1), beta_next
    return solution


def leading_eigenvectors(product: Product, size: int, count: int, steps: int = 2, rounds: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their unit eigenvectors, from its products alone.

    Every round takes the best vectors of the subspace, locks those whose
    residual is down to rounding errors, and widens the subspace by rough
    solutions of the others' correction equations. Few inner ``steps`` do
    best, since all directions found stay in the subspace.
    """
    count = min(count, size)
    random = np.random.Generator(np.random.PCG64(1))
    space = np.linalg.qr(random.standard_normal((size, min(size, 2 * count))))[0]
    image = product(space)
    locked, values = np.empty((size, 0)), np.empty(0)
    for _ in range(rounds):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        left = count - len(values)
        residuals = image[:, :left] - space[:, :left] * ritz[:left]
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= 16 * np.sqrt(size) * np.finfo(float).eps * max([*values, ritz[0]])
        done = left if space.shape[1] + locked.shape[1] == size else int(np.cumprod(exact).sum())
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if done == left:
            return values, locked
        # Beyond ten times the wanted vectors, start again from the best ones.
        kept = slice(done, None if space.shape[1] < 10 * count else done + 3 * count)
        space, image, ritz = space[:, kept], image[:, kept], ritz[kept]
        open_ = np.flatnonzero(~exact[done:])
        new = _minres(product, np.hstack([locked, space[:, :left - done]]), ritz[open_], -residuals[:, done:][:, open_], steps)
        new = new[:, :size - space.shape[1] - locked.shape[1]]
        for _ in range(3):
            new -= locked @ (locked.T @ new)
            new -= space @ (space.T @ new)
            new = np.linalg.qr(new)[0]
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"{count - len(values)} components did not settle in {rounds} rounds")


_RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def whiten(blocks: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of the vectors that ``write_blocks`` wrote.

    One row per vector and component, numbered from 1 by falling variance:
    ``n`` (vectors), ``deviation`` (exact sum over dimensions of (n x - sum)^2),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity at
    most). All vectors must have one length: if not, those of the commonest
    length count (of two, the longer). Components without variance are left
    out, so equal vectors, or a single one, give no rows.
    """
    sizes = blocks.groupBy("size").agg(F.sum(F.size("ids")).alias("n"), F.sum(F.col("squares").cast("decimal(38,0)")).alias("squares"),
                                       F.max("highest").alias("highest"), F.min("lowest").alias("lowest")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return blocks.sparkSession.createDataFrame([], _RESULT)
    size, n = sizes["size"], sizes["n"]
    blocks = blocks.where(F.col("size") == size)
    sums = [row["total"] for row in blocks.select(F.posexplode("sums").alias("place", "part")).groupBy("place").agg(
        F.sum("part").alias("total")).orderBy("place").collect()]
    mean = np.array([total / n for total in sums])
    trace = (n * int(sizes["squares"]) - sum(total * total for total in sums)) / n**2

    product = covariance_product(blocks, n, mean)
    values, vectors = leading_eigenvectors(product, size, components) if trace else (np.empty(0), np.empty((size, 0)))
    varied = values > 1e-12 * trace
    values, vectors = values[varied], vectors[:, varied]
    if not len(values):
        return blocks.sparkSession.createDataFrame([], _RESULT)
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    # Whether sums of squares fit 64 bits; if not, Python's own numbers hold them.
    fits = size * (n * (sizes["highest"] - sizes["lowest"]))**2 < 2**63 and n * max(abs(sizes["highest"]), abs(sizes["lowest"])) < 2**63

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            for ids, x in _rows(batch, size):
                away = n * x.astype(np.int64 if fits else object) - np.array(sums, np.int64 if fits else object)
                deviation = pa.array(map(str, (away * away).sum(axis=1).tolist())).cast(pa.decimal128(38, 0))
                rows = np.repeat(np.arange(len(x)), count)
                components = np.tile(np.arange(count), len(x))
                yield pa.record_batch(
                    [ids.take(pa.array(rows)), pa.array(components + 1, pa.int32()), pa.array(np.full(len(rows), n)), deviation.take(pa.array(rows)),
                     pa.array(((x - mean) @ scaled).ravel()), pa.array((values / trace)[components]), pa.array(np.full(len(rows), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("ids", "x").mapInArrow(project, _RESULT)
