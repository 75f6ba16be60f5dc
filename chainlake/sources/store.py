"""Index tables as Parquet files under versions that are switched in one step.

A dataset folder holds many tables. Each row of an index table has its header's
``block_number``, and is stored by height bucket (``block_number div width``):

    <dataset>/<table>/version=<id>/bucket=<n>/*.parquet
    <dataset>/_versions/<number>.json

A version file lists, for every table, the folders and buckets that belong to
it. A job writes new folders beside the old ones, where no reader sees them,
and then adds one version file, which makes all of its changes to all tables
visible together. So a job that stops halfway has changed nothing. Two jobs that
started from the same version can't both add the next one: the second fails
with ``ConcurrentChange`` and has to be run again.

Only buckets that a job touches are read and written. A bucket without rows is
in no list. Replaced files stay, so that running reads can finish;
``replaced_folders`` tells which ones no version needs any longer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDTH = 100_000
BUCKET = "bucket"

# Sort key of each index table inside its bucket files (row-group min/max
# statistics then prune point lookups on these columns).
TABLE_KEYS: dict[str, list[str]] = {
    "headers": ["block_number", "block_hash"],
    "uncles": ["block_number", "block_hash", "uncle_hash"],
    "transactions": ["block_number", "block_hash", "tx_hash"],
    "receipts": ["block_number", "block_hash", "tx_hash"],
    "logs": ["block_number", "block_hash", "log_index"],
    "state": ["block_number", "block_hash", "state_path"],
    "accounts": ["block_number", "block_hash", "state_path"],
    "storage": ["block_number", "block_hash", "state_path", "storage_path"],
    "blobs": ["blob_key"],
    "names": ["leaf_key"],
    "references": ["blob_key"],
    "terms": ["term"],
}
HASH_BUCKETS = 64


class ConcurrentChange(RuntimeError):
    """Another job changed the dataset since this one started."""


def bucket_of(height, width: int = WIDTH) -> Column:
    col = F.col(height) if isinstance(height, str) else height
    return F.floor(col / F.lit(width)).cast("long")


def hash_bucket(key: str) -> Column:
    """The bucket of a row in a table without heights: a hash of its key spreads rows evenly."""
    return F.pmod(F.xxhash64(key), F.lit(HASH_BUCKETS)).cast("long")


# ------------------------------------------------------------------ files

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _folders(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column that have a folder under a path (a listing, no job)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return [name.split("=", 1)[1] for name in names if name.startswith(f"{column}=")]


def bucket_folders(spark: SparkSession, path: str) -> set[int]:
    return set(map(int, _folders(spark, path, BUCKET)))


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def _create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with all of its text at once; False if there is one already."""
    fs, hpath = _fs_path(spark, path)
    fs, draft = _fs_path(spark, f"{hpath.getParent()}/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    sc = spark.sparkContext
    files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    no_options = sc._gateway.new_array(getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(draft, fs.makeQualified(hpath), no_options)  # fails if the file exists
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in str(error.java_exception.getClass()):
            return False
        raise
    return True


# ------------------------------------------------------------------ versions

def table_path(dataset: str, name: str) -> str:
    return f"{dataset.rstrip('/')}/{name}"


def _version_file(dataset: str, number: int) -> str:
    return f"{dataset.rstrip('/')}/_versions/{number:012}.json"


def _latest(spark: SparkSession, dataset: str) -> int:
    """Number of the newest version; 0 without any. Numbers have no holes, so few files are looked for."""
    high = 1
    while path_exists(spark, _version_file(dataset, high)):
        high *= 2
    low = high // 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if path_exists(spark, _version_file(dataset, middle)) else (low, middle)
    return low


class Tables:
    """The tables of a dataset as of one version, with the changes made through this object.

    Nobody else sees the changes before ``commit``. ``batch`` is the last
    micro-batch that a stream has applied to the dataset.
    """

    def __init__(self, spark: SparkSession, dataset: str, width: int | None = None):
        self.spark, self.dataset = spark, dataset
        self.number = _latest(spark, dataset)
        version = json.loads(_read_text(spark, _version_file(dataset, self.number))) if self.number else {}
        self.width: int = version.get("width") or width or WIDTH
        self.batch: int | None = version.get("batch")
        # For each table its schema and, by folder, the buckets that count and how many were written.
        self.tables: dict[str, dict] = version.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def buckets(self, name: str) -> set[int]:
        folders = self.tables[name]["folders"].values() if name in self else ()
        return {bucket for folder in folders for bucket in folder["buckets"]}

    def read(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """A table with its ``bucket`` column, or only the listed buckets of it; no other file is opened."""
        schema, base = T.StructType.fromJson(self.tables[name]["schema"]), table_path(self.dataset, name)
        wanted, paths = None if buckets is None else set(buckets), []
        for version, folder in self.tables[name]["folders"].items():
            mine = folder["buckets"] if wanted is None else [b for b in folder["buckets"] if b in wanted]
            path = f"{base}/version={version}"
            paths += [path] if len(mine) == folder["written"] else [f"{path}/{BUCKET}={b}" for b in mine]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames())

    def _store(self, name: str, rows: DataFrame, placed: bool = False) -> dict[str, dict]:
        """Write rows, which have their bucket, to a new folder. Each bucket is written
        by few tasks, and adaptive execution splits one that is too large for a task.
        Rows that are ``placed`` lie by height already, and are not shuffled again."""
        version = uuid.uuid4().hex
        path = f"{table_path(self.dataset, name)}/version={version}"
        (rows if placed else rows.hint("rebalance", BUCKET)).sortWithinPartitions(*TABLE_KEYS.get(name, ["block_number"])) \
            .write.partitionBy(BUCKET).parquet(path)
        buckets = sorted(bucket_folders(self.spark, path))
        return {version: {"buckets": buckets, "written": len(buckets)}} if buckets else {}

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows if BUCKET in rows.columns else rows.withColumn(BUCKET, bucket_of("block_number", self.width))

    def write(self, name: str, rows: DataFrame, placed: bool = False) -> None:
        """Replace a whole table."""
        rows = self._bucketed(rows)
        self.tables[name] = {"schema": json.loads(rows.schema.json()), "folders": self._store(name, rows, placed)}

    def replace(self, name: str, rows: DataFrame, buckets: Iterable[int], placed: bool = False) -> None:
        """Replace the listed buckets. ``rows`` are all that these will hold; buckets without rows end."""
        gone, table = set(buckets), self.tables[name]
        new = self._store(name, self._bucketed(rows).select(*[field["name"] for field in table["schema"]["fields"]]), placed)
        kept = {version: folder | {"buckets": [b for b in folder["buckets"] if b not in gone]}
                for version, folder in table["folders"].items()}
        self.tables[name] = table | {"folders": {v: folder for v, folder in kept.items() if folder["buckets"]} | new}

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table and leave what it has."""
        if name not in self:
            self.write(name, rows)
            return
        table = self.tables[name]
        new = self._store(name, self._bucketed(rows).select(*[field["name"] for field in table["schema"]["fields"]]))
        self.tables[name] = table | {"folders": table["folders"] | new}

    def commit(self) -> None:
        """Make all changes visible, or none if another job was faster."""
        version = {"width": self.width, "batch": self.batch, "tables": self.tables}
        if not _create_text(self.spark, _version_file(self.dataset, self.number + 1), json.dumps(version)):
            raise ConcurrentChange(f"{self.dataset} has changed since version {self.number}; run the job again")
        self.number += 1


@contextmanager
def change(spark: SparkSession, dataset: str, width: int | None = None) -> Iterator[Tables]:
    """Tables to change; the changes are committed together at the end, and dropped on an error."""
    tables = Tables(spark, dataset, width)
    yield tables
    tables.commit()


def replaced_folders(spark: SparkSession, dataset: str) -> list[str]:
    """Table folders that the newest version doesn't read. Once no job runs that started before it, they may be deleted."""
    tables, out = Tables(spark, dataset), []
    for name, table in tables.tables.items():
        for version in _folders(spark, table_path(dataset, name), "version"):
            path = f"{table_path(dataset, name)}/version={version}"
            live = set(table["folders"].get(version, {"buckets": []})["buckets"])
            out += [f"{path}/{BUCKET}={b}" for b in sorted(bucket_folders(spark, path) - live)] if live else [path]
    return sorted(out)


# ------------------------------------------------------------------ whole tables

def dataset_width(spark: SparkSession, dataset: str, width: int | None = None) -> int:
    """The height-bucket width of a dataset. The first call on a new dataset
    fixes it; later calls return it. A dataset that follows the chain head can
    have narrow buckets, so that each micro-batch rewrites few heights."""
    tables = Tables(spark, dataset, width)
    if not tables.number:
        tables.commit()
    return tables.width


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """The newest version of a table, with its ``bucket`` column."""
    return Tables(spark, dataset).read(name)


def write_table(df: DataFrame, dataset: str, name: str) -> None:
    """Write (replace) one table."""
    with change(df.sparkSession, dataset) as tables:
        tables.write(name, df)


# ------------------------------------------------------------------ buckets of rows

def overlapped(ranges: DataFrame, stored: set[int], width: int = WIDTH) -> DataFrame:
    """Inclusive ranges with ``start_height <= stop_height``, one row per stored bucket they overlap.

    A range may end far above the chain, so only the span of stored buckets is expanded.
    """
    if not stored:
        return ranges.where(F.lit(False)).withColumn(BUCKET, F.lit(0).cast("long"))
    first = F.greatest(bucket_of("start_height", width), F.lit(min(stored)))
    last = F.least(bucket_of("stop_height", width), F.lit(max(stored)))
    spans = F.when((F.col("start_height") <= F.col("stop_height")) & (first <= last), F.sequence(first, last))
    return ranges.withColumn(BUCKET, F.explode(spans)).where(F.col(BUCKET).isin(*stored))


def touched_buckets(ranges: DataFrame, stored: set[int], width: int = WIDTH) -> list[int]:
    """Stored buckets overlapped by ranges: a short list."""
    return sorted(row[BUCKET] for row in overlapped(ranges, stored, width).select(BUCKET).distinct().collect())


def buckets_of(rows: DataFrame, height: str = "block_number", width: int = WIDTH) -> list[int]:
    """Distinct height buckets of some rows, as a short list."""
    b = rows.select(bucket_of(height, width).alias(BUCKET)).distinct()
    return sorted(row[BUCKET] for row in b.collect())


def run_concurrently(tasks: Sequence[Callable[[], None]], workers: int = 8) -> None:
    """Run independent Spark actions from several driver threads, so their
    jobs share the cluster instead of queueing one after another."""
    if len(tasks) <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()
