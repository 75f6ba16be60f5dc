"""Raw feed readers.

A dataset root holds one Parquet file (or folder) per feed, named
``<feed>.parquet``. Reads use the declared schemas in ``chainlake.schemas``
so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.schemas import FEEDS


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one feed with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(root, name))


def stream_feed(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one feed folder (new files are new deliveries)."""
    reader = spark.readStream.schema(FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class Feeds:
    """Lazy access to the feeds of one dataset root: ``Feeds(spark, root).tx_feed``.

    ``frames`` replaces named feeds with given DataFrames (a filtered or
    streamed subset of deliveries, for instance)."""

    def __init__(self, spark: SparkSession, root: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.frames = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("frames", "spark", "root"):
            raise AttributeError(name)
        if name in self.frames:
            return self.frames[name]
        if name in FEEDS:
            return read_feed(self.spark, self.root, name)
        raise AttributeError(name)
