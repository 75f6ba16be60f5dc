"""Running a streaming query to the end of its input, exactly once.

Streaming jobs here write through ``foreachBatch``: each micro-batch writes
its own output folder ``<out>/batch_id=<n>`` with an overwrite, so a batch
that Spark replays after a failure rewrites the same folder instead of
adding rows twice. Progress lives in a checkpoint folder; a restart resumes
from it. ``trigger(availableNow=True)`` processes everything present and
stops, which is how a scheduler runs a stream as a periodic job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chainlake.operators.merge import latest_by_key
from chainlake.schemas import FEEDS
from chainlake.sources.feeds import feed_path
from chainlake.sources.store import is_folder

BATCH = "batch_id"


def read_feed_stream(spark: SparkSession, root: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed of a dataset root as a stream with its declared schema.

    A dataset root keeps each feed as ``<name>.parquet``: a folder of files,
    where each new file is new input, or a single file.
    """
    reader = spark.readStream.schema(FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = feed_path(root, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")


def run_available(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "update") -> None:
    """Process all available input through ``on_batch`` and stop."""
    query = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current result of an update-mode query: for each key, the row
    written by the latest micro-batch that updated it."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(full).parquet(out)
    latest = latest_by_key(rows, list(keys), [f.name for f in schema.fields if f.name not in keys],
                           order=BATCH)
    return latest.select(*[f.name for f in schema.fields])
