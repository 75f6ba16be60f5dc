"""Event-time views of the indexer's own measurements.

The indexer appends measurements (counters, a queue-length gauge and stage
durations) to a metrics table. These streaming jobs turn it into per-minute
rates, stage latencies and queue growth:

* tumbling one-minute windows on the measurement time ``ts``;
* a 20-minute watermark, so rows up to 20 minutes late still count in their
  own window while state for older windows is dropped;
* exact duplicate rows are removed within the watermark before aggregating;
* update output mode: every micro-batch emits the windows it changed, and
  the final answer is the latest emitted row per window and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.session import scratch_path
from chainlake.streaming.runner import latest_rows, read_feed_stream, run_available, write_batch

LATENESS = "20 minutes"
WINDOW = "1 minute"
COUNTER_SERIES = ["blocks", "transactions", "receipts"]
COMMIT_STAGE = "t_postgres_commit"
QUEUE_GAUGE = "len_payload_chan"


def deduplicated(metrics: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Measurements with exact duplicate rows removed, under a watermark."""
    return metrics.withWatermark("ts", lateness).dropDuplicates(["ts", "worker", "name", "value"])


def _window_start() -> Column:
    return F.window("ts", WINDOW).start.alias("window_start")


def ingest_rates(metrics: DataFrame) -> DataFrame:
    """Blocks, transactions, receipts and commits per second, per window.

    Counters add their values; commits count the commit-stage observations.
    Rows with a null value are ignored.
    """
    name = F.col("name")
    series = F.when(name.isin(*COUNTER_SERIES), name).when(name == COMMIT_STAGE, F.lit("commits"))
    amount = F.when(name == COMMIT_STAGE, F.lit(1.0)).otherwise(F.col("value"))
    rows = deduplicated(metrics).where(F.col("value").isNotNull()) \
        .select("ts", series.alias("series"), amount.alias("amount")).where(F.col("series").isNotNull())
    return rows.groupBy(F.window("ts", WINDOW).alias("w"), "series") \
        .agg((F.sum("amount") / 60.0).alias("rate")) \
        .select(F.col("w.start").alias("window_start"), "series", "rate")


def stage_latency(metrics: DataFrame) -> DataFrame:
    """Per window and stage: observations, mean and largest duration."""
    rows = deduplicated(metrics).where(F.col("name").startswith("t_") & F.col("value").isNotNull())
    return rows.groupBy(F.window("ts", WINDOW).alias("w"), F.col("name").alias("stage")).agg(
        F.count("value").alias("observations"), F.avg("value").alias("mean_seconds"),
        F.max("value").alias("max_seconds")) \
        .select(F.col("w.start").alias("window_start"), "stage", "observations", "mean_seconds", "max_seconds")


def backlog(metrics: DataFrame) -> DataFrame:
    """Per window and worker: queue length at the first and last instant and
    its growth; when several rows share an instant the largest value counts."""
    rows = deduplicated(metrics).where((F.col("name") == QUEUE_GAUGE) & F.col("value").isNotNull())
    first = F.min_by("value", F.struct(F.col("ts"), -F.col("value")))
    last = F.max_by("value", F.struct(F.col("ts"), F.col("value")))
    return rows.groupBy(F.window("ts", WINDOW).alias("w"), "worker") \
        .agg(first.alias("first_value"), last.alias("last_value")) \
        .select(F.col("w.start").alias("window_start"), "worker", "first_value", "last_value",
                (F.col("last_value") - F.col("first_value")).alias("growth"))


RATES_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                             T.StructField("series", T.StringType()), T.StructField("rate", T.DoubleType())])
LATENCY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                               T.StructField("stage", T.StringType()),
                               T.StructField("observations", T.LongType()),
                               T.StructField("mean_seconds", T.DoubleType()),
                               T.StructField("max_seconds", T.DoubleType())])
BACKLOG_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                               T.StructField("worker", T.StringType()),
                               T.StructField("first_value", T.DoubleType()),
                               T.StructField("last_value", T.DoubleType()),
                               T.StructField("growth", T.DoubleType())])


def run_metrics_view(spark: SparkSession, root: str, view, keys: list[str], schema: T.StructType,
                     label: str, out: str | None = None) -> DataFrame:
    """Run one metrics view over everything in ``root`` and return its result.

    ``out`` holds the per-batch updates and, beside it, the checkpoint; run
    again with the same ``out`` to resume where the last run stopped.
    """
    out = out or scratch_path(spark, label)
    stream = view(read_feed_stream(spark, root, "ingest_metrics"))
    run_available(stream, out + "-checkpoint", lambda df, bid: write_batch(df, out, bid))
    return latest_rows(spark, out, keys, schema)


def stream_ingest_rates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_metrics_view(spark, root, ingest_rates, ["window_start", "series"], RATES_SCHEMA, "rates", out)


def stream_stage_latency(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_metrics_view(spark, root, stage_latency, ["window_start", "stage"], LATENCY_SCHEMA,
                            "latency", out)


def stream_backlog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return run_metrics_view(spark, root, backlog, ["window_start", "worker"], BACKLOG_SCHEMA, "backlog", out)


_DEDUP = "(SELECT DISTINCT ts, worker, name, value FROM ingest_metrics WHERE value IS NOT NULL)"

STREAM_INGEST_RATES_SQL = """
SELECT time_bucket(INTERVAL 1 minute, ts::TIMESTAMP) AS window_start,
       CASE WHEN name = 't_postgres_commit' THEN 'commits' ELSE name END AS series,
       sum(CASE WHEN name = 't_postgres_commit' THEN 1.0 ELSE value END) / 60.0 AS rate
FROM """ + _DEDUP + """ WHERE name IN ('blocks', 'transactions', 'receipts', 't_postgres_commit')
GROUP BY 1, 2
"""

STREAM_STAGE_LATENCY_SQL = """
SELECT time_bucket(INTERVAL 1 minute, ts::TIMESTAMP) AS window_start, name AS stage,
       count(value) AS observations, avg(value) AS mean_seconds, max(value) AS max_seconds
FROM """ + _DEDUP + """ WHERE name LIKE 't\\_%' ESCAPE '\\' GROUP BY 1, 2
"""

STREAM_BACKLOG_SQL = """
SELECT window_start, worker, arg_min(value, (ts, -value)) AS first_value,
       arg_max(value, (ts, value)) AS last_value,
       arg_max(value, (ts, value)) - arg_min(value, (ts, -value)) AS growth
FROM (SELECT time_bucket(INTERVAL 1 minute, ts::TIMESTAMP) AS window_start, * FROM """ + _DEDUP + """)
WHERE name = 'len_payload_chan' GROUP BY 1, 2
"""
