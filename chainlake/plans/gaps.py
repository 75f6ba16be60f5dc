"""Gap-search jobs over the header feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import gaps
from chainlake.session import scratch_path
from chainlake.sources.feeds import Feeds


def header_counts(spark: SparkSession, root: str) -> DataFrame:
    """Header keys with their delivery count as ``times_validated``.

    Gap search needs only the key and the count, so it reads two columns
    instead of building the full header index.
    """
    return Feeds(spark, root).header_feed.groupBy("block_number", "block_hash") \
        .agg(F.count(F.lit(1)).cast("int").alias("times_validated"))


def height_bounds(spark: SparkSession, root: str) -> DataFrame:
    return gaps.height_bounds(Feeds(spark, root).header_feed)


HEIGHT_BOUNDS_SQL = """
SELECT min(block_number) AS first_height, max(block_number) AS last_height FROM header_feed
"""


def under_validated(spark: SparkSession, root: str, level: int = 2) -> DataFrame:
    return gaps.under_validated(header_counts(spark, root), level)


UNDER_VALIDATED_SQL = """
SELECT DISTINCT block_number FROM (
  SELECT block_number, block_hash, count(*) AS n FROM header_feed GROUP BY 1, 2) WHERE n < 2
"""


def missing_ranges(spark: SparkSession, root: str) -> DataFrame:
    return gaps.missing_ranges(Feeds(spark, root).header_feed)


MISSING_RANGES_SQL = """
WITH h AS (SELECT DISTINCT block_number AS n FROM header_feed),
l AS (SELECT n, lead(n) OVER (ORDER BY n) AS nx FROM h)
SELECT n + 1 AS start_height, nx - 1 AS stop_height FROM l WHERE nx > n + 1
"""


def heights_to_ranges(spark: SparkSession, root: str, level: int = 2) -> DataFrame:
    return gaps.heights_to_ranges(under_validated(spark, root, level))


HEIGHTS_TO_RANGES_SQL = """
WITH u AS (""" + UNDER_VALIDATED_SQL + """),
g AS (SELECT block_number AS n, block_number - row_number() OVER (ORDER BY block_number) AS k FROM u)
SELECT min(n) AS start_height, max(n) AS stop_height FROM g GROUP BY k
"""


def find_gaps(spark: SparkSession, root: str, level: int = 1) -> DataFrame:
    return gaps.find_gaps(header_counts(spark, root), level)


FIND_GAPS_SQL = """
WITH h AS (SELECT block_number, block_hash, count(*) AS n FROM header_feed GROUP BY 1, 2),
d AS (SELECT DISTINCT block_number AS n FROM h),
l AS (SELECT n, lead(n) OVER (ORDER BY n) AS nx FROM d),
u AS (SELECT DISTINCT block_number AS n FROM h WHERE n < 1),
g AS (SELECT n, n - row_number() OVER (ORDER BY n) AS k FROM u)
SELECT 'leading' AS reason, 0::BIGINT AS start_height, min(n) - 1 AS stop_height FROM d HAVING min(n) > 0
UNION ALL SELECT 'missing', n + 1, nx - 1 FROM l WHERE nx > n + 1
UNION ALL SELECT 'validation', min(n), max(n) FROM g GROUP BY k
"""


def bin_ranges(spark: SparkSession, root: str, size: int = 100, rejects: str | None = None) -> DataFrame:
    """Bins of ``size`` heights for each resync request. Requests that start
    above their stop go to ``rejects``, by default a fresh folder."""
    req = Feeds(spark, root).resync_requests
    gaps.reversed_ranges(req).write.mode("overwrite").parquet(rejects or scratch_path(spark, "range-rejects"))
    return gaps.bin_ranges(req, size).select("request_id", "bin_start", "bin_stop")


BIN_RANGES_SQL = """
SELECT request_id, start_height + k * 100 AS bin_start,
       least(start_height + k * 100 + 99, stop_height) AS bin_stop
FROM resync_requests,
     LATERAL (SELECT unnest(range(0, (stop_height - start_height) // 100 + 1)) AS k)
WHERE start_height <= stop_height
"""


def backfill_bins(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """Every gap at level 1 split into bins of ``size`` from its own start."""
    g = find_gaps(spark, root, 1).withColumnRenamed("start_height", "gap_start")
    bins = gaps.bin_ranges(g, size, start="gap_start")
    return bins.select("reason", "gap_start", "bin_start", "bin_stop")


BACKFILL_BINS_SQL = """
WITH g AS (""" + FIND_GAPS_SQL + """)
SELECT reason, start_height AS gap_start, start_height + k * 100 AS bin_start,
       least(start_height + k * 100 + 99, stop_height) AS bin_stop
FROM g, LATERAL (SELECT unnest(range(0, (stop_height - start_height) // 100 + 1)) AS k)
"""
