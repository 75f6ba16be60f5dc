"""Fork-choice and removal-check jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import forks, removals
from chainlake.operators.merge import B, latest_by_key
from chainlake.plans import tables as t
from chainlake.plans.tables import Index


def header_children(spark: SparkSession, root: str) -> DataFrame:
    return forks.header_children(Index(spark, root).header_links)


HEADER_LINKS_SQL = "SELECT block_number, block_hash, parent_hash FROM (" + t.HEADER_LATEST_SQL + ")"

HEADER_CHILDREN_SQL = """
WITH h AS (""" + HEADER_LINKS_SQL + """)
SELECT p.block_number, p.block_hash, count(c.block_hash) > 0 AS has_child,
       CASE WHEN count(c.block_hash) > 0 THEN list_sort(list(c.block_hash) FILTER (WHERE c.block_hash IS NOT NULL)) END
         AS children
FROM h p LEFT JOIN h c ON c.parent_hash = p.block_hash AND c.block_number = p.block_number + 1
GROUP BY 1, 2
"""


def reach(spark: SparkSession, root: str) -> DataFrame:
    return forks.header_reach(Index(spark, root).header_links)


def canonical_headers(spark: SparkSession, root: str) -> DataFrame:
    return forks.canonical_headers(reach(spark, root))


# Brute force: the full descendant closure, then the greatest height per header.
REACH_SQL = """
WITH RECURSIVE h AS (""" + HEADER_LINKS_SQL + """),
e AS (SELECT p.block_number AS pn, p.block_hash AS ph, c.block_number AS cn, c.block_hash AS ch
      FROM h p JOIN h c ON c.parent_hash = p.block_hash AND c.block_number = p.block_number + 1),
d(an, ah, n, hh) AS (SELECT block_number, block_hash, block_number, block_hash FROM h
                     UNION SELECT d.an, d.ah, e.cn, e.ch FROM d JOIN e ON e.pn = d.n AND e.ph = d.hh),
r AS (SELECT an AS block_number, ah AS block_hash, max(n) AS reach FROM d GROUP BY 1, 2)
SELECT r.*, count(*) OVER (PARTITION BY block_number) AS headers FROM r
"""

CANONICAL_HEADERS_SQL = """
WITH r AS (""" + REACH_SQL + """)
SELECT block_number, block_hash, reach, headers::INT AS headers FROM r
QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY reach DESC, block_hash ASC) = 1
"""


def contested_heights(spark: SparkSession, root: str) -> DataFrame:
    r = reach(spark, root)
    return forks.contested_heights(r, forks.canonical_headers(r))


CONTESTED_HEIGHTS_SQL = """
WITH r AS (""" + REACH_SQL + """),
w AS (SELECT block_number, block_hash AS wh, reach AS wr FROM r
      QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY reach DESC, block_hash ASC) = 1)
SELECT r.block_number, r.block_hash, r.reach, r.block_hash = w.wh AS is_winner, w.wr - r.reach AS margin
FROM r JOIN w USING (block_number) WHERE r.headers >= 2
"""


def _probes(spark: SparkSession, root: str, target: str) -> DataFrame:
    return Index(spark, root).feeds.removal_probes.where(F.col("target") == target)


def was_state_removed(spark: SparkSession, root: str) -> DataFrame:
    idx = Index(spark, root)
    stones = removals.tombstones(idx.feeds.state_diffs, "state_path")
    return removals.removed_after(_probes(spark, root, "state"), stones, idx.header_keys)


def _removed_sql(target: str, stones: str) -> str:
    return """
WITH s AS (""" + stones + """),
u AS (SELECT DISTINCT block_hash, block_number AS upper FROM header_feed)
SELECT p.probe_id, coalesce(EXISTS (SELECT 1 FROM s WHERE s.path = p.path AND s.block_number > p.height
                                     AND s.block_number <= u.upper), false) AND u.upper IS NOT NULL AS removed
FROM removal_probes p LEFT JOIN u USING (block_hash) WHERE p.target = '""" + target + "'"


WAS_STATE_REMOVED_SQL = _removed_sql(
    "state", "SELECT state_path AS path, block_number FROM state_diffs WHERE node_type = 3")


def was_storage_removed(spark: SparkSession, root: str) -> DataFrame:
    idx = Index(spark, root)
    stones = removals.tombstones(idx.feeds.storage_diffs, "storage_path")
    return removals.removed_after(_probes(spark, root, "storage"), stones, idx.header_keys)


WAS_STORAGE_REMOVED_SQL = _removed_sql(
    "storage", "SELECT storage_path AS path, block_number FROM storage_diffs WHERE node_type = 3")


def state_removed_canonical(spark: SparkSession, root: str) -> DataFrame:
    """As ``was_state_removed``, counting only tombstones in canonical blocks."""
    idx = Index(spark, root)
    winners = canonical_headers(spark, root).select(*B)
    canon = idx.feeds.state_diffs.join(winners, B, "left_semi")
    stones = removals.tombstones(canon, "state_path")
    return removals.removed_after(_probes(spark, root, "state"), stones, idx.header_keys)


STATE_REMOVED_CANONICAL_SQL = _removed_sql("state", """
SELECT d.state_path AS path, d.block_number FROM state_diffs d
JOIN (""" + CANONICAL_HEADERS_SQL + """) w USING (block_number, block_hash) WHERE d.node_type = 3""")


def canonical_rewards(spark: SparkSession, root: str) -> DataFrame:
    """Rewards per lower-cased coinbase on the canonical chain, blocks and
    uncles together."""
    idx = Index(spark, root)
    winners = canonical_headers(spark, root).select(*B)
    coinbase = merge_latest_coinbase(idx)
    blocks = winners.join(idx.block_rewards.select(*B, "reward"), B).join(coinbase, B) \
        .groupBy(F.lower("coinbase").alias("coinbase")) \
        .agg(F.count(F.lit(1)).alias("blocks"), F.sum("reward").alias("block_reward"))
    uncles = idx.uncles.join(winners, B, "left_semi") \
        .groupBy(F.lower("uncle_coinbase").alias("coinbase")) \
        .agg(F.count(F.lit(1)).alias("uncles"), F.sum("reward").alias("uncle_reward"))
    wei = "decimal(38,0)"
    return blocks.join(uncles, "coinbase", "full_outer").select(
        "coinbase", F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"),
        F.coalesce("uncles", F.lit(0)).cast("long").alias("uncles"),
        F.coalesce("block_reward", F.lit(0)).cast(wei).alias("block_reward"),
        F.coalesce("uncle_reward", F.lit(0)).cast(wei).alias("uncle_reward"))


def merge_latest_coinbase(idx: Index) -> DataFrame:
    """Coinbase of each header's latest delivery."""
    return latest_by_key(idx.feeds.header_feed.select(*B, "seq", "coinbase"), B).select(*B, "coinbase")


CANONICAL_REWARDS_SQL = """
WITH w AS (""" + CANONICAL_HEADERS_SQL + """),
b AS (SELECT lower(h.coinbase) AS coinbase, count(*) AS blocks, sum(r.reward) AS block_reward
      FROM w JOIN (""" + t.BLOCK_REWARDS_SQL + """) r USING (block_number, block_hash)
      JOIN (""" + t.HEADER_LATEST_SQL + """) h USING (block_number, block_hash) GROUP BY 1),
u AS (SELECT lower(uncle_coinbase) AS coinbase, count(*) AS uncles, sum(reward) AS uncle_reward
      FROM (""" + t.UNCLE_INDEX_SQL + """) x SEMI JOIN w USING (block_number, block_hash) GROUP BY 1)
SELECT coalesce(b.coinbase, u.coinbase) AS coinbase, coalesce(blocks, 0) AS blocks, coalesce(uncles, 0) AS uncles,
       coalesce(block_reward, 0) AS block_reward, coalesce(uncle_reward, 0) AS uncle_reward
FROM b FULL OUTER JOIN u ON b.coinbase = u.coinbase
"""
