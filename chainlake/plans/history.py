"""What the canonical chain says about transactions, accounts and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import history
from chainlake.plans.forks import CANONICAL_HEADERS_SQL, canonical_headers
from chainlake.plans.tables import Index


def transaction_finality(spark: SparkSession, root: str) -> DataFrame:
    """For each transaction: included or orphaned, where, and how deep."""
    idx = Index(spark, root)
    top = idx.feeds.header_feed.agg(F.max("block_number")).scalar()
    return history.transaction_finality(idx.feeds.tx_feed, idx.header_keys, canonical_headers(spark, root), top)


TRANSACTION_FINALITY_SQL = """
WITH c AS (""" + CANONICAL_HEADERS_SQL + """),
p AS (SELECT DISTINCT tx_hash, block_number, block_hash FROM tx_feed
      WHERE (block_number, block_hash) IN (SELECT (block_number, block_hash) FROM header_feed)),
g AS (SELECT p.tx_hash, count(*) AS blocks, min(c.block_number) AS canonical_number,
             arg_min(c.block_hash, c.block_number) AS canonical_hash
      FROM p LEFT JOIN c USING (block_number, block_hash) GROUP BY 1)
SELECT tx_hash, CASE WHEN canonical_number IS NULL THEN 'orphaned' ELSE 'included' END AS status, blocks,
       canonical_number, canonical_hash,
       coalesce((SELECT max(block_number) FROM header_feed) - canonical_number + 1, 0) AS confirmations
FROM g
"""


def account_snapshot(spark: SparkSession, root: str, height: int | None = None) -> DataFrame:
    """All accounts as of a height, by default the highest stored one."""
    canonical = canonical_headers(spark, root)
    if height is not None:
        canonical = canonical.where(F.col("block_number") <= height)
    return history.account_snapshot(Index(spark, root).feeds.state_diffs, canonical)


ACCOUNT_SNAPSHOT_SQL = """
WITH c AS (""" + CANONICAL_HEADERS_SQL + """),
s AS (SELECT d.* FROM state_diffs d JOIN c USING (block_number, block_hash)),
l AS (SELECT * FROM s WHERE node_type = 2 AND leaf_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY leaf_key ORDER BY block_number DESC, seq DESC,
        octet_length(state_path) DESC, nonce DESC NULLS LAST, balance DESC NULLS LAST, storage_root DESC NULLS LAST) = 1)
SELECT leaf_key, block_number, balance, nonce, storage_root, code_hash FROM l
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.node_type = 3 AND s.state_path = l.state_path
                  AND s.block_number > l.block_number)
"""


def storage_history(spark: SparkSession, root: str) -> DataFrame:
    """The values of each storage slot over time."""
    feeds = Index(spark, root).feeds
    return history.storage_history(feeds.storage_diffs, feeds.state_diffs, canonical_headers(spark, root))


STORAGE_HISTORY_SQL = """
WITH c AS (""" + CANONICAL_HEADERS_SQL + """),
d AS (SELECT s.* FROM storage_diffs s JOIN c USING (block_number, block_hash)),
a AS (SELECT seq, block_number, block_hash, state_path, min(leaf_key) AS account_key FROM state_diffs
      WHERE node_type = 2 AND leaf_key IS NOT NULL GROUP BY ALL),
w AS (SELECT d.*, account_key FROM d JOIN a USING (seq, block_number, block_hash, state_path)
      WHERE node_type = 2 AND slot_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY account_key, slot_key, block_number ORDER BY seq DESC,
        octet_length(state_path) DESC, octet_length(storage_path) DESC, slot_value DESC NULLS LAST) = 1)
SELECT account_key, slot_key, block_number AS from_height,
       least((SELECT min(n.block_number) FROM w n WHERE n.account_key = w.account_key AND n.slot_key = w.slot_key
                AND n.block_number > w.block_number),
             (SELECT min(r.block_number) FROM d r WHERE r.node_type = 3 AND r.state_path = w.state_path
                AND r.storage_path = w.storage_path AND r.block_number > w.block_number)) - 1 AS to_height, slot_value
FROM w
"""
