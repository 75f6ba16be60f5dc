"""Removal checks: was a trie path removed after a height, up to a block?

A probe ``(path, height, block_hash)`` asks whether a removal tombstone
(node type 3) at ``path`` lies in ``(height, u]``, where ``u`` is the height
of the probe's block. An unknown block hash answers false.

Instead of joining every probe with every tombstone of its path (a hot path
such as the root would multiply probes by tombstones in one task), each probe
looks up the first tombstone strictly above its height with the bucketed
``next_position`` lookup and compares it with ``u``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.ordered import next_position


def tombstones(diffs: DataFrame, path_col: str) -> DataFrame:
    """Distinct ``(path, block_number)`` of removed nodes, any fork."""
    return diffs.where(F.col("node_type") == 3).select(
        F.col(path_col).alias("path"), "block_number").distinct()


def removed_after(probes: DataFrame, stones: DataFrame, header_keys: DataFrame) -> DataFrame:
    """``probe_id, removed`` for probes ``(probe_id, path, height, block_hash)``.

    ``stones`` holds ``path, block_number``; ``header_keys`` maps a block
    hash to its height.
    """
    upper = header_keys.select("block_hash", F.col("block_number").alias("upper")).distinct()
    p = probes.select("probe_id", "path", "height", "block_hash").join(upper, "block_hash", "left")
    nxt = next_position(p, stones, ["path"], "height", "block_number", out="first_after", strict=True)
    hit = F.col("upper").isNotNull() & F.col("first_after").isNotNull() & (F.col("first_after") <= F.col("upper"))
    return nxt.select("probe_id", F.coalesce(hit, F.lit(False)).alias("removed"))
