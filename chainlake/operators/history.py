"""Accounts, storage slots and transactions as the canonical chain has them.

Each function takes the canonical headers (``block_number, block_hash``), so a
side branch never shows in its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.operators.merge import B
from chainlake.operators.ordered import next_position

LEAF, REMOVED = 2, 3


def transaction_finality(tx_feed: DataFrame, headers: DataFrame, canonical: DataFrame, top: Column) -> DataFrame:
    """Whether the canonical chain includes each transaction, and how deep.

    A transaction may sit in blocks on several branches. ``canonical_number``
    is its lowest canonical block's height, and ``confirmations`` counts the
    heights from there to ``top``. One that only side branches hold is
    ``orphaned``. Transactions of unknown blocks are left out.
    """
    main = headers.select(*B).join(canonical.select(*B, F.lit(True).alias("main")), B, "left")
    places = tx_feed.select("tx_hash", *B).distinct().join(main, B)
    found = places.groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("blocks"), F.min(F.when(F.col("main"), F.struct(*B))).alias("at"))
    included = F.col("at").isNotNull()
    return found.select(
        "tx_hash", F.when(included, "included").otherwise("orphaned").alias("status"), "blocks",
        F.col("at.block_number").alias("canonical_number"), F.col("at.block_hash").alias("canonical_hash"),
        F.when(included, top - F.col("at.block_number") + 1).otherwise(F.lit(0)).cast("long").alias("confirmations"))


def account_snapshot(state_diffs: DataFrame, canonical: DataFrame) -> DataFrame:
    """Every account as its last change in ``canonical`` left it.

    Pass the canonical headers up to some height for a snapshot there. An
    account is gone when its node is removed at a greater height.
    """
    rows = state_diffs.join(canonical.select(*B), B, "left_semi")
    order = [F.col("block_number"), F.col("seq"), F.length("state_path").alias("depth"), F.col("nonce"), F.col("balance"),
             F.col("storage_root"), F.col("state_path"), F.col("code_hash")]
    last = rows.where((F.col("node_type") == LEAF) & F.col("leaf_key").isNotNull()).groupBy("leaf_key").agg(
        F.max(F.struct(*order)).alias("last")).select("leaf_key", "last.*")
    removed = rows.where(F.col("node_type") == REMOVED).groupBy("state_path").agg(F.max("block_number").alias("removed_at"))
    return last.join(removed, "state_path", "left").where(
        F.col("removed_at").isNull() | (F.col("removed_at") <= F.col("block_number"))).select(
        "leaf_key", "block_number", "balance", "nonce", "storage_root", "code_hash")


def storage_history(storage_diffs: DataFrame, state_diffs: DataFrame, canonical: DataFrame) -> DataFrame:
    """Every value of every contract storage slot, and the heights it held for.

    A value ends below the height of the slot's next write or of its node's
    removal, whichever comes first; ``to_height`` is null while it holds. Of
    several writes at one height the last delivered counts, ties going to the
    deepest node. Writes under no known account are left out.
    """
    rows = storage_diffs.join(canonical.select(*B), B, "left_semi")
    node = ["seq", *B, "state_path"]
    owners = state_diffs.where((F.col("node_type") == LEAF) & F.col("leaf_key").isNotNull()).groupBy(*node).agg(
        F.min("leaf_key").alias("account_key"))
    order = [F.col("seq"), F.length("state_path").alias("state_depth"), F.length("storage_path").alias("depth"),
             F.col("slot_value"), F.col("state_path"), F.col("storage_path")]
    slot = ["account_key", "slot_key"]
    writes = rows.where((F.col("node_type") == LEAF) & F.col("slot_key").isNotNull()).join(owners, node).groupBy(
        *slot, "block_number").agg(F.max(F.struct(*order)).alias("write")).select(
        *slot, "block_number", "write.slot_value", "write.state_path", "write.storage_path")
    # A slot has at most one write per height here, so its window stays small.
    writes = writes.withColumn("overwritten", F.lead("block_number").over(Window.partitionBy(*slot).orderBy("block_number")))
    removals = rows.where(F.col("node_type") == REMOVED)
    ended = next_position(writes, removals, ["state_path", "storage_path"], "block_number", "block_number", "removed", strict=True)
    return ended.select(*slot, F.col("block_number").alias("from_height"),
                        (F.least("overwritten", "removed") - 1).alias("to_height"), "slot_value")
