"""Fork choice: children of headers, reach, and the canonical header per height.

The reach of a header is the greatest height among itself and all its
descendants (children name their parent's hash and sit one height higher).
The canonical header of a height is the one with the greatest reach, ties to
the lowest block hash.

Computing reach needs no chain-long recursion. A height holding a single
header is a cut point: every path that goes past it goes through that
header. So:

* Within a maximal run of contested heights (two or more headers each), a
  pass over the run finds, for every header there (and the single header just
  below the run), how high it reaches inside the run (``local``) and whether it reaches the
  single header just above the run (``conn``). Headers pass this up their
  parent chain, over contested headers only, and each round doubles the
  distance, so a long run costs few rounds.
* A single header either reaches the next single height or it does not (a
  "break"). Connected singles form stretches that end at a break, so the
  reach of a single is the local reach of the first break at or after it,
  found with the bucketed ``next_position`` lookup.
* A contested header that reaches the single above its run inherits that
  single's reach; otherwise its reach is its local one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.ordered import next_position, runs
from chainlake.session import shared_dir

B = ["block_number", "block_hash"]


def child_edges(headers: DataFrame) -> DataFrame:
    """``(block_number, block_hash) -> (child_number, child_hash)`` edges.

    A child names the parent's hash exactly and sits one height higher.
    """
    c = headers.select(F.col("block_number").alias("child_number"), F.col("block_hash").alias("child_hash"),
                       F.col("parent_hash").alias("_ph"))
    p = headers.select(*B)
    return p.join(c, (p["block_hash"] == c["_ph"]) & (c["child_number"] == p["block_number"] + 1)) \
        .select(*B, "child_number", "child_hash")


def header_children(headers: DataFrame) -> DataFrame:
    """Per header: ``has_child`` and the sorted child hashes (null when none)."""
    kids = child_edges(headers).groupBy(*B).agg(F.array_sort(F.collect_list("child_hash")).alias("children"))
    return headers.select(*B).join(kids, B, "left").select(
        *B, F.col("children").isNotNull().alias("has_child"), "children")


def header_graph(headers: DataFrame) -> DataFrame:
    """Each header with ``headers`` (count at its height) and, when its parent
    is stored one height below, ``parent_headers`` (count at the parent's).

    This is the whole input of fork choice. It is cut from its lineage with
    a reliable checkpoint (in the shared checkpoint folder) so the joins
    that follow plan against a small table instead of re-deriving it.
    """
    shared_dir(headers.sparkSession)
    h = headers.select(*B, "parent_hash")
    counts = h.groupBy("block_number").agg(F.count(F.lit(1)).cast("int").alias("headers"))
    hn = h.join(counts, "block_number")
    par = hn.select(F.col("block_number").alias("_pn"), F.col("block_hash").alias("parent_hash"),
                    F.col("headers").alias("parent_headers"))
    g = hn.join(par, (hn["parent_hash"] == par["parent_hash"]) & (par["_pn"] == hn["block_number"] - 1), "left") \
        .select(hn["block_number"], hn["block_hash"], hn["parent_hash"], "headers", "parent_headers")
    return g.checkpoint()


def header_reach(headers: DataFrame) -> DataFrame:
    """Every header with ``reach`` and ``headers`` (count at its height).

    ``headers`` needs ``block_number, block_hash, parent_hash``, one row per
    header key.
    """
    g = header_graph(headers)
    linked = g.where(F.col("parent_headers").isNotNull())
    contested = g.where(F.col("headers") >= 2)
    # Both intermediate results feed several joins below; checkpointing them
    # (contested headers only, then one row per single header) keeps each
    # later plan from re-deriving them.
    dp = _resolve_runs(g).checkpoint()

    # Singles: does each reach the next single height, and how high inside?
    to_single = linked.where(F.col("headers") == 1).select(
        (F.col("block_number") - 1).alias("block_number"), F.col("parent_hash").alias("block_hash"),
        F.lit(True).alias("to_single")).distinct()
    singles = g.where(F.col("headers") == 1).select(*B) \
        .join(to_single, B, "left").join(dp, B, "left").select(
            *B, (F.coalesce("to_single", F.lit(False)) | F.coalesce("conn", F.lit(False))).alias("conn"),
            F.greatest(F.col("block_number"), F.coalesce("local", F.col("block_number"))).alias("local"))
    breaks = singles.where(~F.col("conn")).select(F.col("block_number").alias("brk"),
                                                  F.col("local").alias("brk_reach"))
    nxt = next_position(singles.select(*B), breaks, [], "block_number", "brk", out="brk")
    single_reach = nxt.join(breaks, "brk").select(*B, F.col("brk_reach").alias("reach")).checkpoint()

    # A contested header that reaches the single above its run inherits its reach.
    exit_reach = single_reach.select(F.col("block_number").alias("exit_number"), F.col("reach").alias("exit_reach"))
    contested_reach = contested.select(*B).join(dp, B).join(exit_reach, "exit_number", "left") \
        .select(*B, F.when(F.col("conn"), F.col("exit_reach")).otherwise(F.col("local")).alias("reach"))
    counts = g.select("block_number", "headers").distinct()
    return single_reach.unionByName(contested_reach).join(counts, "block_number")


def _resolve_runs(g: DataFrame) -> DataFrame:
    """Per header in or just below a contested run: ``conn``, ``local`` and
    ``exit_number`` (the single height above the run).

    Every header knows how high it and its descendants within some distance
    reach, and its ancestor at that distance. A round hands the first to that
    ancestor and takes over the ancestor's own ancestor, which doubles the
    distance. Rounds grow with the logarithm of the longest contested run.
    """
    contested = g.where(F.col("headers") >= 2)
    longest = runs(contested, "block_number").agg(
        F.max(F.col("stop_height") - F.col("start_height") + 1)).first()[0] or 0
    exits = g.where((F.col("headers") == 1) & (F.col("parent_headers") >= 2)).select(
        (F.col("block_number") - 1).alias("block_number"), F.col("parent_hash").alias("block_hash"),
        F.col("block_number").alias("exit_number"))
    stored = F.col("parent_headers").isNotNull()
    inside = contested.join(exits, B, "left").select(
        *B, F.col("block_number").alias("local"), "exit_number",
        F.when(stored, F.col("block_number") - 1).alias("up_number"), F.when(stored, F.col("parent_hash")).alias("up_hash"))
    below = contested.where(F.col("parent_headers") == 1).select(
        (F.col("block_number") - 1).alias("block_number"), F.col("parent_hash").alias("block_hash")).distinct().select(
        *B, F.col("block_number").alias("local"), *[F.lit(None).cast(t).alias(c) for c, t in (
            ("exit_number", "long"), ("up_number", "long"), ("up_hash", "string"))])
    reached = inside.unionByName(below)
    for _ in range(int(longest).bit_length()):
        handed = reached.where(F.col("up_hash").isNotNull()).groupBy(
            F.col("up_number").alias("block_number"), F.col("up_hash").alias("block_hash")).agg(
            F.max("local").alias("_local"), F.max("exit_number").alias("_exit"))
        further = reached.where(F.col("up_hash").isNotNull()).select(
            F.col("block_number").alias("up_number"), F.col("block_hash").alias("up_hash"),
            F.col("up_number").alias("_number"), F.col("up_hash").alias("_hash"))
        reached = reached.join(handed, B, "left").join(further, ["up_number", "up_hash"], "left").select(
            *B, F.greatest("local", "_local").alias("local"), F.greatest("exit_number", "_exit").alias("exit_number"),
            F.col("_number").alias("up_number"), F.col("_hash").alias("up_hash")).checkpoint()
    return reached.select(*B, F.col("exit_number").isNotNull().alias("conn"), "local", "exit_number")


def canonical_headers(reach: DataFrame) -> DataFrame:
    """One row per stored height: the header with the greatest reach, ties to
    the lowest hash; ``reach`` is the winner's, ``headers`` the count there."""
    best = F.min(F.struct((-F.col("reach")).alias("neg"), F.col("block_hash"), F.col("reach")))
    return reach.groupBy("block_number").agg(best.alias("_w"), F.first("headers").alias("headers")) \
        .select("block_number", "_w.block_hash", "_w.reach", "headers")


def contested_heights(reach: DataFrame, canonical: DataFrame) -> DataFrame:
    """Headers at heights with two or more headers: reach, winner flag, margin."""
    w = canonical.select("block_number", F.col("block_hash").alias("win_hash"), F.col("reach").alias("win_reach"))
    return reach.where(F.col("headers") >= 2).join(w, "block_number").select(
        *B, "reach", (F.col("block_hash") == F.col("win_hash")).alias("is_winner"),
        (F.col("win_reach") - F.col("reach")).alias("margin"))
