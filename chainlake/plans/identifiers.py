"""Finding blocks by any identifier, and the bytes behind index rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import identifiers
from chainlake.operators.merge import B
from chainlake.plans.tables import Index


def index_blob_links(spark: SparkSession, root: str) -> DataFrame:
    """Blob key, content identifier and state of the bytes of every index row,
    for the blocks that have any object written."""
    feeds = Index(spark, root).feeds
    written = feeds.object_writes
    return identifiers.link_blobs(identifiers.index_objects(feeds, written.select(*B).distinct()), written)


def identifier_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every known identifier with its role and blocks."""
    return identifiers.identifier_directory(Index(spark, root).feeds)


def link_account_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges from every account state to its storage root and code."""
    return identifiers.account_edges(Index(spark, root).feeds.state_diffs.where(F.col("node_type") == identifiers.LEAF))
