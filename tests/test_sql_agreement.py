"""Every job whose result can be stated in SQL agrees with that SQL (run by
DuckDB over the same Parquet files), on a regular dataset and on the small
dataset with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from datasets import data_root
from oracle import compare

CASES = [
    ("gaps", "height_bounds"), ("gaps", "under_validated"), ("gaps", "missing_ranges"),
    ("gaps", "heights_to_ranges"), ("gaps", "find_gaps"), ("gaps", "bin_ranges"), ("gaps", "backfill_bins"),
    ("indexing", "upsert_headers"), ("indexing", "upsert_uncles"), ("indexing", "upsert_transactions"),
    ("indexing", "upsert_logs"), ("indexing", "upsert_receipts"), ("indexing", "upsert_state"),
    ("indexing", "upsert_accounts"), ("indexing", "upsert_storage"), ("indexing", "upsert_sources"),
    ("rewards", "uncle_rewards"), ("rewards", "derive_receipt_fields"), ("rewards", "pair_receipts"),
    ("rewards", "transaction_fees"), ("rewards", "block_rewards"), ("rewards", "receipt_topics"),
    ("lookups", "blocks_in_range"), ("lookups", "blocks_in_time_range"), ("lookups", "lookup_headers_by_hash"),
    ("lookups", "transactions_by_address"), ("lookups", "receipts_by_contract"), ("lookups", "receipts_by_logs"),
    ("lookups", "logs_by_topic"), ("lookups", "node_history"), ("lookups", "block_transactions"),
    ("lookups", "block_receipts"), ("lookups", "block_accounts"), ("lookups", "block_storage"),
    ("forks", "header_children"), ("forks", "canonical_headers"), ("forks", "contested_heights"),
    ("forks", "canonical_rewards"), ("forks", "was_state_removed"), ("forks", "was_storage_removed"),
    ("forks", "state_removed_canonical"),
    ("history", "transaction_finality"), ("history", "account_snapshot"), ("history", "storage_history"),
    ("content", "put_blobs"), ("content", "clean_blobs"),
    ("pipelines", "ingest_counts"), ("pipelines", "resync_kind_aliases"), ("pipelines", "validate_blocks"),
    ("pipelines", "reset_validation"),
]

# Jobs that write tables or run streams: checked on one dataset to keep the
# suite short.
WRITING = [
    ("pipelines", "index_feeds"), ("pipelines", "clean_range"), ("pipelines", "backfill_pass"),
    ("search", "search_headers"), ("search", "search_transactions"), ("search", "search_receipts"),
]
STREAMING = ["stream_ingest_rates", "stream_stage_latency", "stream_backlog"]


def _check(spark, module, job, dataset, package="chainlake.plans"):
    mod = importlib.import_module(f"{package}.{module}")
    root = os.path.join(data_root(), dataset)
    compare(getattr(mod, job)(spark, root), root, getattr(mod, job.upper() + "_SQL"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES)
def test_job_matches_sql(spark, module, job, dataset):
    _check(spark, module, job, dataset)


@pytest.mark.parametrize("module,job", WRITING)
def test_writing_job_matches_sql(spark, module, job):
    _check(spark, module, job, "odd")


@pytest.mark.parametrize("job", STREAMING)
def test_metrics_stream_matches_sql(spark, job):
    _check(spark, "metrics", job, "odd", package="chainlake.streaming")


@pytest.mark.parametrize("job", ["insert_feed", "insert_feed_children", "sync_stream"])
def test_sync_stream_matches_sql(spark, job):
    _check(spark, "sync", job, "sf0.01", package="chainlake.streaming")
