"""Searches and backfills open only the height buckets that they need, on small rows made up by the tests."""

import re
from decimal import Decimal

from pyspark.sql import functions as F

from chainlake.plans import ingest, pipelines, search
from chainlake.schemas import FEEDS
from chainlake.session import scratch_path
from chainlake.sources import store


def _feed(spark, name, rows):
    schema = FEEDS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _deliveries(spark, blocks):
    """One header, transaction, receipt and log for each (seq, height, sender, topic)."""
    keys = [{"seq": seq, "block_number": n, "block_hash": f"0xh{n}", "tx_hash": f"0xt{n}", "tx_index": 0, "source_id": "s",
             "parent_hash": f"0xh{n - 1}", "src": sender, "dst": "0xDD", "gas_price": Decimal(1), "cumulative_gas": 21_000, "status": 1,
             "log_index": 0, "address": "0xEE", "topics": [topic]} for seq, n, sender, topic in blocks]
    return {name: _feed(spark, name, keys) for name in ("header_feed", "tx_feed", "receipt_feed", "log_feed")}


def _buckets(df):
    return {int(b) for path in df.inputFiles() for b in re.findall(r"/bucket=(\d+)/", path)}


def test_searches_open_only_buckets_with_hits(spark):
    dataset = scratch_path(spark, "test-search")
    ingest.apply_deliveries(spark, dataset, _deliveries(spark, [(1, 5, "0xaa", "up"), (2, 250_000, "0xbb", "down"), (3, 450_000, None, "up")]))
    search.index_terms(spark, dataset)
    # Later deliveries are found too, and those that come again add no term.
    ingest.apply_deliveries(spark, dataset, _deliveries(spark, [(4, 950_000, "0xAA", "down"), (5, 5, "0xaa", "up")]))
    terms = store.read_table(spark, dataset, "terms")
    assert terms.count() == terms.distinct().count() == 4 * 6 - 1  # one sender is null

    sent = search.transactions_by_address(spark, dataset, "0xAa")
    assert sorted((r.block_number, r.role) for r in sent.collect()) == [(5, "sender"), (950_000, "sender")]
    assert _buckets(sent) == {0, 9}
    assert search.transactions_by_address(spark, dataset, "0xdd").count() == 4
    assert search.transactions_by_address(spark, dataset, "0xnobody").count() == 0

    logged = search.receipts_by_logs(spark, dataset, ["0xee"], [["down", "sideways"]])
    assert sorted(r.block_number for r in logged.collect()) == [250_000, 950_000]
    assert _buckets(logged) == {2, 9}
    assert search.receipts_by_logs(spark, dataset, ["0xee"], [[], ["up"]]).count() == 0
    assert search.receipts_by_logs(spark, dataset).count() == 4

    hashes = spark.createDataFrame([("a", "0xh5"), ("b", "0xh5"), ("c", None), ("d", "0xnone")], "name string, block_hash string")
    assert sorted(r.name for r in search.headers_by_hash(spark, dataset, hashes).collect()) == ["a", "b"]


def test_removed_rows_are_not_found(spark):
    dataset = scratch_path(spark, "test-search")
    ingest.apply_deliveries(spark, dataset, _deliveries(spark, [(1, 5, "0xaa", "up"), (2, 250_000, "0xaa", "up")]))
    search.index_terms(spark, dataset)
    pipelines.clean_stored_range(spark, dataset, spark.createDataFrame(
        [(1, 0, 9, "full", True, False, None)], "request_id long, start_height long, stop_height long, kind string, clear_old boolean, "
        "reset_validation boolean, requested_at timestamp"))
    assert [r.block_number for r in search.transactions_by_address(spark, dataset, "0xaa").collect()] == [250_000]


def test_backfill_reads_the_buckets_of_its_gaps(spark):
    root, archive, dataset = (scratch_path(spark, f"test-{name}") for name in ("feeds", "archive", "backfill"))
    heights = [0, 1, 2, 250_000, 450_000, 450_001, 450_002]
    feeds = _deliveries(spark, [(i, n, "0xaa", "up") for i, n in enumerate(heights)])
    for name in ingest.DELIVERY_FEEDS:
        feeds.get(name, _feed(spark, name, [])).write.parquet(f"{root}/{name}.parquet")
    ingest.archive_feeds(spark, root, archive)
    wanted = feeds["header_feed"].where(F.col("block_number").isin(1, 450_001))
    for source in (root, archive):
        found = ingest.delivered_with(spark, source, wanted)
        assert sorted(r.block_number for r in found["tx_feed"].collect()) == [1, 450_001]
    assert _buckets(found["tx_feed"]) == {0, 4}

    ranges = spark.createDataFrame([(1, 1), (450_001, 450_001)], "start_height long, stop_height long")
    assert _buckets(ingest.archived_headers(spark, archive, ranges)) == {0, 4}
    # Two gaps, far apart, and one block between them that the index has.
    ingest.apply_deliveries(spark, dataset, {name: df.where(~F.col("block_number").isin(1, 450_001)) for name, df in feeds.items()})
    pipelines.backfill(spark, archive, dataset, level=0)
    assert {r.block_number for r in store.read_table(spark, dataset, "headers").collect()} >= {1, 450_001}


def test_bucket_lists_become_ranges(spark):
    rows = spark.createDataFrame([(n,) for n in range(0, 100, 5)], "block_number long")
    kept = rows.where(ingest.in_buckets([1, 2, 5], 10))
    assert sorted(r[0] for r in kept.collect()) == [10, 15, 20, 25, 50, 55]
    assert rows.where(ingest.in_buckets([], 10)).count() == 0
