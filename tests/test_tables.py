"""Stored index tables: cleaning, validation counts, stream restarts and
replays, and blob cleaning, on small rows and folders built by the tests."""

import os

import pytest
from pyspark.sql import functions as F

from chainlake.functions.kinds import INDEX_TABLES
from chainlake.operators.merge import B
from chainlake.plans import ingest, pipelines
from chainlake.schemas import FEEDS
from chainlake.session import scratch_path
from chainlake.sources import store
from chainlake.streaming import sync
from datasets import data_root
from oracle import compare

# Made-up index rows: two blocks inside the cleaned range [0, 1] and one far
# away in another height bucket, which no clean may touch.
ROWS = {
    "headers": [(0, "0xh0"), (1, "0xh1"), (250_000, "0xfar")],
    "uncles": [(0, "0xh0", "0xu0"), (250_000, "0xfar", "0xu9")],
    "transactions": [(0, "0xh0", "0xt0"), (0, "0xh0", "0xt1"), (1, "0xh1", "0xt2"), (250_000, "0xfar", "0xt9")],
    "receipts": [(0, "0xh0", "0xt0"), (0, "0xh0", "0xt1"), (1, "0xh1", "0xt2"), (250_000, "0xfar", "0xt9")],
    "state": [(0, "0xh0", b"\x01"), (0, "0xh0", b"\x02"), (1, "0xh1", b"\x03"), (250_000, "0xfar", b"\x09")],
    "accounts": [(0, "0xh0", b"\x01"), (0, "0xh0", b"\x02"), (1, "0xh1", b"\x03"), (250_000, "0xfar", b"\x09")],
    "storage": [(0, "0xh0", b"\x01", b""), (250_000, "0xfar", b"\x09", b"")],
}
SCHEMAS = {
    "headers": "block_number long, block_hash string",
    "uncles": "block_number long, block_hash string, uncle_hash string",
    "transactions": "block_number long, block_hash string, tx_hash string",
    "receipts": "block_number long, block_hash string, tx_hash string",
    "state": "block_number long, block_hash string, state_path binary",
    "accounts": "block_number long, block_hash string, state_path binary",
    "storage": "block_number long, block_hash string, state_path binary, storage_path binary",
}
# Rows left in [0, 1] per kind: headers, uncles, txs, receipts, state, accounts, storage.
MATRIX = {
    "full": (0, 0, 0, 0, 0, 0, 0), "headers": (0, 0, 0, 0, 0, 0, 0), "uncles": (2, 0, 3, 3, 3, 3, 1),
    "transactions": (2, 1, 0, 0, 3, 3, 1), "receipts": (2, 1, 3, 0, 3, 3, 1), "state": (2, 1, 3, 3, 0, 0, 0),
    "storage": (2, 1, 3, 3, 3, 3, 0),
}
REQUEST = ("request_id long, start_height long, stop_height long, kind string, clear_old boolean, "
           "reset_validation boolean, requested_at timestamp")


@pytest.mark.parametrize("kind", sorted(MATRIX))
def test_clean_matrix(spark, kind):
    dataset = scratch_path(spark, "test-clean")
    for name in INDEX_TABLES:
        store.write_table(spark.createDataFrame(ROWS[name], SCHEMAS[name]), dataset, name)
    req = spark.createDataFrame([(1, 0, 1, f"  {kind.upper()} ", True, False, None),
                                 (2, 5, 1, "full", True, False, None), (3, 0, 9, "bogus", True, False, None)], REQUEST)
    ignored = pipelines.clean_stored_range(spark, dataset, req)
    assert sorted(r.request_id for r in ignored.collect()) == [2, 3]
    left = [store.read_table(spark, dataset, n).where(F.col("block_number") <= 1).count() for n in INDEX_TABLES]
    assert tuple(left) == MATRIX[kind]
    far = [store.read_table(spark, dataset, n).where(F.col("block_number") == 250_000).count() for n in INDEX_TABLES]
    assert far == [1] * len(INDEX_TABLES)


def _feed(spark, name, rows):
    """Rows of a feed from dicts; absent fields are null."""
    schema = FEEDS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _delivery(spark, seq, number):
    """A header delivery made up for the test."""
    return _feed(spark, "header_feed", [{"seq": seq, "block_number": number, "block_hash": f"0xh{number}",
                                         "parent_hash": f"0xh{number - 1}", "source_id": "s"}])


def _counts(spark, dataset):
    return {r.block_number: r.times_validated for r in store.read_table(spark, dataset, "headers").collect()}


def test_validation_count_sequence(spark):
    dataset = scratch_path(spark, "test-validation")
    ingest.apply_deliveries(spark, dataset, {"header_feed": _delivery(spark, 1, 0).unionByName(_delivery(spark, 2, 1))})
    assert _counts(spark, dataset) == {0: 1, 1: 1}
    ingest.apply_deliveries(spark, dataset, {"header_feed": _delivery(spark, 3, 0)})
    assert _counts(spark, dataset) == {0: 2, 1: 1}
    req = spark.createDataFrame([(1, 0, 1, "full", False, True, None)], REQUEST)
    pipelines.reset_stored_validation(spark, dataset, req)
    assert _counts(spark, dataset) == {0: 0, 1: 0}
    ingest.apply_deliveries(spark, dataset, {"header_feed": _delivery(spark, 4, 1)})
    assert _counts(spark, dataset) == {0: 0, 1: 1}


def test_replayed_batch_counts_once(spark):
    dataset = scratch_path(spark, "test-replay")
    first = _delivery(spark, 1, 7)
    ingest.apply_deliveries(spark, dataset, {"header_feed": first}, batch_id=0)
    again = _delivery(spark, 2, 7)
    ingest.apply_deliveries(spark, dataset, {"header_feed": again}, batch_id=1)
    ingest.apply_deliveries(spark, dataset, {"header_feed": again}, batch_id=1)
    assert _counts(spark, dataset) == {7: 2}


def test_backfill_between_a_batch_and_its_replay(spark):
    dataset = scratch_path(spark, "test-replay")
    batch = _delivery(spark, 1, 7)
    ingest.apply_deliveries(spark, dataset, {"header_feed": batch}, batch_id=0)
    ingest.apply_deliveries(spark, dataset, {"header_feed": _delivery(spark, 2, 7)})  # a backfill, without a batch
    ingest.apply_deliveries(spark, dataset, {"header_feed": batch}, batch_id=0)
    assert _counts(spark, dataset) == {7: 2}


def test_changes_show_together_or_not_at_all(spark):
    dataset = scratch_path(spark, "test-versions")
    for name in ("headers", "transactions"):
        store.write_table(spark.createDataFrame(ROWS[name], SCHEMAS[name]), dataset, name)

    def counts():
        return [store.read_table(spark, dataset, name).count() for name in ("headers", "transactions")]

    def clean(tables, name):
        tables.replace(name, tables.read(name, [0]).where("block_number > 0"), [0])
        return tables

    assert counts() == [3, 4]
    with pytest.raises(ZeroDivisionError), store.change(spark, dataset) as tables:  # a job that dies between two tables
        clean(tables, "headers")
        assert tables.read("headers").count() == 2 and counts() == [3, 4]
        1 / 0
    assert counts() == [3, 4]
    with store.change(spark, dataset) as tables:
        clean(clean(tables, "headers"), "transactions")
        assert counts() == [3, 4]
    assert counts() == [2, 2]


def test_second_writer_is_found(spark):
    dataset = scratch_path(spark, "test-writers")
    store.write_table(spark.createDataFrame(ROWS["headers"], SCHEMAS["headers"]), dataset, "headers")
    slow, quick = store.Tables(spark, dataset), store.Tables(spark, dataset)
    for tables, height in ((slow, 1), (quick, 0)):
        tables.replace("headers", tables.read("headers", [0]).where(F.col("block_number") == height), [0])
    quick.commit()
    with pytest.raises(store.ConcurrentChange):
        slow.commit()
    assert {r.block_number for r in store.read_table(spark, dataset, "headers").collect()} == {0, 250_000}


def test_emptied_buckets_end(spark):
    dataset = scratch_path(spark, "test-buckets")
    store.write_table(spark.createDataFrame(ROWS["headers"], SCHEMAS["headers"]), dataset, "headers")
    assert store.replaced_folders(spark, dataset) == []
    for left in ({2}, set()):
        with store.change(spark, dataset) as tables:
            gone = tables.buckets("headers") - left
            tables.replace("headers", tables.read("headers", gone).limit(0), gone)
        assert store.Tables(spark, dataset).buckets("headers") == left
        assert {r.bucket for r in store.read_table(spark, dataset, "headers").collect()} == left
    unused = store.replaced_folders(spark, dataset)
    assert len(unused) == 3 and all(store.path_exists(spark, path) for path in unused)


@pytest.fixture(scope="module")
def split_root(spark):
    """A copy of the small odd dataset whose header deliveries arrive as
    three files (by seq), so streams see several micro-batches."""
    src = os.path.join(data_root(), "odd")
    root = scratch_path(spark, "test-split")
    headers = spark.read.parquet(f"{src}/header_feed.parquet")
    lo, hi = headers.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // 3 + 1
    for k in range(3):
        part = headers.where((F.col("seq") >= lo + k * step) & (F.col("seq") < lo + (k + 1) * step))
        part.coalesce(1).write.mode("append").parquet(f"{root}/header_feed.parquet")
    for name in ["uncle_feed", "tx_feed", "receipt_feed", "log_feed", "state_diffs", "storage_diffs"]:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def test_sync_stream_in_batches_and_restart(spark, split_root):
    src = os.path.join(data_root(), "odd")
    dataset = scratch_path(spark, "test-sync")
    # Narrow buckets, as a dataset following the chain head would use.
    out = sync.sync_stream(spark, split_root, dataset, max_files_per_trigger=1, width=1000)
    compare(out, src, sync.SYNC_STREAM_SQL)
    assert store.dataset_width(spark, dataset) == 1000
    heights = spark.read.parquet(f"{src}/header_feed.parquet").select("block_number").distinct().collect()
    assert store.Tables(spark, dataset).buckets("headers") == {r[0] // 1000 for r in heights}
    # A restart from the checkpoint finds nothing new and changes nothing.
    again = sync.sync_stream(spark, split_root, dataset, max_files_per_trigger=1)
    compare(again, src, sync.SYNC_STREAM_SQL)


def test_insert_feed_in_batches_and_restart(spark, split_root):
    src = os.path.join(data_root(), "odd")
    out = scratch_path(spark, "test-insert")
    compare(sync.insert_feed(spark, split_root, out), src, sync.INSERT_FEED_SQL)
    compare(sync.insert_feed(spark, split_root, out), src, sync.INSERT_FEED_SQL)


def test_clean_blobs_keeps_shared_and_code_blobs(spark):
    dataset = scratch_path(spark, "test-clean-blobs")
    writes = [("/blocks/A", "headers", 1, 0x90), ("/blocks/B", "transactions", 1, 0x93), ("/blocks/B", "transactions", 250_000, 0x93),
              ("/blocks/C", "code", 1, 0x55), ("/blocks/D", "transactions", 250_000, 0x93), ("/blocks/E", "state", 1, 0x96)]
    schema = "blob_key string, kind string, block_number long, codec int, seq long, block_hash string, data binary"
    pipelines.store_objects(spark, dataset, spark.createDataFrame([(*w, 1, f"0xh{w[2]}", bytearray(b"x")) for w in writes], schema))

    def clean(kind):
        pipelines.clean_stored_range(spark, dataset, spark.createDataFrame([(1, 0, 1, kind, True, False, None)], REQUEST))
        return "".join(sorted(r.blob_key[-1] for r in store.read_table(spark, dataset, "blobs").collect()))

    assert clean("storage") == "ABCDE"
    assert clean("transactions") == "ABCDE"
    assert clean("full") == "BCD"
    assert store.read_table(spark, dataset, "references").where("block_number = 1").select("kind").collect() == [("code",)]


def test_failing_deliveries_are_not_indexed(spark):
    root, dataset = os.path.join(data_root(), "odd"), scratch_path(spark, "test-validate")
    passed = {r.seq for r in pipelines.validate_blocks(spark, root, dataset).where("ok").collect()}
    rejected = {r.seq for r in spark.read.parquet(store.table_path(dataset, "rejects")).collect()}
    assert passed and rejected and not passed & rejected
    for name in ("transactions", "receipts", "logs", "state", "storage", "uncles"):
        assert {r.seq for r in store.read_table(spark, dataset, name).select("seq").distinct().collect()} <= passed


def test_resync_restores_what_it_cleaned(spark):
    root = os.path.join(data_root(), "odd")
    out = {r.table_name: (r.rows_after_clean, r.rows_after) for r in pipelines.resync_ranges(spark, root).collect()}
    full = {r.table_name: r.indexed for r in pipelines.ingest_counts(spark, root).collect()}
    names = dict(pipelines.FEED_TABLES)
    for feed, table in names.items():
        if table in out:
            assert out[table][0] <= full[feed]
            assert out[table][1] == full[feed], table
    assert out["blobs"][1] == spark.read.parquet(f"{root}/object_writes.parquet").select("blob_key").distinct().count()


def test_rows_in_place_are_not_shuffled(spark, monkeypatch):
    """Merging shuffles only heights that are delivered, and cleaning none."""
    ddl = "block_number long, block_hash string, uncle_hash string, seq long, reward long"
    dataset, hints = scratch_path(spark, "test-placed"), []
    store.write_table(spark.createDataFrame([(1, "a", "u", 1, 1), (2, "b", "u", 2, 1), (2, "b", "v", 2, 1)], ddl), dataset, "uncles")
    hint = type(spark.range(1)).hint
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda df, *args: hints.append(df.count()) or hint(df, *args))
    with store.change(spark, dataset) as tables:
        ingest._merge(tables, "uncles", spark.createDataFrame([(2, "b", "u", 3, 9), (3, "c", "u", 4, 1)], ddl), [0])
    assert hints == [3]
    requests = spark.createDataFrame([(2, 2, "uncles", True)], "start_height long, stop_height long, kind string, clear_old boolean")
    pipelines.clean_stored_range(spark, dataset, requests)
    assert hints == [3]
    assert sorted(tuple(r)[:5] for r in store.read_table(spark, dataset, "uncles").collect()) == [(1, "a", "u", 1, 1), (3, "c", "u", 4, 1)]
