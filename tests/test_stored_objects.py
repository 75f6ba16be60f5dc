"""Jobs on stored object bytes, on rows that the tests encode themselves."""

import re
from decimal import Decimal

from pyspark.sql import functions as F

from chainlake.functions import rlp
from chainlake.functions.cid import KECCAK_256, cid_of, mh_key_of
from chainlake.functions.keccak import keccak256
from chainlake.operators import forks, identifiers, rebuild
from chainlake.plans import lookups, pipelines, rewards
from chainlake.plans.identifiers import index_blob_links
from chainlake.plans.pipelines import rebuild_from_blobs
from chainlake.schemas import FEEDS
from chainlake.sources import store
from chainlake.sources.feeds import Feeds

WRITE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEEDS["object_writes"].fields)


def key(data):
    return mh_key_of(KECCAK_256 + keccak256(data))


def write(kind, data, name=None, seq=1, state=None, storage=None, block="0xb1", blob_key=None):
    return (blob_key or key(data), seq, 7, block, kind, name, state, storage, 0x55, data)


def header(number=7, time=99):
    fields = [bytes([i]) * 32 for i in range(15)]
    fields[7:12] = [rlp.from_int(n) for n in (5, number, 100, 50, time)]
    return rlp.encode(fields)


def transaction(value):
    return rlp.encode([b"", b"\x01", b"\x02", bytes(20), rlp.from_int(value), b"", b"\x25", b"\x01", b"\x01"])


def receipt(gas, logs=0):
    return rlp.encode([b"\x01", rlp.from_int(gas), bytes(256), [[bytes(20), [], b"x"]] * logs])


def test_linked_rows_and_rebuilt_blocks_agree(spark, sf001):
    links = index_blob_links(spark, sf001).groupBy("kind", "block_hash", "status").count().collect()
    assert {r.status for r in links} >= {"ok", "missing"}
    good = {r.block_hash: r["count"] for r in links if r.kind == "transactions" and r.status == "ok"}
    rebuilt = {r.block_hash: r.transactions for r in rebuild_from_blobs(spark, sf001).collect()}
    assert rebuilt and all(good.get(block, 0) == count for block, count in rebuilt.items())


def test_equal_accounts_share_their_edges(spark):
    root, code = "0x" + "ab" * 32, b"\x07" * 32
    rows = [(1, Decimal(0), root, code), (1, Decimal(0), root.upper().replace("X", "x"), code), (-1, Decimal(0), root, code),
            (1, None, root, code), (1, Decimal(0), "0xab", code), (1, Decimal(0), root, b"\x07")]
    df = spark.createDataFrame(rows, "nonce long, balance decimal(38,0), storage_root string, code_hash binary")
    src = cid_of(0x97, KECCAK_256 + keccak256(rlp.encode([b"\x01", b"", bytes.fromhex("ab" * 32), code])))
    assert sorted(tuple(r) for r in identifiers.account_edges(df).collect()) == [
        (src, "codeHash", cid_of(0x55, KECCAK_256 + code)), (src, "root", cid_of(0x98, KECCAK_256 + bytes.fromhex("ab" * 32)))]


def test_directory_finds_contracts_by_hash(spark, sf001):
    feeds = Feeds(spark, sf001)
    known = feeds.receipt_feed.where("contract_address is not null").first()
    found = identifiers.identifier_directory(feeds).cache()
    digest = "0x" + keccak256(bytes.fromhex(known.contract_address[2:])).hex()
    assert known.block_hash in {r.block_hash for r in found.where(F.col("identifier") == digest).collect()}
    assert {r.role for r in found.select("role").distinct().collect()} == {
        "block", "state_root", "transaction", "contract_hash", "storage_root", "blob_key", "cid"}
    assert found.count() == found.distinct().count()


def test_long_side_branch(spark):
    """Two full histories side by side: the one that goes on wins every height."""
    chain = [(0, "root", None)]
    for side, length in (("a", 1000), ("b", 1001)):
        chain += [(n, f"{side}{n}", f"{side}{n - 1}" if n > 1 else "root") for n in range(1, length + 1)]
    headers = spark.createDataFrame(chain, "block_number long, block_hash string, parent_hash string")
    won = {r.block_number: (r.block_hash, r.reach) for r in forks.canonical_headers(forks.header_reach(headers)).collect()}
    assert won == {0: ("root", 1001), **{n: (f"b{n}", 1001) for n in range(1, 1002)}}


def test_merges_read_no_wide_columns_they_do_not_return(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    for job in (rewards.transaction_fees, rewards.derive_receipt_fields, lookups.transactions_by_address):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        read = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
        assert read and not any(re.search(r"\b(input|data|bloom):", columns) for columns in read), read


def test_requests_far_above_the_chain_and_rejects(spark, odd, tmp_path):
    dataset = str(tmp_path / "index")
    pipelines.index_feeds(spark, odd, dataset)
    five = Feeds(spark, odd).log_feed.where("size(topics) > 4").select("block_hash", "log_index").distinct().count()
    assert spark.read.parquet(f"{dataset}/log_rejects").count() == five
    requests = spark.createDataFrame([(1, 0, 2**63 - 1, "receipts", True, True), (2, 9, 1, "full", True, True)],
                                     "request_id long, start_height long, stop_height long, kind string, clear_old boolean, "
                                     "reset_validation boolean")
    pipelines.reset_stored_validation(spark, dataset, requests)
    assert store.read_table(spark, dataset, "headers").agg(F.max("times_validated")).first()[0] == 0
    ignored = pipelines.clean_stored_range(spark, dataset, requests)
    assert [r.request_id for r in ignored.collect()] == [2]
    left = {name: store.read_table(spark, dataset, name).count() for name in ("receipts", "logs", "transactions")}
    assert left["receipts"] == left["logs"] == 0 < left["transactions"]
    pipelines.refetch(spark, odd, dataset, requests)
    assert store.read_table(spark, dataset, "logs").count() > 0
