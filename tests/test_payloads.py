"""Jobs on raw payloads against a plain-Python reading of the same rows."""

import json
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainlake.functions import rlp
from chainlake.functions.keccak import keccak256
from chainlake.functions.signatures import recover_sender
from chainlake.operators import decode
from chainlake.operators.objects import export_trie_nodes, nodes_at, resolve_paths
from chainlake.plans import ingest, payload_feed, payloads
from chainlake.plans.payloads import PAYLOAD_COLUMNS
from chainlake.schemas import FEEDS
from datasets import data_root

ROOT = os.path.join(data_root(), "odd")


def hexed(data):
    return "0x" + bytes(data).hex()


def sender_of(tx, height):
    return recover_sender({"type": 0, "fields": tx, "v": rlp.to_int(tx[6])}, 1, height)


def created(sender, tx):
    return keccak256(rlp.encode([bytes.fromhex(sender[2:]), tx[0]]))[12:]


def checksummed(address):
    text = bytes(address).hex()
    return "0x" + "".join(c.upper() if int(d, 16) > 7 else c for c, d in zip(text, keccak256(text.encode()).hex()))


def test_paths_lead_to_what_is_stored(spark):
    walked = payload_feed.resolve_paths(spark, ROOT).groupBy("kind", "status", "matches").count().collect()
    assert {(r.kind, r.status, r.matches) for r in walked} == {("none", "absent", None), *((k, "found", True) for k in ("transaction", "account", "slot"))}


def test_nodes_come_from_their_own_buckets(spark):
    blobs = spark.createDataFrame([("a", b"1", 1), ("a", b"1", 1), ("b", b"2", 2), ("c", b"3", 1)], "blob_key string, data binary, bucket long")
    keys = spark.createDataFrame([("a",), ("a",), ("c",), ("gone",)], "blob_key string")
    read = nodes_at(keys, blobs, lambda key: F.lit(1))
    assert sorted((r.blob_key, bytes(r.enc)) for r in read.collect()) == [("a", b"1"), ("c", b"3")]
    assert nodes_at(keys.where("blob_key = 'c'"), blobs, lambda key: F.lit(2)).count() == 0


def test_fetching(spark):
    class Client:
        """Lacks one height and hangs at another; made up for the test."""

        def fetch(self, heights):
            if 5 in heights:
                time.sleep(20)
            return pd.DataFrame({**dict.fromkeys(PAYLOAD_COLUMNS), "block_number": [h for h in heights if h != 3]})

    bins = spark.createDataFrame([(1, 2), (3, 4), (5, 6)], "bin_start long, bin_stop long")
    got = {r.block_number: r.error for r in payloads.fetch_payloads(bins, Client(), timeout=3).collect()}
    assert got[1] is got[2] is None and "no payload" in got[3] and "no payload" in got[4] and "Timeout" in got[5] and "Timeout" in got[6]
    rows = payload_feed.fetch_payloads(spark, ROOT).collect()
    assert {r.seq for r in rows if r.error is None} == set(pd.read_parquet(f"{ROOT}/payload_feed.parquet").seq)
    assert any(r.error for r in rows)


def test_paths_decode_payloads_once(spark, monkeypatch):
    calls = []
    decoder = decode.decode_payloads
    monkeypatch.setattr(decode, "decode_payloads", lambda *args: calls.append(args) or decoder(*args))
    assert payload_feed.resolve_paths(spark, ROOT).count() > 0
    assert len(calls) == 1


def test_contract_addresses_are_derived_once(spark):
    decoded = decode.decode_payloads(spark.read.schema(FEEDS["payload_feed"]).parquet(f"{ROOT}/payload_feed.parquet"), 1)
    plan = payloads.account_names(decoded)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython [_creation_address") == 1


def test_loaded_rows_come_from_kept_payloads(spark, monkeypatch):
    plans, load = [], ingest.index_rows

    def spy(spark, frames, *rest):
        plans.extend(df._jdf.queryExecution().withCachedData().toString() for df in frames.values())
        return load(spark, frames, *rest)

    monkeypatch.setattr(ingest, "index_rows", spy)
    assert payload_feed.index_rows(spark, ROOT).count() > 0
    assert plans and all("InMemoryRelation" in plan for plan in plans)
