"""Operators on small rows built by the tests: published hash vectors, gap and
bin cases, reward arithmetic, fork choice and removal checks. Every block,
hash and address below is made up for the tests."""

import hashlib
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlake.functions.cid import CODECS, cid_of, mh_key_of
from chainlake.functions.keccak import keccak256, keccak256_batch
from chainlake.operators import forks, gaps, removals, rewards
from chainlake.schemas import WEI

EMPTY_CODE = "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
EMPTY_TRIE = "56e81f171bcc55a6ff8345e692c0f86e5b48e01b996cadc001622fb5e363b421"
SLOT_ZERO = "290decd9548b62a8d60345a988386fc84ba6bc95484008f6362f93160ef3e563"
STORAGE_LEAF = "821e2556a290c86405f8160a2d662042a431ba456b9db265c79bb837c04be5f0"


# ------------------------------------------------------------------ hashes

def test_keccak_vectors():
    assert keccak256(b"").hex() == EMPTY_CODE
    assert keccak256(bytes([0x80])).hex() == EMPTY_TRIE
    assert keccak256(bytes(32)).hex() == SLOT_ZERO
    leaf = bytes.fromhex("e3a120") + bytes.fromhex(SLOT_ZERO) + bytes([1])
    assert keccak256(leaf).hex() == STORAGE_LEAF
    assert keccak256(bytes.fromhex("0d3ab14bbad3d99f4203bd7a11acb94882050e7e")).hex() == \
        "c957f3e2f04a0764c3a0491b175f69926da61efbcc8f61fa1455fd2d2b4cdd45"


def test_permutation_matches_sha3_with_its_padding():
    # SHA3-256 is the same sponge with domain byte 0x06; lengths cross the
    # 136-byte block boundary several times and batches mix lengths.
    messages = [os.urandom(n) for n in (0, 1, 135, 136, 137, 271, 272, 273, 1000)]
    got = keccak256_batch(messages, pad=0x06)
    assert [g.hex() for g in got] == [hashlib.sha3_256(m).hexdigest() for m in messages]
    assert keccak256_batch([None, b""])[0] is None


def test_content_identifiers():
    mh = b"\x1b\x20" + bytes.fromhex(STORAGE_LEAF)
    assert cid_of(CODECS["storage_trie"], mh) == "bagmacgzaqipckvvcsdegibpycyfc2zraiksddosfnoo3ezohto4dpqcl4xya"
    assert mh_key_of(mh) == "/blocks/DMQIEHRFK2RJBSDEAX4BMCRNMYQEFJBRXJCWXHNSMXDZXOBXYBF6L4A"
    assert cid_of(CODECS["state_trie"], b"\x1b\x20" + bytes.fromhex(EMPTY_CODE)) == \
        "baglacgzayxjemamg64rtzet6pwznzrydydsqbnstzkbcoo337lmaixmfurya"
    code = keccak256(bytes.fromhex("000102030405"))
    assert mh_key_of(b"\x1b\x20" + code) == "/blocks/DMQFD2F2X2FUENJBADP7U733HBB4SUSF2PKULRWL6UCS5ABFRLUAMJY"


def test_checksum_address(spark):
    from chainlake.operators.content import checksum_addresses
    df = spark.createDataFrame([("0xae9bea628c4ce503dcfd7e305cab4e29e7476593",),
                                ("0xAE9BEA628C4CE503DCFD7E305CAB4E29E7476593",),
                                ("0x0000000000000000000000000000000000000000",)], ["address"])
    out = {r.address: r.checksummed for r in checksum_addresses(df).collect()}
    assert out == {"0xae9bea628c4ce503dcfd7e305cab4e29e7476593": "0xAE9BeA628c4ce503dcFd7E305CAB4e29E7476593",
                   "0x0000000000000000000000000000000000000000": "0x0000000000000000000000000000000000000000"}


# ------------------------------------------------------------------ gaps

def _headers(spark, heights, counts=None):
    counts = counts or {}
    rows = [(h, f"0x{h:064x}", counts.get(h, 1)) for h in heights]
    return spark.createDataFrame(rows, "block_number long, block_hash string, times_validated int")


GAP_CASES = [
    (list(range(4)), {}, []),
    ([5], {}, [(0, 4)]),
    ([0, 1, 3], {}, [(2, 2)]),
    ([0, 1010101], {}, [(1, 1010100)]),
    ([1, 5, *range(100, 107), 1000, 1010101], {}, [(0, 0), (2, 4), (6, 99), (107, 999), (1001, 1010100)]),
    ([1, 5, *range(100, 110), 1000, 1010101], {101: 0, 102: 0, 104: 0, 106: 0, 107: 0, 108: 0},
     [(0, 0), (2, 4), (6, 99), (101, 102), (104, 104), (106, 108), (110, 999), (1001, 1010100)]),
    ([6, 7, 8], {7: 0}, [(0, 5), (7, 7)]),
    ([99_998, 100_003, *range(199_990, 200_010)], {h: 0 for h in range(199_995, 200_005)},
     [(0, 99_997), (99_999, 100_002), (100_004, 199_989), (199_995, 200_004)]),
]


@pytest.mark.parametrize("heights,counts,expected", GAP_CASES)
def test_find_gaps_cases(spark, heights, counts, expected):
    got = gaps.find_gaps(_headers(spark, heights, counts), level=1).collect()
    assert sorted((r.start_height, r.stop_height) for r in got) == expected


def test_gaps_and_heights_tile_the_span(spark):
    heights = sorted({(i * 7919) % 5000 + 300 for i in range(900)})
    g = gaps.find_gaps(_headers(spark, heights), level=1).collect()
    covered = set(heights)
    for r in g:
        span = set(range(r.start_height, r.stop_height + 1))
        assert not span & covered
        covered |= span
    assert covered == set(range(0, max(heights) + 1))


def test_height_bounds_of_nothing_are_null(spark):
    r = gaps.height_bounds(_headers(spark, [])).collect()
    assert [tuple(x) for x in r] == [(None, None)]
    assert gaps.find_gaps(_headers(spark, []), 1).count() == 0


@pytest.mark.parametrize("start,stop,size,n,last", [
    (1, 10101, 100, 102, (10101, 10101)), (101, 10100, 100, 100, (10001, 10100)), (1, 1, 100, 1, (1, 1))])
def test_bins(spark, start, stop, size, n, last):
    r = spark.createDataFrame([(start, stop)], "start_height long, stop_height long")
    bins = sorted((b.bin_start, b.bin_stop) for b in gaps.bin_ranges(r, size).collect())
    assert len(bins) == n and bins[-1] == last
    assert bins[0][0] == start and all(b[0] == a[1] + 1 for a, b in zip(bins, bins[1:]))


def test_bins_reject_reversed_ranges_and_zero_size(spark):
    r = spark.createDataFrame([(10102, 10101)], "start_height long, stop_height long")
    assert gaps.bin_ranges(r, 100).count() == 0
    assert gaps.reversed_ranges(r).count() == 1
    with pytest.raises(ValueError):
        gaps.bin_ranges(r, 0)


# ------------------------------------------------------------------ rewards

def _one_block(spark, number=1):
    """The three-transaction block whose cumulative gas falls (50, 100, 75)."""
    b = (number, "0xb1")
    txs = spark.createDataFrame(
        [(*b, "0xt0", 0, Decimal(100)), (*b, "0xt1", 1, Decimal(200)), (*b, "0xt2", 2, Decimal(150))],
        f"block_number long, block_hash string, tx_hash string, tx_index int, gas_price {WEI.simpleString()}")
    rcs = spark.createDataFrame(
        [(*b, "0xt0", 0, 50, 1), (*b, "0xt1", 1, 100, 0), (*b, "0xt2", 2, 75, 0)],
        "block_number long, block_hash string, tx_hash string, tx_index int, cumulative_gas long, post_status int")
    logs = spark.createDataFrame([], "block_number long, block_hash string, tx_hash string")
    return b, txs, rcs, logs


def test_reward_with_falling_cumulative_gas(spark):
    b, txs, rcs, logs = _one_block(spark)
    derived = rewards.derive_receipt_fields(rcs, logs)
    assert sorted(r.gas_used for r in derived.collect()) == [-25, 50, 50]
    fees = rewards.transaction_fees(spark.createDataFrame([b], "block_number long, block_hash string"),
                                    rewards.pair_receipts(txs, derived))
    uncles = spark.createDataFrame([], "block_number long, block_hash string, uncle_hash string")
    r = rewards.block_rewards(fees, uncles).collect()[0]
    assert r.reward == Decimal(5000000000000011250)


@pytest.mark.parametrize("height,base", [(4369999, 5 * 10**18), (4370000, 3 * 10**18), (7279999, 3 * 10**18),
                                         (7280000, 2 * 10**18)])
def test_base_reward_eras(spark, height, base):
    fees = spark.createDataFrame([(height, "0xh", 0, Decimal(0))],
                                 f"block_number long, block_hash string, tx_count long, fees {WEI.simpleString()}")
    uncles = spark.createDataFrame([], "block_number long, block_hash string, uncle_hash string")
    assert rewards.block_rewards(fees, uncles).collect()[0].base == Decimal(base)


def test_uncle_reward_and_inclusion_bonus(spark):
    u = spark.createDataFrame([(100, "0xh", "0xu", 99)],
                              "block_number long, block_hash string, uncle_hash string, uncle_number long")
    assert rewards.uncle_rewards(u).collect()[0].reward == Decimal(4375000000000000000)
    fees = spark.createDataFrame([(100, "0xh", 0, Decimal(0))],
                                 f"block_number long, block_hash string, tx_count long, fees {WEI.simpleString()}")
    r = rewards.block_rewards(fees, u).collect()[0]
    assert r.reward - r.base == Decimal(156250000000000000)


# ------------------------------------------------------------------ forks

def _links(spark, rows):
    return spark.createDataFrame(rows, "block_number long, block_hash string, parent_hash string")


def test_deeper_fork_wins_and_ties_go_to_lowest_hash(spark):
    rows = [(10, "0xa10", "0xa09"), (11, "0xa11", "0xa10"), (11, "0xb11", "0xa10"),
            (12, "0xa12", "0xa11"), (12, "0xb12", "0xb11"), (13, "0xb13", "0xb12"),
            (20, "0xd20", "0xx"), (20, "0xc20", "0xy")]
    won = {r.block_number: r.block_hash for r in forks.canonical_headers(forks.header_reach(_links(spark, rows))).collect()}
    assert won == {10: "0xa10", 11: "0xb11", 12: "0xb12", 13: "0xb13", 20: "0xc20"}


def test_missing_height_cuts_descent(spark):
    rows = [(10, "0xa10", "0x9"), (10, "0xb10", "0x9"), (11, "0xa11", "0xa10"), (13, "0xb13", "0xb12")]
    won = {r.block_number: r.block_hash for r in forks.canonical_headers(forks.header_reach(_links(spark, rows))).collect()}
    assert won[10] == "0xa10"


def test_removal_windows(spark):
    stones = spark.createDataFrame([(b"\x01", 5)], "path binary, block_number long")
    keys = spark.createDataFrame([(5, "0xh5"), (6, "0xh6")], "block_number long, block_hash string")
    probes = spark.createDataFrame([(1, b"\x01", 4, "0xh5"), (2, b"\x01", 5, "0xh6"), (3, b"\x01", 4, "0xnone"),
                                    (4, b"", 4, "0xh6")],
                                   "probe_id long, path binary, height long, block_hash string")
    got = {r.probe_id: r.removed for r in removals.removed_after(probes, stones, keys).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_header_children(spark):
    rows = [(1, "0xa", "0x0"), (2, "0xb", "0xa"), (2, "0xc", "0xa"), (4, "0xd", "0xa")]
    got = {r.block_hash: (r.has_child, r.children) for r in forks.header_children(_links(spark, rows)).collect()}
    assert got["0xa"] == (True, ["0xb", "0xc"])
    assert got["0xd"] == (False, None)


def test_reach_of_a_long_chain_needs_no_recursion(spark):
    rows = [(h, f"0xa{h}", f"0xa{h - 1}") for h in range(1, 3001)] + [(1500, "0xb1500", "0xa1499")]
    out = forks.canonical_headers(forks.header_reach(_links(spark, rows)))
    assert out.where(F.col("block_number") == 1500).collect()[0].block_hash == "0xa1500"
    assert out.where(F.col("block_number") == 1500).collect()[0].reach == 3000


def test_normalize_keys(spark):
    from chainlake.operators.content import normalize_keys
    df = spark.createDataFrame([
        ("0xae9bea628c4ce503dcfd7e305cab4e29e7476593", "0x0000000000000000000000000000000000000000", "0x0abc"),
        ("0xAE9BEA628C4CE503DCFD7E305CAB4E29E7476593", None, "0x0000"),
        ("0x0000000000000000000000000000000000000000", "0x12", None)], "dst string, src string, leaf string")
    out = normalize_keys(df, addresses=["dst"], blank_zero=["src"], leaf_keys=["leaf"]).collect()
    rows = sorted((r.dst, r.src, r.leaf) for r in out)
    assert rows == sorted([
        ("0xAE9BeA628c4ce503dcFd7E305CAB4e29E7476593", "", "0x" + "0" * 60 + "0abc"),
        ("0xAE9BeA628c4ce503dcFd7E305CAB4e29E7476593", "", ""),
        ("0x0000000000000000000000000000000000000000", "0x12", "")])
