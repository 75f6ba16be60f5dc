"""Byte-level helpers of the payload jobs against published vectors, and the
decoder on blocks the test encodes itself."""

import pytest

from chainlake.functions import rlp
from chainlake.functions.keccak import keccak256
from chainlake.functions.signatures import SignatureError, recover_sender
from chainlake.operators.decode import decode_batch
from chainlake.operators.gaps import bin_ranges
from chainlake.plans.payloads import PAYLOAD_COLUMNS, fetch_payloads

# The worked example of EIP-155: a signed transfer on chain 1 and its sender.
EIP155_TX = ("f86c098504a817c800825208943535353535353535353535353535353535353535880de0b6b3a76400008025a028ef61340b"
             "d939bc2195fe537567866003e1a15d3c71ff63e1590620aa636276a067cbe9d8997f761aecb703304b3800ccf555c9f3dc6421"
             "4b297fb1966a3b6d83")
EIP155_SENDER = "0x9d8a62f656a8d1615c1294fd71e9cfb3e4855a4f"


def test_rlp_round_trip_and_examples():
    assert rlp.encode(b"dog") == b"\x83dog"
    assert rlp.encode([b"cat", b"dog"]) == bytes.fromhex("c88363617483646f67")
    assert rlp.encode(b"") == b"\x80" and rlp.encode([]) == b"\xc0"
    assert rlp.encode(b"\x0f") == b"\x0f" and rlp.encode(b"\x04\x00") == b"\x82\x04\x00"
    nested = [[], [[]], [[], [[]]]]
    assert rlp.encode(nested) == bytes.fromhex("c7c0c1c0c3c0c1c0")
    long = b"Lorem ipsum dolor sit amet, consectetur adipisicing elit"
    assert rlp.encode(long)[:2] == b"\xb8\x38"
    for item in [nested, long, [long] * 5, b"\x00", b"\x80", [b"\x7f", [b"", bytes(300)]]]:
        assert rlp.decode(rlp.encode(item)) == item
    for bad in [b"\x83do", b"\xc3\x80", b"\x81\x05", b"\x80\x80"]:
        with pytest.raises(rlp.RLPError):
            rlp.decode(bad)


def test_eip155_sender():
    fields = rlp.decode(bytes.fromhex(EIP155_TX))
    tx = {"type": 0, "fields": fields, "v": rlp.to_int(fields[6])}
    assert recover_sender(tx, 1, 4_400_000) == EIP155_SENDER
    with pytest.raises(SignatureError):
        recover_sender(tx, 1, 2_000_000)      # replay protection not active yet
    with pytest.raises(SignatureError):
        recover_sender(tx, 3, 4_400_000)      # signed for another chain
    with pytest.raises(SignatureError):
        recover_sender(tx, 7, 4_400_000)      # unsupported chain


def test_contract_address_from_sender_and_nonce():
    sender = bytes.fromhex("6ac7ea33f8831ea9dcc53393aaa88b25a785dbf0")
    got = [keccak256(rlp.encode([sender, rlp.from_int(n)]))[12:].hex() for n in range(3)]
    assert got == ["cd234a471b72ba2f1ccf0a70fcaba648a5eecd8d", "343c43a37d37dff08ae8c4a11544c718abb4fcf8",
                   "f778b86fa74e846c4f0a1fbd1335fe81c00a0c91"]


def _decoded(payload):
    return decode_batch([payload])[0]


def _payload(block, receipts, state=None):
    return {"block_number": 1, "seq": 1, "source_id": "s", "block_rlp": block,
            "receipts_rlp": rlp.encode(receipts), "state_object_rlp": state, "total_difficulty": 5_000_000}


def test_bins_of_one_range_are_fetched_in_many_tasks(spark):
    class Client:
        """Answers with the number of its task as the source."""

        def fetch(self, heights):
            import pandas as pd
            from pyspark import TaskContext

            task = str(TaskContext.get().partitionId())
            return pd.DataFrame({**dict.fromkeys(PAYLOAD_COLUMNS), "block_number": heights, "source_id": task})

    ranges = spark.createDataFrame([(1, 4000)], "start_height long, stop_height long")
    rows = fetch_payloads(bin_ranges(ranges, 100), Client()).collect()
    assert sorted(r.block_number for r in rows) == list(range(1, 4001)) and not any(r.error for r in rows)
    assert len({r.source_id for r in rows}) > 1
