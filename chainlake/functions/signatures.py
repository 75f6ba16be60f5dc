"""Transaction senders from secp256k1 signatures.

A sender is the last 20 bytes of the Keccak-256 of the public key recovered
from ``(r, s, recovery id)`` over the transaction's signing hash. Which hash
is signed depends on the envelope and on the chain rules at the block's
height: pre-EIP-155 legacy transactions sign six fields, EIP-155 ones add
``chain_id, 0, 0`` (and encode the chain in ``v``), typed envelopes sign
``type || rlp(fields)``. Recovery is per-row Python integer arithmetic in
Jacobian coordinates, run inside Arrow-batched UDFs.
"""

from __future__ import annotations

from chainlake.functions import rlp
from chainlake.functions.keccak import keccak256

# secp256k1 domain parameters (SEC 2): field prime, group order, generator.
P = 0xFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFEFFFFFC2F
N = 0xFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFEBAAEDCE6AF48A03BBFD25E8CD0364141
GX = 0x79BE667EF9DCBBAC55A06295CE870B07029BFCDB2DCE28D959F2815B16F81798
GY = 0x483ADA7726A3C4655DA4FBFC0E1108A8FD17B448A68554199C47D08FFB10D4B8

# Heights at which each supported chain adopted the rules that change
# signing: low-s signatures (Homestead), replay protection (EIP-155), access
# list envelopes (EIP-2930) and fee-market envelopes (EIP-1559).
CHAIN_FORKS: dict[int, dict[str, int]] = {
    1: {"homestead": 1_150_000, "eip155": 2_675_000, "eip2930": 12_244_000, "eip1559": 12_965_000},
    3: {"homestead": 0, "eip155": 10, "eip2930": 9_812_189, "eip1559": 10_499_401},
    4: {"homestead": 1, "eip155": 3, "eip2930": 8_290_928, "eip1559": 8_897_988},
    5: {"homestead": 0, "eip155": 0, "eip2930": 4_460_644, "eip1559": 5_062_605},
}


class SignatureError(ValueError):
    """A signature that no sender can be recovered from under the rules."""


def _jacobian_double(p):
    x, y, z = p
    if y == 0:
        return (0, 0, 0)
    ysq = y * y % P
    s = 4 * x * ysq % P
    m = 3 * x * x % P
    nx = (m * m - 2 * s) % P
    ny = (m * (s - nx) - 8 * ysq * ysq) % P
    return (nx, ny, 2 * y * z % P)


def _jacobian_add(p, q):
    if p[2] == 0:
        return q
    if q[2] == 0:
        return p
    z1s, z2s = p[2] * p[2] % P, q[2] * q[2] % P
    u1, u2 = p[0] * z2s % P, q[0] * z1s % P
    s1, s2 = p[1] * z2s * q[2] % P, q[1] * z1s * p[2] % P
    if u1 == u2:
        return _jacobian_double(p) if s1 == s2 else (0, 0, 0)
    h, r = u2 - u1, s2 - s1
    h2 = h * h % P
    h3 = h * h2 % P
    u1h2 = u1 * h2 % P
    nx = (r * r - h3 - 2 * u1h2) % P
    ny = (r * (u1h2 - nx) - s1 * h3) % P
    return (nx, ny, h * p[2] * q[2] % P)


def _multiply(p, k: int):
    out = (0, 0, 0)
    while k:
        if k & 1:
            out = _jacobian_add(out, p)
        p = _jacobian_double(p)
        k >>= 1
    return out


def _affine(p) -> tuple[int, int]:
    zi = pow(p[2], -1, P)
    return p[0] * zi * zi % P, p[1] * zi * zi * zi % P


def recover_public_key(msg_hash: bytes, recovery_id: int, r: int, s: int) -> bytes:
    """64-byte uncompressed public key (x || y) that signed ``msg_hash``."""
    if not (0 < r < N and 0 < s < N) or recovery_id not in (0, 1):
        raise SignatureError("signature values out of range")
    x = r
    alpha = (x * x * x + 7) % P
    y = pow(alpha, (P + 1) // 4, P)
    if y * y % P != alpha:
        raise SignatureError("r is not on the curve")
    if y % 2 != recovery_id:
        y = P - y
    e = int.from_bytes(msg_hash, "big")
    rinv = pow(r, -1, N)
    sr = _multiply((x, y, 1), s * rinv % N)
    eg = _multiply((GX, GY, 1), (-e * rinv) % N)
    q = _jacobian_add(sr, eg)
    if q[2] == 0:
        raise SignatureError("recovered the point at infinity")
    qx, qy = _affine(q)
    return qx.to_bytes(32, "big") + qy.to_bytes(32, "big")


def address_of(public_key: bytes) -> str:
    return "0x" + keccak256(public_key)[12:].hex()


def signing_hash(tx: dict, chain_id: int, height: int) -> tuple[bytes, int]:
    """The hash a transaction's sender signed and its recovery id.

    ``tx`` holds the decoded fields (``type``, ``fields`` as the RLP list of
    the envelope, ``v`` as an int). Raises ``SignatureError`` when the
    chain is unsupported or the envelope is not valid at ``height``.
    """
    forks = CHAIN_FORKS.get(chain_id)
    if forks is None:
        raise SignatureError(f"unsupported chain {chain_id}")
    kind, fields, v = tx["type"], tx["fields"], tx["v"]
    if kind == 0:
        if v in (27, 28):
            return keccak256(rlp.encode(fields[:6])), v - 27
        if height < forks["eip155"]:
            raise SignatureError("replay-protected signature before EIP-155")
        if (v - 35) // 2 != chain_id or v < 35:
            raise SignatureError("signature for another chain")
        unsigned = fields[:6] + [rlp.from_int(chain_id), b"", b""]
        return keccak256(rlp.encode(unsigned)), (v - 35) % 2
    fork = {1: "eip2930", 2: "eip1559"}.get(kind)
    if fork is None or height < forks[fork]:
        raise SignatureError(f"envelope type {kind} not valid at height {height}")
    if rlp.to_int(fields[0]) != chain_id:
        raise SignatureError("signature for another chain")
    return keccak256(bytes([kind]) + rlp.encode(fields[:-3])), v


def recover_sender(tx: dict, chain_id: int, height: int) -> str:
    """Sender address of one decoded transaction."""
    msg, recovery_id = signing_hash(tx, chain_id, height)
    r, s = rlp.to_int(tx["fields"][-2]), rlp.to_int(tx["fields"][-1])
    if height >= CHAIN_FORKS[chain_id]["homestead"] and s > N // 2:
        raise SignatureError("high-s signature after Homestead")
    return address_of(recover_public_key(msg, recovery_id, r, s))
