"""Golomb-Rice coding of sorted integers (Golomb, "Run-length encodings", 1966).

Values are delta-encoded, and each delta is divided by a power of two close to the optimal divisor
for a geometric distribution. The quotient is written in unary and the remainder in binary. All
remainders are stored before all quotients, so decoding both sections can be vectorised.
"""

from __future__ import annotations

import math

import numpy as np

_COUNT_BYTES = 3


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**24 sorted, non-negative 64-bit integers."""
    deltas = np.diff(values, prepend=0)
    divisor = math.log(2) * deltas.mean() if len(deltas) else 1
    bit_width = round(math.log2(max(divisor, 1)))
    bits = np.unpackbits(
        deltas.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    unary_ends = np.cumsum((deltas >> bit_width) + 1)
    unary_bits = np.zeros(unary_ends.max(initial=0), np.uint8)
    unary_bits[unary_ends - 1] = 1
    payload = np.packbits(np.concatenate([bits[:, :bit_width].ravel(), unary_bits]))
    return len(deltas).to_bytes(_COUNT_BYTES) + bytes([bit_width]) + payload.tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back into the original integers."""
    count = int.from_bytes(encoded[:_COUNT_BYTES])
    bit_width = encoded[_COUNT_BYTES]
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_COUNT_BYTES + 1))
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
