"""Compute the CRC-32 of many substrings from the prefix CRCs at their start and end offsets.

A CRC is linear over GF(2): ``crc(a + b) == shift(crc(a), len(b)) ^ crc(b)``, where the shift multiplies by
``x ** (8 * len(b))`` modulo the CRC's polynomial. Shifting the shorter prefix therefore cancels it out of the
longer one, so no bytes are rescanned, however much the substrings overlap.
"""

from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate

import numpy as np

_CRC_BYTE_TABLE = np.array(
    [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32
)
_LANE_BYTES = 128
_DIGIT_BITS = 6


def prefix_crcs(data: np.ndarray) -> np.ndarray:
    """Return the CRC of ``data[:end]`` for every ``end`` from 0 to ``len(data)`` inclusive.

    The data is split into lanes, each seeded with the CRC of the preceding bytes, to vectorize across lanes.
    """
    lanes = np.concatenate(
        [data, np.zeros(_LANE_BYTES - len(data) % _LANE_BYTES, np.uint8)]
    ).reshape(-1, _LANE_BYTES)
    states = ~np.fromiter(
        accumulate(lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0),
        np.uint32,
    )
    prefix_states = np.empty(lanes.T.shape, np.uint32)
    for offset, column in enumerate(np.ascontiguousarray(lanes.T)):
        prefix_states[offset] = states
        states = _CRC_BYTE_TABLE.take(states.astype(np.uint8) ^ column) ^ (states >> 8)
    return ~prefix_states.T.ravel()[: len(data) + 1]


@cache
def _shift_tables(place: int) -> np.ndarray:
    """Build shift lookup tables for a CRC's four bytes, covering every value of the length digit at `place`."""
    shifted = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    tables = []
    for _ in range(1 << _DIGIT_BITS):
        tables.append(shifted)
        if place:
            shifted = _shift(
                shifted, np.full(shifted.shape, (1 << place * _DIGIT_BITS) - 1)
            )
        shifted = _CRC_BYTE_TABLE[shifted & 0xFF] ^ (shifted >> 8)
    return np.concatenate(tables, axis=1)


def _shift(crcs: np.ndarray, lengths: np.ndarray, place: int = 0) -> np.ndarray:
    """Shift each CRC by the corresponding length in bytes, using four table lookups per digit of the length."""
    table_offsets = (lengths & (1 << _DIGIT_BITS) - 1) << 8
    shifted = np.zeros_like(crcs)
    for byte_index, table in enumerate(_shift_tables(place)):
        shifted ^= table.take(table_offsets + (crcs >> 8 * byte_index & 0xFF))
    has_more_digits = lengths >= 1 << _DIGIT_BITS
    if has_more_digits.any():
        shifted[has_more_digits] = _shift(
            shifted[has_more_digits], lengths[has_more_digits] >> _DIGIT_BITS, place + 1
        )
    return shifted


def substring_crcs(
    crcs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the CRC of each ``data[start:end]``, where `crcs` is the result of ``prefix_crcs(data)``."""
    return crcs.take(ends) ^ _shift(crcs.take(starts), ends - starts)
