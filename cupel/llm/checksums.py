"""Vectorized CRC-32C for batches of byte strings.

Because CRCs are linear, messages can be split into blocks whose remainders are computed in
parallel. Each remainder is then shifted by the number of bytes after its block in the message.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

# The bit-reversed Castagnoli polynomial and the initial CRC value.
_POLYNOMIAL, _INITIAL = 0x82F63B78, 0xFFFFFFFF
# Constant added after the rotation when masking a checksum.
_MASK_DELTA = 0xA282EAD8

_BLOCK_BYTES = 128


def crc32c(messages: Sequence[bytes | memoryview]) -> np.ndarray:
    """Return the CRC-32C of each message as an unsigned 32-bit integer."""
    lengths = np.array([*map(len, messages)], np.int64)
    block_counts = lengths // _BLOCK_BYTES + 1
    # Left-padding a message with zeros does not change its remainder.
    padded = b"".join(
        bytes(_BLOCK_BYTES - len(msg) % _BLOCK_BYTES) + msg for msg in messages
    )
    remainders = np.zeros(block_counts.sum(), np.uint32)
    for words in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
        remainders = _look_up(_get_crc_shift_table(4), remainders ^ words)

    ends = np.cumsum(block_counts)
    trailing_bytes = (
        np.repeat(ends, block_counts) - np.arange(len(remainders)) - 1
    ) * _BLOCK_BYTES
    combined = np.bitwise_xor.reduceat(
        _shift_crc(remainders, trailing_bytes), ends - block_counts
    )
    return ~(combined ^ _shift_crc(np.full(len(lengths), _INITIAL, np.uint32), lengths))


def masked_crc32c(messages: Sequence[bytes | memoryview]) -> list[bytes]:
    """Return each message's masked CRC-32C as four little-endian bytes.

    Masking keeps the checksum reliable for data that itself contains CRCs.
    """
    crcs = crc32c(messages)
    masked = (crcs >> 15 | crcs << 17) + np.uint32(_MASK_DELTA)
    return [value.to_bytes(4, "little") for value in masked.tolist()]


def _shift_crc(remainders: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Advance each remainder by the corresponding number of zero bytes."""
    remainders = remainders.copy()
    for power in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts & 2**power)
        remainders[indices] = _look_up(
            _get_crc_shift_table(2**power), remainders[indices]
        )
    return remainders


@cache
def _get_crc_shift_table(count: int) -> np.ndarray:
    """Return the per-byte lookup table that advances a remainder by ``count`` zero bytes.

    ``count`` must be a power of two.
    """
    if count > 1:
        half_table = _get_crc_shift_table(count // 2)
        return _look_up(half_table, half_table)
    table = np.array([np.arange(256) << shift for shift in (0, 8, 16, 24)], np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(_POLYNOMIAL)
    return table


def _look_up(table: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    parts = [
        row.take(remainders >> 8 * byte_index & 255)
        for byte_index, row in enumerate(table)
    ]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]
