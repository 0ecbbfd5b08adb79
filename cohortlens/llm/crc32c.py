"""Vectorized CRC-32C for batches of byte strings. Neither Spark nor the standard library provides this checksum."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The Castagnoli polynomial, bit-reversed.
_POLYNOMIAL = 0x82F63B78
_CHUNK_BYTES = 64
# Four-byte prefix that advances a zero register to the initial CRC value of all ones.
_PREAMBLE = bytes.fromhex("54641f64")


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message.

    The CRC is linear and unaffected by zero padding before the preamble, so messages are split into fixed-size chunks
    and checksummed in parallel. Each chunk's CRC is then shifted past the remaining chunks of its message, and the
    results are combined with XOR.
    """
    n_chunks = np.array(
        [-(-(len(message) + len(_PREAMBLE)) // _CHUNK_BYTES) for message in messages]
    )
    padded = (
        (_PREAMBLE + message).rjust(n * _CHUNK_BYTES, b"\0")
        for message, n in zip(messages, n_chunks.tolist())
    )
    chunks = np.frombuffer(b"".join(padded), "<u4").reshape(-1, _CHUNK_BYTES // 4)

    word_shift_table = chunk_shift_table = _build_shift_table()
    crcs = _shift_registers(word_shift_table, chunks[:, 0])
    for word in chunks.T[1:]:
        crcs = _shift_registers(word_shift_table, crcs ^ word)
        chunk_shift_table = _shift_registers(word_shift_table, chunk_shift_table)

    ends = np.cumsum(n_chunks)
    n_remaining = ends.repeat(n_chunks) - 1 - np.arange(len(crcs))
    while n_remaining.any():
        to_shift = np.flatnonzero(n_remaining & 1)
        crcs[to_shift] = _shift_registers(chunk_shift_table, crcs[to_shift])
        chunk_shift_table = _shift_registers(chunk_shift_table, chunk_shift_table)
        n_remaining = n_remaining >> 1
    return ~np.bitwise_xor.reduceat(crcs, ends - n_chunks)


def _build_shift_table() -> np.ndarray:
    """Build the lookup table that advances a register by four zero bytes, indexed by byte position and value."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(32):
        table = (table >> 1) ^ (table & 1) * np.uint32(_POLYNOMIAL)
    return table


def _shift_registers(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    low = table[0].take(registers & 0xFF) ^ table[1].take((registers >> 8) & 0xFF)
    return (
        low ^ table[2].take((registers >> 16) & 0xFF) ^ table[3].take(registers >> 24)
    )
