"""Vectorized CRC-32 for large batches of short byte strings.

Strings of equal length form the rows of a byte matrix. Each column updates all their CRC registers
in a few array operations, which avoids a Python loop over the strings.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from instep.llm.arrays import lengths_to_offsets, parent_indices, ranges

# The reflected CRC-32 polynomial used by zlib, PNG and Ethernet.
POLYNOMIAL = 0xEDB88320

# Maximum matrix width. Longer strings are split across rows to avoid one iteration per byte.
MAX_COLUMNS = 48

_ALL_ONES = np.uint32(0xFFFFFFFF)


def _build_crc_table() -> np.ndarray:
    registers = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        registers = (registers >> 1) ^ ((registers & 1) * np.uint32(POLYNOMIAL))
    return registers


_CRC_TABLE = _build_crc_table()


def _update_crc(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return each CRC register updated with the bytes of its matrix row."""
    for column in matrix.T:
        registers = _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _update_crc_by_length(
    registers: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each register updated with its slice of ``data``, using one matrix per length."""
    order = np.argsort(lengths, kind="stable")
    offsets = lengths_to_offsets(np.bincount(lengths))
    registers = registers.copy()
    for length in np.flatnonzero(np.diff(offsets)):
        rows = order[offsets[length] : offsets[length + 1]]
        matrix = sliding_window_view(data, length)[starts[rows]]
        registers[rows] = _update_crc(registers[rows], matrix)
    return registers


def _advance_crc_by_zero_rows(
    registers: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Advance each register by ``row_counts`` full rows of zeros, using repeated squaring."""

    def apply_table(table: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [table[n][(values >> 8 * n) & 255] for n in range(4)]
        )

    single_bytes = np.concatenate(
        [np.arange(256, dtype=np.uint32) << 8 * n for n in range(4)]
    )
    table = _update_crc(single_bytes, np.zeros((1, MAX_COLUMNS), np.uint8)).reshape(
        4, 256
    )
    while row_counts.any():
        registers = np.where(row_counts & 1, apply_table(table, registers), registers)
        table, row_counts = apply_table(table, table), row_counts >> 1
    return registers


def crc32_of_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the ``zlib.crc32`` of each given slice of a byte array, for slices of any length.

    CRC is linear, so the rows of a long slice are processed independently and then combined.
    """
    row_counts = np.maximum(-(-lengths // MAX_COLUMNS), 1)
    first_width = lengths - (row_counts - 1) * MAX_COLUMNS
    initial_registers = np.full(len(starts), _ALL_ONES)
    registers = _update_crc_by_length(
        initial_registers, data, starts, first_width.astype(np.uint8)
    )
    if (long_idx := np.flatnonzero(row_counts > 1)).size:
        extra_rows = row_counts[long_idx] - 1
        slice_idx = long_idx[parent_indices(extra_rows)]
        row = ranges(np.zeros_like(extra_rows), extra_rows)
        row_starts = starts[slice_idx] + first_width[slice_idx] + row * MAX_COLUMNS
        matrix = sliding_window_view(data, MAX_COLUMNS)[row_starts]
        row_crcs = _update_crc(np.zeros(len(row), np.uint32), matrix)
        row_crcs = _advance_crc_by_zero_rows(row_crcs, row_counts[slice_idx] - 2 - row)
        tail_crcs = np.bitwise_xor.reduceat(
            row_crcs, lengths_to_offsets(extra_rows)[:-1]
        )
        registers[long_idx] = (
            _advance_crc_by_zero_rows(registers[long_idx], extra_rows) ^ tail_crcs
        )
    return registers ^ _ALL_ONES
