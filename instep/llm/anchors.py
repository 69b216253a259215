"""Select anchors (minimizers) to co-locate identical text windows without shuffling every window.

A *window* is a fixed number of consecutive bytes, identified by its start offset. Its *anchor* is
the shorter substring with the lowest hash. The choice depends only on the window's contents, so
identical windows have identical anchors, and adjacent windows usually share one. See Schleimer,
Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from instep.llm.arrays import sliding_uint64, lengths_to_offsets, batch_slices, ranges

# Anchors are ranked by a hash of this many leading bytes.
MIN_ANCHOR_BYTES = 8

_PORTION_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


class Fragments(NamedTuple):
    """Runs of consecutive windows that share an anchor; each array has one entry per run.

    A run contains ``windows`` windows and begins at offset ``start`` of text ``row``. ``first``
    and ``anchor`` are the offsets of its first window and its anchor in ``data``.
    """

    data: bytes
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    anchor: np.ndarray

    def anchor_hashes(self, anchor_bytes: int) -> np.ndarray:
        """Return a fast 64-bit hash of each anchor."""
        packed = sliding_uint64(self.data)
        hashes = np.zeros(len(self.anchor), np.uint64)
        for offset in range(0, anchor_bytes - 7, 8):
            hashes = (hashes ^ packed[self.anchor + offset]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return hashes.view(np.int64)


def _minimizer_positions(data: bytes, num_candidates: int) -> np.ndarray:
    """Return the leftmost lowest-hash position in each sliding window of ``num_candidates``."""
    ranks = sliding_uint64(data) * _HASH_MULTIPLIER
    ranks &= _HIGH_32_MASK
    ranks |= np.arange(len(data), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered = covered + step
    return ranks.astype(np.int32)


def split_into_fragments(
    texts: Sequence[bytes],
    runs: Iterable[tuple[int, int, int]],
    window: int,
    anchor_bytes: int,
) -> Iterator[Fragments]:
    """Split runs of windows, each given as (row, start, end), wherever the anchor changes."""
    chunks = [
        (row, start, min(end - start, _PORTION_BYTES))
        for row, begin, end in runs
        for start in range(begin, end, _PORTION_BYTES)
    ]
    rows, starts, counts = np.array(chunks, np.int64).reshape(-1, 3).T
    sizes = counts + window - 1
    for batch in batch_slices(sizes, _PORTION_BYTES):
        data = b"".join(
            texts[row][pos : pos + count + window - 1]
            for row, pos, count in chunks[batch]
        )
        offsets = lengths_to_offsets(sizes[batch])
        anchors = np.full(len(data), -1, np.int32)
        minimizers = _minimizer_positions(data, window - anchor_bytes + 1)
        anchors[: len(minimizers)] = minimizers
        # No window starts in the trailing bytes of a chunk.
        anchors[ranges(offsets[:-1] + counts[batch], sizes[batch] - counts[batch])] = -1

        boundaries = np.flatnonzero(anchors != np.roll(anchors, 1))
        is_run = anchors[boundaries[:-1]] >= 0
        first = boundaries[:-1][is_run]
        window_counts = np.diff(boundaries)[is_run]
        chunk_idx = np.searchsorted(offsets, first, side="right") - 1
        start = starts[batch][chunk_idx] + first - offsets[chunk_idx]
        yield Fragments(
            data, rows[batch][chunk_idx], start, window_counts, first, anchors[first]
        )
