"""Exact top-k search over the vectors in one task, using block-max pruning.

A block is a group of nearby vectors. Its per-dimension maximum and minimum bound the score of all
its vectors, so a query scans blocks in descending order of upper bound and stops at the first bound
below its k-th score. See Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with
Block-Max Pruning" (2024).
"""

import math
from collections.abc import Sequence

import numpy as np

# Factor by which the search depth (blocks considered per query) grows each round.
WAVE_GROWTH = 8

NO_SCORE, _MAX_SCORE = -(2**63), 2**63 - 1


def select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the narrowest float type with exact dot products, else ``object`` (Python ints)."""
    max_magnitudes = [
        np.abs(matrix, dtype=float).max(initial=1) for matrix in (queries, vectors)
    ]
    score_bound = math.prod(max_magnitudes) * queries.shape[1]
    return (
        np.float32 if score_bound < 2**24 else float if score_bound < 2**52 else object
    )


def _as_scores(dot_products: np.ndarray) -> np.ndarray:
    return np.clip(dot_products, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def score_upper_bounds(
    maxima: np.ndarray, minima: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the dot product upper bound for each group of vectors (rows) and query (columns)."""
    return _as_scores(
        maxima @ np.maximum(queries, 0).T + minima @ np.minimum(queries, 0).T
    )


def partition_vectors(vectors: np.ndarray, block_size: int) -> list[np.ndarray]:
    """Repeatedly bisect vectors on the highest-variance dimension; return row indices per block."""
    blocks, pending = [], [np.arange(len(vectors))]
    while pending:
        rows = pending.pop()
        if len(rows) <= block_size:
            blocks.append(rows)
            continue
        split_dim = vectors[rows].var(axis=0).argmax()
        rows = rows[np.argsort(vectors[rows, split_dim], kind="stable")]
        mid = math.ceil(len(rows) / block_size) // 2 * block_size
        pending += [rows[mid:], rows[:mid]]
    return blocks


class _TopK:
    """Running top-k ``scores`` and their ``ids`` for each query, best first."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self._query_ids, self._k = query_ids, k
        self.scores, self.ids = np.full((2, len(query_ids), k), NO_SCORE)
        self.kth = self.scores[:, -1]

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, dot_products: np.ndarray
    ) -> None:
        """Merge the ``dot_products`` of candidates (rows) and queries (columns) into the top k."""
        top = _as_scores(dot_products.max(axis=0))
        kth = self.kth[query_idx]
        can_improve = (top > kth) | (
            (top == kth) & (ids.min() < self.ids[query_idx, -1])
        )
        if not can_improve.any():
            return
        query_idx = query_idx[can_improve]
        scores = _as_scores(dot_products[:, can_improve].T)
        scores[ids == self._query_ids[query_idx, None]] = NO_SCORE
        merged_scores = np.hstack([self.scores[query_idx], scores])
        merged_ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, scores.shape)]
        )
        top_k_idx = np.lexsort([merged_ids, ~merged_scores])[:, : self._k]
        self.scores[query_idx] = np.take_along_axis(merged_scores, top_k_idx, axis=1)
        self.ids[query_idx] = np.take_along_axis(merged_ids, top_k_idx, axis=1)


class BlockIndex:
    """An index of vector blocks, with each block's per-dimension minimum and maximum."""

    def __init__(
        self, ids: Sequence[np.ndarray], blocks: Sequence[np.ndarray], dtype: type
    ):
        self._ids = ids
        self._forward = [block.astype(dtype) for block in blocks]
        self._highest = np.stack([block.max(axis=0) for block in self._forward])
        self._lowest = np.stack([block.min(axis=0) for block in self._forward])
        self.blocks_scored = 0

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | int = NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k scores and ids, best first, excluding the query's own id.

        Each query scans its own ranking of the blocks in rounds of increasing depth. In a round, a
        block is scored with one matrix product for all queries that have reached it. Blocks whose
        bound is below a query's threshold, its k-th score from another search, are pruned.
        """
        queries = queries.astype(self._highest.dtype)
        top_k = _TopK(ids, k)
        bounds = score_upper_bounds(self._highest, self._lowest, queries)
        sorted_bounds = np.sort(bounds, axis=0)[::-1]
        pending = bounds >= thresholds
        depth = 1
        # A block that can only tie must still be scanned, as it may contain a smaller id.
        while (pending := pending & (bounds >= top_k.kth)).any():
            to_scan = pending & (
                bounds >= sorted_bounds[min(depth, len(sorted_bounds)) - 1]
            )
            for block in np.flatnonzero(to_scan.any(axis=1)):
                query_idx = np.flatnonzero(
                    to_scan[block] & (bounds[block] >= top_k.kth)
                )
                top_k.offer(
                    query_idx,
                    self._ids[block],
                    self._forward[block] @ queries[query_idx].T,
                )
                self.blocks_scored += len(query_idx)
            pending = pending & ~to_scan
            depth = depth * WAVE_GROWTH
        return top_k.scores, top_k.ids
