"""Suffix array utilities for short symbol sequences that fit in a task's memory."""

import numpy as np


def sort_by_doubling(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique.

    Only tied suffixes are re-sorted, so text with few repeats costs about one sort.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    width = 1
    while True:
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        if not tied.size:
            return suffix_array
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * size + rank[suffixes + width]
        key_order = np.argsort(keys)
        suffix_array[tied], keys, width = (
            suffixes[key_order],
            keys[key_order],
            2 * width,
        )


def sort_by_grouping(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative symbols in linear time, without recursion.

    Suffixes are first grouped by their longest Lyndon prefix; the order within each group then
    follows from the suffixes that come after those prefixes. See Baier, "Linear-time Suffix
    Sorting - A New Approach for Suffix Array Construction" (2016).
    """
    group, prev_smaller = _lyndon_groups(np.append(symbols, -1))
    # A suffix's position is induced from the next smaller suffix to its right. The suffixes induced
    # by a given suffix lie on the chain of previous-smaller pointers that starts just before it.
    suffix_array = [len(symbols)] * len(group)
    next_slot = list(range(len(group)))
    for suffix in suffix_array:
        candidate = suffix - 1
        while group_start := group[candidate]:
            suffix_array[next_slot[group_start]] = candidate
            next_slot[group_start] += 1
            group[candidate] = 0
            candidate = prev_smaller[candidate]
    return np.array(suffix_array[1:], np.int64)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id (the group's first rank) and previous smaller suffix, or -1.

    The last symbol must be the smallest. It is the sentinel in group 0, where every pointer chain
    terminates via index -1.
    """
    symbol_order = np.argsort(symbols, kind="stable")
    starts = np.flatnonzero(np.diff(symbols[symbol_order], prepend=-2))
    group = starts[np.searchsorted(symbols[symbol_order[starts]], symbols)].tolist()
    prev_smaller = [-1] * len(group)
    members: list[list[int] | None] = [None] * len(group)
    group_end = [0] * len(group)
    for start, suffixes in zip(starts.tolist(), np.split(symbol_order, starts[1:])):
        members[start], group_end[start] = suffixes.tolist(), start + len(suffixes)

    for current_group in range(len(group) - 1, 0, -1):
        if not members[current_group]:
            continue
        # The highest unprocessed group's prefix is final. It extends the prefix of each previous
        # smaller suffix, once for every member that points to that suffix.
        repeat_counts: dict[int, int] = {}
        for suffix in members[current_group]:
            if group[suffix] == current_group:
                prev = suffix - 1
                while group[prev] >= current_group:
                    prev = prev_smaller[prev]
                prev_smaller[suffix] = prev
                repeat_counts[prev] = repeat_counts.get(prev, 0) + 1
        repeat_counts.pop(-1, None)
        members[current_group] = None

        groups_by_count: list[dict[int, list[int]]] = [{}]
        for suffix, count in repeat_counts.items():
            while len(groups_by_count) < count:
                groups_by_count.append({})
            groups_by_count[count - 1].setdefault(group[suffix], []).append(suffix)
        # Split extended suffixes off the upper end of their group, highest repeat count first.
        for extended in reversed(groups_by_count):
            for old_group, suffixes in extended.items():
                new_group = group_end[old_group] - len(suffixes)
                group_end[old_group] = new_group
                members[new_group], group_end[new_group] = suffixes, new_group + len(
                    suffixes
                )
                for suffix in suffixes:
                    group[suffix] = new_group
    return group, prev_smaller


def compute_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    The last symbol must be unique. Only irreducible pairs, which can't be extended to the left, are
    compared; the other values are derived from them. See Karkkainen, Manzini and Puglisi,
    "Permuted Longest-Common-Prefix Array" (2009).
    """
    positions = np.arange(len(symbols))
    prev = np.empty_like(suffix_array)
    prev[suffix_array] = np.roll(suffix_array, 1)
    lengths = np.zeros_like(positions)
    needs_comparison = (symbols == symbols[prev]) & (
        np.roll(symbols, 1) != symbols[prev - 1]
    )
    pending, width = positions[needs_comparison], 2
    while pending.size:
        offsets = lengths[pending, None] + np.arange(width)
        current_symbols, prev_symbols = (
            symbols.take(starts[:, None] + offsets, mode="clip")
            for starts in (pending, prev[pending])
        )
        mismatches = current_symbols != prev_symbols
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending = pending[~has_mismatch]
        width = min(2 * width, len(symbols) // max(pending.size, 1))
    return (np.maximum.accumulate(lengths + positions) - positions)[suffix_array]


def previous_smaller(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each index in ``places``, return the nearest earlier index with a smaller value, or -1.

    Each search skips aligned blocks with no smaller value, in increasing and then decreasing size.
    """
    minima = [values]
    while len(minima[-1]) > 1:
        minima.append(np.minimum(minima[-1][:-1:2], minima[-1][1::2]))
    cursor, target = places.copy(), values[places]
    for level, blocks in enumerate(minima):
        at_block = np.flatnonzero(cursor & -cursor == 1 << level)
        cursor[at_block] -= (
            blocks[(cursor[at_block] >> level) - 1] >= target[at_block]
        ) << level
    for level, blocks in reversed(list(enumerate(minima))):
        in_block = np.flatnonzero(cursor & -cursor > 1 << level)
        cursor[in_block] -= (
            blocks[(cursor[in_block] >> level) - 1] >= target[in_block]
        ) << level
    return cursor - 1
