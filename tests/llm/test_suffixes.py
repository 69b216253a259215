from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from instep.llm.suffixes import (
    compute_lcp_array,
    previous_smaller,
    sort_by_doubling,
    sort_by_grouping,
)

repeated_runs = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=5), st.integers(1, 6))
)
sequences = repeated_runs.map(
    lambda runs: [n for run, repeats in runs for n in run * repeats]
)


def reference_suffix_array(symbols: list[int]) -> list[int]:
    return sorted(range(len(symbols)), key=lambda start: symbols[start:])


@settings(max_examples=500, deadline=None)
@given(sequences)
def test_grouping_matches_reference_suffix_array(symbols):
    assert sort_by_grouping(
        np.array(symbols, np.int32)
    ).tolist() == reference_suffix_array(symbols)


@settings(deadline=None)
@given(sequences)
def test_prefix_doubling_and_lcp_array_match_reference(symbols):
    symbols = [*symbols, 0]
    order = sort_by_doubling(np.array(symbols))
    assert order.tolist() == reference_suffix_array(symbols)
    expected = [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in zip(order, order[1:])
    ]
    assert compute_lcp_array(np.array(symbols), order).tolist() == [0, *expected]


@settings(deadline=None)
@given(sequences)
def test_previous_smaller_matches_brute_force_search(values):
    expected = [
        max((left for left in range(index) if values[left] < value), default=-1)
        for index, value in enumerate(values)
    ]
    assert (
        previous_smaller(np.array(values), np.arange(len(values))).tolist() == expected
    )
