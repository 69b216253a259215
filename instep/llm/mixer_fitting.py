"""Fit the initial mixer used for every text, training on all bits of a corpus.

The mixer's only inputs for a bit are the gate and each context's log odds. Quantizing the log odds
to a few *levels* gives a fixed number of input combinations. Their histogram is additive, like the
context counts, and is a sufficient statistic for logistic regression.
"""

import numpy as np

from instep.llm.context_mixing import (
    GATES,
    KNOTS,
    ODDS_STEPS,
    Contexts,
    Corpus,
    Mixer,
    word_masks,
)

_INPUT_BINS_PER_GATE = 1 << 17

# L2 regularization toward the untrained weights, which stabilizes rarely seen gates.
_PRIOR_STRENGTH = 10.0

_MAX_STEPS, _TOLERANCE = 50, 1e-4


def _level_count(num_tables: int) -> int:
    """Return the number of levels, odd so that an unseen context's zero log odds stay exact."""
    return max(n for n in range(1, 128, 2) if n**num_tables <= _INPUT_BINS_PER_GATE)


def input_histogram_shape(num_tables: int) -> tuple[int, ...]:
    """Return the input histogram's shape: a gate axis, then one level axis per table."""
    return GATES, *[_level_count(num_tables)] * num_tables


def quantize_log_odds(log_odds: np.ndarray, num_tables: int) -> np.ndarray:
    """Quantize each byte of ``log_odds``, with finer levels near zero (even odds)."""
    num_levels = _level_count(num_tables)
    scaled = np.arange(256).astype(np.int8) / 128
    levels = (
        np.rint(np.sign(scaled) * np.sqrt(abs(scaled)) * num_levels / 2)
        + num_levels // 2
    )
    return (
        levels.clip(0, num_levels - 1)
        .astype(np.uint8)
        .take(log_odds.view(np.uint8))
        .view(log_odds.dtype)
    )


def count_situations(
    contexts: Contexts, levels: np.ndarray, corpus: Corpus, counts: np.ndarray
) -> None:
    """Add each corpus bit to the histogram ``counts``, using the quantized tables in ``levels``."""
    for values, histories, frequencies in contexts.tallies(corpus):
        in_word = word_masks(histories)
        gates = (np.bitwise_count(in_word) >> 2) + np.arange(2, dtype=np.uint32)[
            :, None
        ]
        # As in the tables, each of a nibble's four bits occupies one byte of a packed integer.
        bin_indices = (gates * 0x01010101).view(np.uint8).astype(np.int32)
        for table, cells in zip(levels, contexts.cells(values, histories, in_word)):
            bin_indices *= counts.shape[-1]
            bin_indices += table.take(cells, mode="clip").view(np.uint8)
        bit_frequencies = np.tile(frequencies.astype(counts.dtype).repeat(4), 2)
        np.add.at(
            counts.reshape(-1), bin_indices.ravel().astype(np.intp), bit_frequencies
        )


def _fit_logistic_regression(
    inputs: np.ndarray,
    frequencies: np.ndarray,
    prior: np.ndarray,
    offset: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit weights by Newton's method, minimizing regularized, frequency-weighted log loss."""

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, -offset - weights @ inputs)
        return (
            frequencies @ log_loss
            + _PRIOR_STRENGTH / 2 * np.square(weights - prior).sum()
        )

    weights = prior.astype(np.float64)
    for _ in range(_MAX_STEPS):
        errors = np.exp(-np.logaddexp(0, offset + weights @ inputs))
        neg_gradient = inputs @ (frequencies * errors) - _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (inputs * (frequencies * errors * (1 - errors))) @ inputs.T
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(prior)), neg_gradient
        )
        current_loss = compute_loss(weights)
        while (
            abs(step).max() > _TOLERANCE and compute_loss(weights + step) > current_loss
        ):
            step /= 2
        if abs(step).max() <= _TOLERANCE:
            break
        weights += step
    return weights


def fit_mixer(counts: np.ndarray) -> Mixer:
    """Fit each gate's weights, then the output correction, to the input histogram ``counts``."""
    mixer = Mixer.untrained(counts.ndim - 1)
    num_levels = counts.shape[-1]
    signed_roots = (np.arange(num_levels) - num_levels // 2) / (num_levels / 2)
    log_odds_by_level = signed_roots * abs(signed_roots) * 128 / ODDS_STEPS
    logits, frequencies = [], []
    for gate, gate_counts in enumerate(counts):
        nonzero_bins = gate_counts.nonzero()
        inputs = log_odds_by_level[np.stack(nonzero_bins)]
        frequencies.append(gate_counts[nonzero_bins].astype(np.float64))
        mixer.weights[:, gate] = _fit_logistic_regression(
            inputs, frequencies[-1], mixer.weights[:, gate]
        )
        logits.append(mixer.weights[:, gate] @ inputs)
    logits, frequencies = np.concatenate(logits), np.concatenate(frequencies)
    clipped_logits = np.stack([logits.clip(-knot, knot) for knot in KNOTS])
    mixer.correction[:] = _fit_logistic_regression(
        clipped_logits, frequencies, mixer.correction, logits
    )
    return mixer
