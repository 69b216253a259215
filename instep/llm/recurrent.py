"""A bidirectional GRU with attention pooling, implemented in NumPy.

The network outputs one logit per sequence. Arrays have shape (step, direction, unit, batch), so
both directions are computed in one operation. See Cho et al., "Learning Phrase
Representations using RNN Encoder-Decoder for Statistical Machine Translation" (2014).
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """A batch's ``logits`` and the activations that ``gradients`` needs for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so every logit starts at 0."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "state": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": np.zeros(2 * units),
        "output": np.zeros(2 * units),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, vectors: np.ndarray) -> ForwardCache:
    """Run the forward pass on ``vectors`` of shape (step, input, batch)."""
    steps, _, batch_size = vectors.shape
    units = weights["state"].shape[-1]
    inputs = np.stack([vectors, vectors[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, units, batch_size), vectors.dtype)
    gates = []
    for step in range(steps):
        input_proj = weights["input"] @ inputs[step] + weights["gate_bias"]
        state_proj = weights["state"] @ states[step]
        gate_values = sigmoid(input_proj[:, units:] + state_proj[:, units:])
        reset = gate_values[:, :units]
        update = gate_values[:, units:]
        candidate = np.tanh(input_proj[:, :units] + reset * state_proj[:, :units])
        states[step + 1] = candidate + update * (states[step] - candidate)
        gates.append((reset, update, candidate, state_proj[:, :units]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = weights["attention"] @ outputs
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tub->ub", attention, outputs)
    logits = weights["output"] @ pooled + weights["bias"]
    return ForwardCache(logits, inputs, states, gates, outputs, attention, pooled)


def gradients(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients for weights and input vectors."""
    units = weights["state"].shape[-1]
    d_values = cache.attention * d_logits
    d_attention_scores = d_values * (weights["output"] @ (cache.outputs - cache.pooled))
    d_outputs = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_attention_scores[:, None]
    )
    d_states = np.stack([d_outputs[:, :units], d_outputs[::-1, units:]], axis=1)

    d_input_proj = []
    d_state_proj = []
    d_recurrent = 0
    for step in reversed(range(len(cache.gates))):
        reset, update, candidate, state_proj = cache.gates[step]
        d_state = d_states[step] + d_recurrent
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * state_proj * reset * (1 - reset)
        d_update = d_state * (cache.states[step] - candidate) * update * (1 - update)
        d_input_proj.append(np.concatenate([d_candidate, d_reset, d_update], axis=1))
        d_state_proj.append(
            np.concatenate([d_candidate * reset, d_reset, d_update], axis=1)
        )
        d_recurrent = d_state * update + weights["state"].mT @ d_state_proj[-1]

    d_input_proj = np.stack(d_input_proj[::-1])
    d_state_proj = np.stack(d_state_proj[::-1])
    d_inputs = weights["input"].mT @ d_input_proj
    d_weights = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "state": (d_state_proj @ cache.states[:-1].mT).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("tb,tub->u", d_attention_scores, cache.outputs),
        "output": cache.pooled @ d_logits,
        "bias": d_logits.sum(keepdims=True),
    }
    return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer that updates weights in place; see Kingma and Ba, "Adam" (2015)."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, grads: Weights, lr_scale: float = 1.0) -> None:
        """Apply one update, scaling the learning rate by ``lr_scale``."""
        self._steps += 1
        lr = (
            lr_scale
            * self._rate
            * (1 - 0.999**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.001 * (grad**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
