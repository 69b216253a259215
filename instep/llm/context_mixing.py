"""A language model that predicts one bit at a time by logistic mixing of hashed contexts.

A *context* is a suffix of the eight preceding bytes. Each has its own table, where its hash selects
a *slot* of nibble counts, from which the odds of each bit are derived. A mixer computes a weighted
sum of the contexts' log odds, using the weight set selected by a *gate*: the position in the word.
A final calibration map adjusts the sum based on its confidence. Both are updated online. See
Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005).

All log odds here are those of the observed next bit, so the bit values are never needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from instep.llm.arrays import lengths_to_offsets, ranges

# Tables store log odds quantized to int8, with this many steps per unit.
ODDS_STEPS = 12

# Pseudocount added to each bit value for smoothing.
PRIOR_COUNT = 0.25

# One gate per combination of word prefix length (0 to 8 bytes) and nibble (high or low).
GATES = 18

# Knots of the calibration map and the clipping limit for predictions, both in log odds.
KNOTS, MAX_LOG_ODDS = (1, 4), 20

# The mixer updates after each block of a text. Block size grows with the offset, within this range.
MIN_BLOCK_BYTES, MAX_BLOCK_BYTES = 32, 2048

_BYTES_AT_ONCE = 1 << 15
_SLOTS_PER_BATCH = 1 << 14
_BYTES_PER_SORT = 1 << 22

_SPACES, _LOW_BITS, _HIGH_BITS = (
    np.uint64(byte * 0x0101010101010101) for byte in (32, 1, 128)
)

# Odd multipliers for hashing a context and the nibble that follows it.
_OF_CONTEXT = np.uint64(0x9E3779B97F4A7C15)
_OF_HALF = np.uint64(0xC2B2AE3D27D4EB4F)


class Corpus(NamedTuple):
    """Texts in one byte buffer, each preceded by eight line feeds as its initial context.

    Byte positions (``places``) are offsets from the start of the first text.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Corpus":
        """Build a corpus, ending each text with a line feed. Texts must not contain line feeds."""
        lengths = np.array([len(text) + 1 for text in texts], np.int64)
        return cls(
            (b"\n" * 8).join([b"", *texts, b""]),
            lengths_to_offsets(lengths + 7)[:-1],
            lengths,
        )

    def at(self, places: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes at ``places``, and the eight before each as a big-endian uint64."""
        values = np.frombuffer(self.data, np.uint8)[8:]
        histories = np.ndarray(len(values), ">u8", self.data, strides=(1,))
        return values[places], histories[places].astype(np.uint64)

    def sweep(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bytes and histories of all texts in batches, skipping the padding."""
        in_text = np.ones(max(len(self.data) - 8, 0), bool)
        in_text[(self.starts + self.lengths)[:, None] + np.arange(7)] = False
        for offset in range(0, len(in_text), _BYTES_AT_ONCE):
            places = slice(offset, offset + _BYTES_AT_ONCE)
            values, histories = self.at(places)
            yield values[in_text[places]], histories[in_text[places]]


def word_masks(histories: np.ndarray) -> np.ndarray:
    """Return a bitmask selecting the bytes after the last space in each history."""
    space_xor = histories ^ _SPACES
    masks = space_xor - _LOW_BITS
    masks &= np.invert(space_xor, out=space_xor)
    masks &= _HIGH_BITS
    masks &= np.negative(masks, out=space_xor)
    masks >>= np.uint64(7)
    masks -= np.uint64(1)
    return masks


class NgramCounts(NamedTuple):
    """Bytes with their histories and occurrence counts (``times``)."""

    values: np.ndarray
    histories: np.ndarray
    times: np.ndarray


def _count_ngrams(ngrams: np.ndarray) -> Iterator[NgramCounts]:
    """Count packed n-grams (seven history bytes plus the next byte), sorting the input in place."""
    # Sorting by the most recent bytes first improves cache locality for the low-order contexts.
    ngrams.byteswap(inplace=True).sort()
    for offset in range(0, len(ngrams), _BYTES_AT_ONCE):
        batch = ngrams[offset : offset + _BYTES_AT_ONCE]
        bounds = np.flatnonzero(
            np.concatenate([[True], batch[1:] != batch[:-1], [True]])
        )
        distinct = batch[bounds[:-1]].byteswap()
        yield NgramCounts(
            distinct.astype(np.uint8), distinct >> np.uint64(8), np.diff(bounds)
        )


@dataclass(frozen=True)
class Contexts:
    """One context of the last n bytes for each n in ``orders``, plus the current word prefix.

    Each has ``2 ** slot_bits`` slots of 64 bytes. Contexts whose hashes collide share a slot.
    """

    orders: tuple[int, ...] = (2, 4, 6)
    slot_bits: int = 18

    def __post_init__(self):
        if (
            not all(0 <= order <= 8 for order in self.orders)
            or not 1 <= self.slot_bits <= 24
        ):
            raise ValueError("orders must be from 0 to 8, and slot_bits from 1 to 24")

    @property
    def shape(self) -> tuple[int, int]:
        """The number of tables and of *cells* per table, one for each slot and nibble value."""
        return len(self.orders) + 1, 16 << self.slot_bits

    def cells(
        self, values: np.ndarray, histories: np.ndarray, word_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each table's cell indices, shaped (nibble, byte). Each overwrites the previous."""
        nibbles = np.stack([values >> 4, values & 15]).astype(np.uint64)
        high_nibble_hashes = (nibbles[0] + np.uint64(1)) * _OF_HALF
        cells = np.empty_like(nibbles)
        for mask in [*(np.uint64(256**order - 1) for order in self.orders), word_mask]:
            hashes = np.bitwise_and(histories, mask, out=cells[0])
            hashes *= _OF_CONTEXT
            np.add(hashes, high_nibble_hashes, out=cells[1])
            cells >>= np.uint64(64 - self.slot_bits)
            cells <<= np.uint64(4)
            cells |= nibbles
            yield cells.view(np.int64)

    def tallies(self, corpus: Corpus) -> Iterator[NgramCounts]:
        """Yield counts covering every byte of the corpus, partially aggregated by byte and context.

        Short n-grams repeat often in natural language, and sorting is cheaper than table access.
        """
        max_order_mask = np.uint64(256 ** max([1, *self.orders]) - 1)
        ngrams = np.empty(min(len(corpus.data), _BYTES_PER_SORT), np.uint64)
        num_buffered = 0
        for values, histories in corpus.sweep():
            if num_buffered + len(values) > len(ngrams):
                yield from _count_ngrams(ngrams[:num_buffered])
                num_buffered = 0
            # Keep the space before a word, since it marks the word boundary.
            histories &= word_masks(histories) << np.uint64(8) | max_order_mask
            is_packable = histories < np.uint64(1 << 56)
            long_idx = np.flatnonzero(~is_packable)
            yield NgramCounts(
                values[long_idx], histories[long_idx], np.ones(len(long_idx), np.int64)
            )
            packed = (histories << np.uint64(8) | values)[is_packable]
            ngrams[num_buffered : num_buffered + len(packed)] = packed
            num_buffered += len(packed)
        yield from _count_ngrams(ngrams[:num_buffered])

    def count(self, corpus: Corpus, counts: np.ndarray) -> None:
        """Add the corpus's nibble counts in place to ``counts``, which must match ``shape``."""
        for values, histories, frequencies in self.tallies(corpus):
            nibble_counts = np.tile(frequencies.astype(counts.dtype), 2)
            for table, cells in zip(
                counts, self.cells(values, histories, word_masks(histories))
            ):
                np.add.at(table, cells.ravel(), nibble_counts)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Return the log odds of each cell's four bits in order, as int8 values packed in an int32."""
    slots = counts.reshape(-1, 16)
    odds = np.empty((*slots.shape, 4), np.int8)
    for offset in range(0, len(slots), _SLOTS_PER_BATCH):
        batch = slots[offset : offset + _SLOTS_PER_BATCH].astype(np.float64)
        for bit in reversed(range(4)):
            pairs = batch.reshape(len(batch), -1, 2)
            log_counts = np.log(pairs + PRIOR_COUNT)
            quantized = np.rint(ODDS_STEPS * (log_counts - log_counts[..., ::-1])).clip(
                -127, 127
            )
            odds[offset : offset + len(batch), :, bit] = quantized.reshape(
                batch.shape
            ).repeat(8 >> bit, axis=1)
            batch = pairs[..., 0] + pairs[..., 1]
    return odds.view("<i4").reshape(counts.shape)


class Mixer(NamedTuple):
    """Parameters learned online: ``weights`` shaped (table, gate) and a ``correction`` per knot."""

    weights: np.ndarray
    correction: np.ndarray

    @classmethod
    def untrained(cls, num_tables: int) -> "Mixer":
        """Return a mixer that takes the unweighted mean of the contexts' log odds."""
        weights = np.full((num_tables, GATES), 1 / num_tables, np.float32)
        return cls(weights, np.zeros(len(KNOTS), np.float32))


def blocks(length: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and maximum size of each block of a text."""
    start = 0
    while start < length:
        size = min(max(start // 2, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)
        yield start, size
        start += size


@dataclass(frozen=True)
class ByteModel:
    """A model with log ``odds`` tables, the initial ``mixer`` for each text and a learning rate."""

    contexts: Contexts
    odds: np.ndarray
    mixer: Mixer
    learning_rate: float = 0.004

    def read(self, corpus: Corpus) -> tuple[np.ndarray, Mixer]:
        """Return each text's log loss in bits and its final mixer, stacked along the first axis.

        Each text has its own mixer, so its loss is independent of the other texts. Texts are
        processed in lockstep, block by block. Each block is scored before the mixer trains on it.
        """
        bits = np.zeros(len(corpus.lengths))
        mixers = Mixer(
            *(np.repeat(param[None], len(bits), axis=0) for param in self.mixer)
        )
        unfinished = np.arange(len(bits))
        for start, size in blocks(corpus.lengths.max(initial=0)):
            unfinished = unfinished[corpus.lengths[unfinished] > start]
            for offset in range(0, len(unfinished), _BYTES_AT_ONCE // size):
                texts = unfinished[offset : offset + _BYTES_AT_ONCE // size]
                sizes = np.minimum(corpus.lengths[texts] - start, size)
                batch = corpus.at(ranges(corpus.starts[texts] + start, sizes))
                bits[texts] += self._read_blocks(*batch, sizes, mixers, texts)
        return bits, mixers

    def _read_blocks(
        self,
        values: np.ndarray,
        histories: np.ndarray,
        sizes: np.ndarray,
        mixers: Mixer,
        texts: np.ndarray,
    ) -> np.ndarray:
        """Return the log loss of one block per text, and update those texts' mixers in place."""
        num_tables = len(self.odds)
        num_texts = len(texts)
        word_mask = word_masks(histories)
        inputs = np.empty((4, num_tables, 2, len(values)), np.float32)
        for table, cells in enumerate(
            self.contexts.cells(values, histories, word_mask)
        ):
            packed = self.odds[table].take(cells, mode="clip")
            for bit in range(4):
                inputs[bit, table] = packed.astype(np.int8)
                packed >>= 8

        gates = np.repeat(np.arange(num_texts) * GATES, sizes) + (
            np.bitwise_count(word_mask) >> 2
        )
        weight_idx = gates + np.arange(2)[:, None]
        weights = (
            mixers.weights[texts].swapaxes(0, 1).reshape(num_tables, -1) / ODDS_STEPS
        )
        logits = np.einsum(
            "thn,bthn->bhn", weights.take(weight_idx, axis=1, mode="clip"), inputs
        )
        # The correction is piecewise linear, so it is a sum of one ramp function per knot.
        ramps = np.empty((len(KNOTS), *logits.shape), np.float32)
        for knot, ramp in zip(KNOTS, ramps):
            logits.clip(-knot, knot, out=ramp)
        logits += np.einsum(
            "kn,kbhn->bhn", mixers.correction[texts].T.repeat(sizes, axis=1), ramps
        )
        logits.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=logits)
        odds_against = np.exp(np.negative(logits, out=logits), out=logits)
        inverse_probs = 1 + odds_against
        errors = np.divide(odds_against, inverse_probs, out=odds_against)

        # A block's updates are applied at once, so lower the rate on long ones to avoid overshoot.
        rates = self.learning_rate / (1 + sizes / 256)
        starts = lengths_to_offsets(sizes)[:-1]
        grads = np.einsum("bhn,bthn->thn", errors, inputs)
        grad_sums = np.stack(
            [
                np.bincount(weight_idx.ravel(), grad.ravel(), num_texts * GATES)
                for grad in grads
            ]
        )
        grad_sums = (
            grad_sums.reshape(num_tables, num_texts, GATES).swapaxes(0, 1) / ODDS_STEPS
        )
        mixers.weights[texts] += rates[:, None, None] * grad_sums
        grad_sums = np.add.reduceat(
            np.einsum("bhn,kbhn->kn", errors, ramps), starts, axis=1
        )
        mixers.correction[texts] += (rates * grad_sums).T / GATES
        losses = np.log2(inverse_probs.prod(axis=0)).sum(axis=0)
        return np.add.reduceat(losses, starts, dtype=np.float64)
