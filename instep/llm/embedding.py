"""Input embeddings for the toxicity network: a word vector and a subword vector for each word.

Feature hashing replaces a vocabulary. Each word and byte n-gram is hashed to two rows of a trained
table and takes the element-wise value with the smaller magnitude. A benign word therefore looks
toxic only if both of its rows collide with toxic words.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from instep.llm.arrays import (
    byte_lengths,
    join_utf8,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    split_words,
)
from instep.llm.checksums import crc32_of_slices
from instep.llm.recurrent import sigmoid

GRAM_BYTES = (4, 5, 6)

_PUNCTUATION = string.punctuation + "«»“”„‘’¿¡…"

# Odd multipliers that hash an integer key to its two table rows.
_MULTIPLIERS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)

# Priors: the fraction of words or n-grams that are toxicity markers, and the accuracy of a marker.
_MARKER_SHARE, _MARKER_ACCURACY = 2e-4, 0.999

# Scales the sum of a word's n-gram vectors, so one spurious n-gram weighs less than a whole stem.
_GRAM_SCALE = 0.4

_WORDS_AT_ONCE, _GRAMS_AT_ONCE = 1 << 12, 1 << 15


class Texts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index into ``words``, with ``counts`` codes per text."""

    words: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Tokenize texts into lowercase words, stripping leading and trailing punctuation."""
        tokens, counts = split_words(texts)
        tokens = tokens.dictionary_encode()
        normalized = pc.utf8_lower(
            pc.utf8_trim(tokens.dictionary, _PUNCTUATION)
        ).dictionary_encode()
        return cls(
            normalized.dictionary,
            normalized.indices.to_numpy()[tokens.indices.to_numpy()],
            counts,
        )

    def each(self) -> list[np.ndarray]:
        """Return one array of codes per text."""
        return np.split(self.codes, lengths_to_offsets(self.counts)[1:])[:-1]


class Lexicon(NamedTuple):
    """Embedding row indices for words and their n-grams, with the two hashes on the first axis."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, table_bits: int) -> "Lexicon":
        """Hash each word and its byte n-grams, appending an empty word used to pad windows.

        N-grams include a space on either side of the word.
        """
        lengths = np.append(byte_lengths(words), 0)
        data = b" " + join_utf8(words, " ") + b" "
        starts = lengths_to_offsets(lengths + 1)[:-1]
        checksums = crc32_of_slices(np.frombuffer(data, np.uint8), starts + 1, lengths)
        counts = np.maximum(lengths[:, None] + 3 - np.array(GRAM_BYTES), 0)
        masks = np.array([256**size - 1 for size in GRAM_BYTES], np.uint64)
        ngrams = sliding_uint64(data)[
            ranges(np.repeat(starts, len(GRAM_BYTES)), counts.ravel())
        ]
        ngrams &= np.repeat(np.tile(masks, len(lengths)), counts.ravel())
        rows = (_rows(keys, table_bits) for keys in (checksums, ngrams))
        return cls(*rows, lengths_to_offsets(counts.sum(axis=1)))

    def select(self, codes: np.ndarray) -> "Lexicon":
        """Return a lexicon of the words with the given ``codes``."""
        starts = self.gram_offsets[codes]
        counts = self.gram_offsets[codes + 1] - starts
        gram_rows = self.gram_rows[:, ranges(starts, counts)]
        return Lexicon(self.word_rows[:, codes], gram_rows, lengths_to_offsets(counts))


def _rows(keys: np.ndarray, table_bits: int) -> np.ndarray:
    return (keys * _MULTIPLIERS >> np.uint64(64 - table_bits)).astype(np.int32)


def _min_magnitude_lookup(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    first, second = table.take(rows, axis=0).astype(np.float32, copy=False)
    return np.where(np.abs(first) <= np.abs(second), first, second)


def _marker_log_likelihood_ratios(
    sizes: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return each text's weighted log-likelihood ratio of containing a marker vs. another word.

    Ordinary words occur in proportion to text size, so short toxic texts are the most informative.
    """
    expected = np.where(labels, np.sqrt(sizes), sizes)
    expected /= np.bincount(labels, sample_weights * expected)[labels]
    expected *= np.where(labels, _MARKER_ACCURACY, 1 - _MARKER_ACCURACY)
    return sample_weights * np.log(expected * (sample_weights @ sizes) / sizes)


def _init_embedding_table(
    rows: np.ndarray, log_ratios: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a table whose first column is the probability that a row's features mark toxicity.

    A label does not locate the toxic span in a long text, so this initialization guides training.
    """
    table = np.zeros(shape, np.float32)
    row_log_ratios = np.bincount(
        rows.ravel(), np.tile(log_ratios, len(rows)), len(table)
    )
    table[:, 0] = sigmoid(np.log(_MARKER_SHARE) + row_log_ratios)
    return table


@dataclass(frozen=True)
class Embedding:
    """Word and n-gram embedding tables, with one row per hash bucket."""

    word_vectors: np.ndarray
    gram_vectors: np.ndarray

    @classmethod
    def initial(
        cls,
        texts: Texts,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        table_bits: int,
        dim: int,
    ) -> "Embedding":
        """Initialize ``dim``-dimensional embeddings from texts weighted by ``sample_weights``."""
        unique_codes = [np.unique(codes) for codes in texts.each()]
        sizes = np.array([len(codes) + 1.0 for codes in unique_codes])
        word_log_ratios = np.zeros(len(texts.words) + 1)
        for codes, log_ratio in zip(
            unique_codes, _marker_log_likelihood_ratios(sizes, labels, sample_weights)
        ):
            word_log_ratios[codes] += log_ratio
        word_rows, gram_rows, offsets = Lexicon.of(texts.words, table_bits)
        gram_log_ratios = np.repeat(word_log_ratios, np.diff(offsets))
        shape = (2**table_bits, dim)
        return cls(
            _init_embedding_table(word_rows, word_log_ratios, shape),
            _init_embedding_table(gram_rows, gram_log_ratios, shape),
        )

    def astype(self, dtype: type) -> "Embedding":
        """Return a copy with both tables cast to ``dtype``."""
        return Embedding(
            *(t.astype(dtype) for t in (self.word_vectors, self.gram_vectors))
        )

    def vectors(self, lexicon: Lexicon) -> np.ndarray:
        """Return each word's vector concatenated with the tanh of its scaled n-gram vector sum."""
        word_vectors = _min_magnitude_lookup(self.word_vectors, lexicon.word_rows)
        gram_sums = np.zeros_like(word_vectors)
        gram_to_word = parent_indices(np.diff(lexicon.gram_offsets))
        for offset in range(0, len(gram_to_word), _GRAMS_AT_ONCE):
            word_idx = gram_to_word[offset : offset + _GRAMS_AT_ONCE]
            gram_vectors = _min_magnitude_lookup(
                self.gram_vectors,
                lexicon.gram_rows[:, offset : offset + _GRAMS_AT_ONCE],
            )
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            gram_sums[word_idx[starts]] += np.add.reduceat(gram_vectors, starts)
        return np.hstack([word_vectors, np.tanh(_GRAM_SCALE * gram_sums)])

    def vectors_of(self, words: pa.Array, table_bits: int) -> np.ndarray:
        """Return the ``vectors`` for ``words``, building the lexicon in batches to bound memory."""
        embeddings = np.empty(
            (len(words) + 1, 2 * self.word_vectors.shape[1]), np.float32
        )
        for offset in range(0, len(embeddings), _WORDS_AT_ONCE):
            # Each lexicon ends with the padding word, whose row the next batch overwrites.
            lexicon = Lexicon.of(words[offset : offset + _WORDS_AT_ONCE], table_bits)
            embeddings[offset : offset + _WORDS_AT_ONCE + 1] = self.vectors(lexicon)
        return embeddings

    def adjust(
        self, lexicon: Lexicon, vectors: np.ndarray, updates: np.ndarray
    ) -> None:
        """Apply an in-place gradient step that moves ``vectors`` by approximately ``updates``."""
        word_updates, subword_updates = np.hsplit(updates, 2)
        sum_updates = (
            _GRAM_SCALE * subword_updates * (1 - np.hsplit(vectors, 2)[1] ** 2)
        )
        gram_updates = np.repeat(sum_updates, np.diff(lexicon.gram_offsets), axis=0)
        for word_rows, gram_rows in zip(lexicon.word_rows, lexicon.gram_rows):
            np.add.at(self.word_vectors, word_rows, word_updates)
            np.add.at(self.gram_vectors, gram_rows, gram_updates)
