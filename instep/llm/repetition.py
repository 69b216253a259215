"""A quality filter that detects repetition within a text using a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from instep.llm.arrays import (
    map_in_batches,
    lengths_to_offsets,
    parent_indices,
    ranges,
    build_span_lists,
    split_words,
)
from instep.llm.frames import with_struct_fields
from instep.llm.suffixes import compute_lcp_array, previous_smaller, sort_by_doubling

_PORTION_BYTES = 1 << 19

_METRICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_repeats BIGINT, longest_repeat BIGINT,
    covered_words BIGINT, covered_chars BIGINT,
    repeat_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>"""


@dataclass(frozen=True)
class RepetitionLimits:
    """The minimum repeat length and the thresholds above which a text is rejected."""

    min_words: int = 5
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 100


def _maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one start offset and the length of each maximal repeat, plus a coverage mask.

    Suffixes with a common prefix form an LCP interval, and that prefix is right-maximal. It is
    also left-maximal if the symbols preceding those suffixes differ.
    """
    suffix_array = sort_by_doubling(symbols)
    lcp = compute_lcp_array(symbols, suffix_array)
    ranks = np.flatnonzero(lcp >= min_length)
    last_index = len(symbols) - 1
    left = previous_smaller(lcp, ranks)
    right = last_index - previous_smaller(lcp[::-1], last_index - ranks) - 1
    preceding_changes = np.cumsum(np.diff(symbols[suffix_array - 1], prepend=0) != 0)
    is_maximal = preceding_changes[right] > preceding_changes[left]
    ranks, left = ranks[is_maximal], left[is_maximal]

    repeat_ends = np.zeros_like(suffix_array)
    for starts in (suffix_array[ranks - 1], suffix_array[ranks]):
        np.maximum.at(repeat_ends, starts, starts + lcp[ranks])
    covered = np.maximum.accumulate(repeat_ends) > np.arange(len(symbols))
    left, lengths = np.divmod(np.unique(left * len(symbols) + lcp[ranks]), len(symbols))
    return suffix_array[left], lengths, covered


def _compute_repetition_metrics(texts: pa.Array, min_words: int) -> pa.Array:
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Give each text its own symbol range and end sentinel, so no repeat spans two texts.
    text_ids = parent_indices(word_counts + 1)
    starts = lengths_to_offsets(word_counts + 1)[:-1]
    symbols = text_ids * (len(encoded.dictionary) + 1)
    char_counts = np.zeros_like(text_ids)
    word_positions = ranges(starts, word_counts)
    symbols[word_positions] += codes + 1
    char_counts[word_positions] = pc.utf8_length(encoded.dictionary).to_numpy()[codes]

    repeat_starts, lengths, covered = _maximal_repeats(symbols, min_words)
    longest = np.zeros_like(starts)
    np.maximum.at(longest, text_ids[repeat_starts], lengths)
    edges = np.flatnonzero(np.diff(covered, prepend=False))
    bounds = edges - starts[text_ids[edges]]
    spans_per_text = np.bincount(text_ids[edges[::2]], minlength=len(texts))
    metrics = {
        "n_words": word_counts,
        "word_chars": np.add.reduceat(char_counts, starts),
        "n_repeats": np.bincount(text_ids[repeat_starts], minlength=len(texts)),
        "longest_repeat": longest,
        "covered_words": np.add.reduceat(covered, starts, dtype=np.int64),
        "covered_chars": np.add.reduceat(char_counts * covered, starts),
        "repeat_spans": build_span_lists(spans_per_text, bounds[::2], bounds[1::2]),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def evaluate_repetition(
    documents: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each document, without a shuffle.

    A *repeat* is a sequence of at least ``min_words`` words that occurs at least twice in the text,
    overlaps included, and would have fewer occurrences if it were extended. Adds:

    - ``n_words`` and ``word_chars``, the number of code points in all words;
    - ``n_repeats`` and ``longest_repeat``, measured in words;
    - ``repeat_spans``, the union of all occurrences as half-open ranges of word indices;
    - ``covered_words``, ``covered_chars`` and ``covered_fraction`` (of code points);
    - ``kept``, true unless that fraction or the longest repeat exceeds its limit.

    Rows are evaluated independently. Null or blank texts have no repeats and are kept.
    """
    if limits.min_words < 1:
        raise ValueError("min_words must be at least 1")

    @arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return map_in_batches(
            partial(_compute_repetition_metrics, min_words=limits.min_words),
            texts,
            _PORTION_BYTES,
        )

    fraction = col("covered_chars") / greatest("word_chars", lit(1))
    within_repeat_limit = col("longest_repeat") <= limits.max_repeat_words
    return with_struct_fields(documents, compute_metrics(text_column)).withColumns(
        {
            "covered_fraction": fraction,
            "kept": within_repeat_limit & (fraction <= limits.max_covered_fraction),
        }
    )
