"""Select documents that resemble a target corpus using importance resampling.

Each corpus is represented by the bucket counts of its hashed word n-grams. A document's weight is
the log likelihood ratio of its n-grams under the target versus the source corpus. Adding Gumbel
noise and taking the top k samples without replacement, in proportion to the likelihood ratio. See
Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    count,
    floor,
    isnull,
    lit,
    log,
    percentile_approx,
    sha2,
    substring,
)

from instep.llm.arrays import (
    byte_lengths,
    map_in_batches,
    join_utf8,
    lengths_to_offsets,
    parent_indices,
    text_batch_slices,
)
from instep.llm.checksums import crc32_of_slices
from instep.llm.frames import (
    ROW_KEY,
    left_join_on_row_key,
    row_key,
    stored,
    materialize_result,
)
from instep.scaling.sequences import with_global_row_number

# Weights and scores are natural logarithms stored as fixed-point integers with this scale factor.
SCALE = 1000

_PORTION_BYTES = 2 << 20

# Rank error, as a fraction of all candidates, of the quantile sketch that finds the score cutoff.
_RANK_ERROR = 0.001


def _build_normalization_table() -> bytes:
    """Build a translation table that lowercases word bytes and maps all others to a space."""
    word_bytes = (string.ascii_letters + string.digits).encode() + bytes(
        range(128, 256)
    )
    return bytes(byte if byte in word_bytes else 32 for byte in range(256)).lower()


_NORMALIZATION_TABLE = _build_normalization_table()


class HashedFeatures(NamedTuple):
    """Word counts per text (``words``), plus the text index and hash bucket of each feature."""

    words: np.ndarray
    texts: np.ndarray
    buckets: np.ndarray


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, their offsets, and the word count per text."""
    data = np.frombuffer(
        (b" " + join_utf8(texts, " ") + b" ").translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = data != 32
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    word_counts = np.diff(
        np.searchsorted(word_starts, lengths_to_offsets(byte_lengths(texts) + 1))
    )
    word_buffer = data[1:][in_word[1:] | in_word[:-1]]
    return (
        word_buffer,
        np.concatenate([[0], np.flatnonzero(word_buffer == 32) + 1]),
        word_counts,
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive integer codes starting at 0."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes all n-grams of up to ``max_words`` words into ``buckets`` buckets using CRC-32.

    A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters, with A-Z
    lowercased. The words of an n-gram are joined by a single space.
    """

    max_words: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or self.buckets < 1:
            raise ValueError("max_words and buckets must be at least 1")

    def of(self, texts: pa.Array) -> HashedFeatures:
        """Compute hashed features for non-null texts, hashing each distinct n-gram only once."""
        data, offsets, word_counts = _tokenize_words(texts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        word_ids = _factorize(
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        )
        text_indices = parent_indices(word_counts)
        remaining_words = lengths_to_offsets(word_counts)[text_indices + 1] - np.arange(
            len(text_indices)
        )

        starts = np.arange(len(text_indices))
        ngram_ids = word_ids
        results = []
        for n in range(1, self.max_words + 1):
            if n > 1:
                in_bounds = remaining_words[starts] >= n
                starts = starts[in_bounds]
                ngram_ids = _factorize(
                    pa.array(
                        ngram_ids[in_bounds] * len(word_ids) + word_ids[starts + n - 1]
                    )
                )
            start_by_ngram = np.empty(ngram_ids.max(initial=-1) + 1, np.int64)
            start_by_ngram[ngram_ids] = starts
            byte_starts = offsets[start_by_ngram]
            checksums = crc32_of_slices(
                data, byte_starts, offsets[start_by_ngram + n] - byte_starts - 1
            )
            results.append(
                (text_indices[starts], (checksums % self.buckets)[ngram_ids])
            )
        return HashedFeatures(word_counts, *map(np.concatenate, zip(*results)))


def _count(
    batches: Iterable[pa.RecordBatch], features: NgramHasher
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.buckets, np.int64)
    for batch in batches:
        texts = batch["text"].fill_null("")
        for batch_slice in text_batch_slices(texts, _PORTION_BYTES):
            counts += np.bincount(
                features.of(texts[batch_slice]).buckets, minlength=features.buckets
            )
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonzero_buckets, "features": counts[nonzero_buckets]}
    )


def bucket_counts(
    rows: DataFrame, features: NgramHasher, text_column: str = "text"
) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits at most one row per bucket."""
    texts = rows.select(col(text_column).alias("text"))
    partial_counts_df = texts.mapInArrow(
        partial(_count, features=features), "bucket BIGINT, features BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return counts


def bucket_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled target-to-corpus log probability ratio, add-one smoothed."""
    target_total, corpus_total = (
        float(counts.sum() + len(counts)) for counts in (target_counts, corpus_counts)
    )
    ratios = (target_counts + 1) * corpus_total / ((corpus_counts + 1) * target_total)
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def _compute_importance_weights(
    texts: pa.Array, features: NgramHasher, gains: np.ndarray
) -> pa.Array:
    hashed = features.of(texts)
    weights = np.zeros(len(texts), np.int64)
    np.add.at(weights, hashed.texts, gains[hashed.buckets])
    totals = [hashed.words, np.bincount(hashed.texts, minlength=len(texts)), weights]
    return pa.StructArray.from_arrays(totals, ["n_words", "n_features", "weight"])


def gumbel_noise(row_id: Column, seed: int) -> Column:
    """Return standard Gumbel noise scaled by ``SCALE``, deterministic for a given id and seed."""
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(row_id.cast("string"), lit(""))), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-SCALE * log(-log(uniform)))


def _rank_top_fraction(candidates_df: DataFrame, share: float) -> DataFrame:
    """Return the ``rank`` of each candidate in the top ``share`` by score.

    An approximate percentile with bounded error gives a safe cutoff, so few extra rows are sorted.
    """
    cutoff_expr = percentile_approx(
        "score", max(1 - share - 3 * _RANK_ERROR, 0), round(1 / _RANK_ERROR)
    )
    num_candidates, cutoff = candidates_df.agg(count("*"), cutoff_expr).first()
    sort_keys = [(-col("score")).alias("shortfall"), "unnamed", *ROW_KEY]
    top_df = candidates_df.where(col("score") >= cutoff).select(*sort_keys)
    ranked_df = with_global_row_number(top_df, "rank", top_df.columns, after=0)
    sample_size = math.floor(Fraction(str(share)) * num_candidates)
    return ranked_df.where(col("rank") <= sample_size).select(*ROW_KEY, "rank")


def resample_by_importance(
    documents: DataFrame,
    target_df: DataFrame,
    share: float,
    features: NgramHasher = NgramHasher(),
    *,
    min_words: int = 20,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample documents to match the n-gram distribution of ``target_df``.

    The sample size is ``share`` of the documents with at least ``min_words`` words, rounded down.
    Adds ``n_words``, ``n_features``, the importance ``weight``, ``score`` (weight plus noise), and
    a 1-based ``rank`` that is null for unsampled documents. Both inputs must have ``text_column``.
    Only aggregates are collected to the driver, and no text is shuffled.

    Texts that are null or contain no words have no features and a weight of 0. Ties are broken by
    ascending id, nulls last. Rows with the same id and text each contribute to the corpus counts,
    but form one candidate and share its rank. If the target is empty, the documents with the rarest
    features get the highest weights.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    counts = (bucket_counts(df, features, text_column) for df in (target_df, documents))
    weight_fn = partial(
        _compute_importance_weights, features=features, gains=bucket_log_ratios(*counts)
    )
    join_key = row_key(id_column, text_column)

    @arrow_udf("n_words BIGINT, n_features BIGINT, weight BIGINT")
    def compute_weights(texts: pa.Array) -> pa.Array:
        return map_in_batches(weight_fn, texts, _PORTION_BYTES)

    def score_and_rank() -> DataFrame:
        weighted_df = documents.select(
            *join_key,
            isnull(id_column).alias("unnamed"),
            compute_weights(text_column).alias("found"),
            gumbel_noise(col(id_column), seed).alias("noise"),
        )
        score = (col("found.weight") + col("noise")).alias("score")
        scored_df = stored(
            weighted_df.select(*ROW_KEY, "unnamed", "found.*", score).distinct()
        )
        ranks_df = _rank_top_fraction(
            scored_df.where(col("n_words") >= min_words), share
        )
        return scored_df.drop("unnamed").join(ranks_df.hint("merge"), ROW_KEY, "left")

    return left_join_on_row_key(
        documents, join_key, materialize_result(documents.sparkSession, score_and_rank)
    )
