"""Unigram language model baseline that scores texts using exact word counts.

The vocabulary grows with the corpus, so it is kept as a DataFrame. A bounded set of the most
frequent words is sent to each task so that most tokens avoid a shuffle. The rest use a join.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
)

from instep.llm.arrays import (
    map_in_batches,
    lengths_to_offsets,
    parent_indices,
    split_words,
    text_batch_slices,
)
from instep.llm.frames import (
    ROW_KEY,
    left_join_on_row_key,
    row_key,
    stored,
    materialize_result,
)
from instep.scaling.grouping import skew_join

# Longer words are excluded from the lookup table sent to each task, which bounds its size in bytes.
MAX_COMMON_BYTES = 32

_PORTION_BYTES = 16 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Corpus word counts, split into ``common`` and ``rare`` tables of ``word`` and ``count``.

    ``texts`` is the document count. The total (``tokens``) and unique (``distinct``) token counts
    include the end-of-text token that follows each document.
    """

    common: pa.Table
    rare: DataFrame
    texts: int
    tokens: int
    distinct: int


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].fill_null("")
        for batch_slice in text_batch_slices(texts, _PORTION_BYTES):
            words, _ = split_words(pc.ascii_lower(texts[batch_slice]))
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])


def count_words(
    documents: DataFrame, max_common: int = 1 << 19, *, text_column: str = "text"
) -> Vocabulary:
    """Count all words after ASCII lowercasing. ``max_common`` does not affect scores."""
    texts = documents.select(col(text_column).alias("text"))
    partial_counts = texts.mapInArrow(_count, "word STRING, count BIGINT")
    counts = stored(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    count_bits = length(F.bin("count"))
    histogram = counts.groupBy(count_bits).agg(count("*"), F.sum("count")).collect()
    n_distinct = 0
    n_tokens = 0
    min_common_bits = math.inf
    for bits, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
        n_distinct = n_distinct + bucket_words
        n_tokens = n_tokens + bucket_tokens
        min_common_bits = bits if n_distinct <= max_common else min_common_bits
    is_common = (count_bits >= min_common_bits) & (
        octet_length("word") <= MAX_COMMON_BYTES
    )
    common = counts.where(is_common).toArrow().combine_chunks()
    n_texts = texts.count()
    return Vocabulary(
        common,
        counts.where(~is_common),
        n_texts,
        n_tokens + n_texts,
        n_distinct + (n_texts > 0),
    )


def _look_up_common_words(
    texts: pa.Array, common: pa.Table, smoothing: float
) -> pa.Array:
    """Return each text's word count, common-word ``gain`` and words not found in ``common``.

    ``gain`` is the summed log10 probability ratio of each common word to an unknown word.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    vocab_indices = pc.index_in(words, common["word"]).fill_null(-1).to_numpy()
    word_gains = np.append(np.log10(1 + common["count"].to_numpy() / smoothing), 0)
    text_indices = parent_indices(counts)
    is_rare = vocab_indices < 0
    text_gains = np.bincount(
        text_indices, word_gains[vocab_indices], len(texts)
    ).astype(float)
    rare_counts = np.bincount(text_indices[is_rare], minlength=len(texts))
    unmatched_words = pa.ListArray.from_arrays(
        lengths_to_offsets(rare_counts), words.filter(is_rare)
    )
    return pa.StructArray.from_arrays(
        [counts, text_gains, unmatched_words], ["words", "gain", "others"]
    )


def score_words(
    documents: DataFrame,
    vocabulary: Vocabulary,
    smoothing: float = 0.1,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``unigram_score`` (log10 probability).

    A text's tokens are its words plus an end-of-text token; a null or blank text has only the
    latter. ``smoothing`` is added to every count and is also the count of the single token that
    represents all out-of-vocabulary words.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    key = row_key(id_column, text_column)
    lookup_fn = partial(
        _look_up_common_words, common=vocabulary.common, smoothing=smoothing
    )
    oov_log_prob = -math.log10(vocabulary.tokens / smoothing + vocabulary.distinct + 1)
    end_token_gain = math.log10(1 + vocabulary.texts / smoothing)

    @arrow_udf("words BIGINT, gain DOUBLE, others ARRAY<STRING>")
    def score_common_words(texts: pa.Array) -> pa.Array:
        return map_in_batches(lookup_fn, texts, _PORTION_BYTES)

    def compute_scores() -> DataFrame:
        common_scores = documents.select(
            *key, score_common_words(text_column).alias("found")
        )
        common_scores = stored(
            common_scores.select(
                *ROW_KEY, "found.*", monotonically_increasing_id().alias("entry")
            )
        )
        unmatched_words = common_scores.select("entry", explode("others").alias("word"))
        rare_gain = F.sum(log10(1 + col("count") / smoothing))
        rare_scores = (
            skew_join(unmatched_words, vocabulary.rare.hint("merge"), ["word"])
            .groupBy("entry")
            .agg(count("*").alias("rare"), rare_gain.alias("rare_gain"))
        )
        n_tokens = col("words") + 1
        total_gain = col("gain") + col("rare_gain") + end_token_gain
        n_known = col("common") + col("rare") + int(vocabulary.texts > 0)
        return (
            common_scores.withColumn("common", col("words") - size("others"))
            .join(rare_scores.hint("merge"), "entry", "left")
            .fillna(0, ["rare", "rare_gain"])
            .groupBy(*ROW_KEY)
            .agg(
                F.max(n_tokens).alias("n_tokens"),
                F.max(n_known).alias("n_known"),
                F.max(n_tokens * oov_log_prob + total_gain).alias("unigram_score"),
            )
        )

    return left_join_on_row_key(
        documents, key, materialize_result(documents.sparkSession, compute_scores)
    )
