"""Toxicity scoring with a recurrent network over overlapping windows of text.

A text's score is the maximum of its window scores. The network is trained on a bounded sample of
labelled texts, and inference then runs map-side over the whole corpus.
"""

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from instep.llm.arrays import map_in_batches, lengths_to_offsets, parent_indices, ranges
from instep.llm.embedding import Embedding, Lexicon, Texts
from instep.llm.recurrent import (
    Adam,
    Weights,
    forward,
    gradients,
    initial_weights,
    sigmoid,
)
from instep.scaling.grouping import union_by_name, semi_join

_PORTION_BYTES = 4 << 20
_WINDOWS_PER_BATCH = 256

# Oversample hard examples: sampling weights are scaled by 1 + _STRESS * the previous round's error.
_STRESS = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    For each label, at most ``texts_per_label`` texts and ``bytes_per_label`` bytes are sampled.
    All sampled texts are used, but near-duplicates split the weight of one text. Texts are
    near-duplicates if they share more than half of their ``sketch_size`` lowest word-trigram
    hashes. Each embedding table has ``2 ** table_bits`` vectors.

    Each of the ``rounds`` reselects every text's highest-scoring window and trains on those for
    ``steps`` steps. Inputs of toxic windows are scaled by a random factor from ``min_strength``
    to 1.
    """

    texts_per_label: int = 1500
    bytes_per_label: int = 8 << 20
    sketch_size: int = 16
    window_words: int = 32
    overlap_words: int = 6
    table_bits: int = 20
    vector_size: int = 4
    units: int = 12
    rounds: int = 3
    steps: int = 80
    batch_size: int = 64
    network_rate: float = 0.01
    embedding_rate: float = 0.05
    min_strength: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.overlap_words < self.window_words:
            raise ValueError("overlap_words must be from 0 to below window_words")


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over a batch of texts, ``counts`` per text. A text with no words has one."""

    texts: Texts
    width: int
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts, settings: TrainingConfig) -> "_Windows":
        stride = settings.window_words - settings.overlap_words
        counts = np.maximum(-((settings.overlap_words - texts.counts) // stride), 1)
        text_indices = parent_indices(counts)
        offsets = lengths_to_offsets(texts.counts)
        starts = offsets[text_indices] + stride * ranges(np.zeros_like(counts), counts)
        padded = texts._replace(codes=np.append(texts.codes, len(texts.words)))
        return cls(
            padded, settings.window_words, starts, offsets[text_indices + 1], counts
        )

    def codes(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the selected windows' word codes as (step, window), padded past a text's end."""
        positions = self.starts[indices] + np.arange(self.width)[:, None]
        return self.texts.codes[np.where(positions < self.ends[indices], positions, -1)]

    def logits(self, weights: Weights, vectors: np.ndarray) -> np.ndarray:
        result = np.empty(len(self.starts))
        for offset in range(0, len(result), _WINDOWS_PER_BATCH):
            batch = slice(offset, offset + _WINDOWS_PER_BATCH)
            result[batch] = forward(
                weights, vectors.take(self.codes(batch), axis=0).mT
            ).logits
        return result

    def any_of(self, texts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample one window index for each text index in ``texts``."""
        return lengths_to_offsets(self.counts)[texts] + rng.integers(self.counts[texts])

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort([-scores, parent_indices(self.counts)])[
            lengths_to_offsets(self.counts)[:-1]
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Its size depends only on the settings (16 MB by default)."""

    settings: TrainingConfig
    embedding: Embedding
    weights: Weights

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the maximum window score, from 0 to 1, for each non-null text."""
        tokenized = Texts.of(texts)
        vectors = self.embedding.vectors_of(tokenized.words, self.settings.table_bits)
        windows = _Windows.of(tokenized, self.settings)
        logits = windows.logits(self.weights, vectors)
        return pa.array(sigmoid(logits[windows.worst(logits)]))


def near_duplicate_weights(
    texts: Texts, labels: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Weight each text by the inverse size of its near-duplicate cluster.

    Without this, every word of a heavily duplicated text would look predictive of its label.
    """
    cluster_by_key = {}
    cluster_ids = np.arange(len(labels))
    for row, codes in enumerate(texts.each()):
        words = codes.tolist()
        min_hashes = sorted(set(map(hash, zip(words, words[1:], words[2:]))))[
            :sketch_size
        ]
        sketch = [(labels[row], trigram_hash) for trigram_hash in min_hashes]
        match_counts = Counter(
            cluster_by_key[key] for key in sketch if key in cluster_by_key
        )
        if 2 * match_counts.total() > len(sketch):
            cluster_ids[row] = match_counts.most_common(1)[0][0]
        cluster_by_key.update(dict.fromkeys(sketch, cluster_ids[row]))
    return 1 / np.bincount(cluster_ids)[cluster_ids]


def _train_step(
    model: ToxicityModel,
    optimizer: Adam,
    lexicon: Lexicon,
    codes: np.ndarray,
    labels: np.ndarray,
    input_scales: np.ndarray,
    lr_scale: float,
) -> None:
    """Take one gradient step on a batch's cross-entropy, scaling learning rates by ``lr_scale``."""
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    batch_lexicon = lexicon.select(unique_codes)
    vectors = model.embedding.vectors(batch_lexicon)
    trace = forward(model.weights, input_scales * vectors[inverse].mT)
    logit_grads = (sigmoid(trace.logits) - labels).astype(np.float32) / len(labels)
    weight_grads, input_grads = gradients(model.weights, trace, logit_grads)
    vector_grads = np.zeros_like(vectors)
    np.add.at(vector_grads, inverse, (input_scales * input_grads).mT)
    optimizer.step(weight_grads, lr_scale)
    model.embedding.adjust(
        batch_lexicon, vectors, -lr_scale * model.settings.embedding_rate * vector_grads
    )


def _fit(
    examples: pa.Array, labels: np.ndarray, settings: TrainingConfig
) -> ToxicityModel:
    rng = np.random.default_rng(settings.seed)
    texts = Texts.of(examples)
    text_weights = near_duplicate_weights(texts, labels, settings.sketch_size)
    embedding = Embedding.initial(
        texts, labels, text_weights, settings.table_bits, settings.vector_size
    )
    weights = initial_weights(2 * settings.vector_size, settings.units, rng)
    model = ToxicityModel(settings, embedding, weights)
    if labels.all() or not labels.any():
        weights["bias"][:] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
        return model

    lexicon = Lexicon.of(texts.words, settings.table_bits)
    windows = _Windows.of(texts, settings)
    optimizer = Adam(weights, settings.network_rate)
    for round_index in range(settings.rounds):
        vectors = embedding.vectors(lexicon)
        sampling_weights = text_weights.copy()
        if round_index:
            scores = windows.logits(weights, vectors)
            errors = np.abs(sigmoid(scores[windows.worst(scores)]) - labels)
            sampling_weights *= 1 + _STRESS * errors
        else:
            word_scores = vectors[:, :: settings.vector_size].sum(axis=1)
            scores = word_scores[windows.codes(slice(None))].max(axis=0)
        top_windows = windows.worst(scores)
        for step in range(settings.steps):
            batch = rng.choice(
                len(labels),
                settings.batch_size,
                p=sampling_weights / sampling_weights.sum(),
            )
            # Every window of a non-toxic text is a negative, so use a random one half the time.
            use_random = (labels[batch] == 0) & (rng.random(len(batch)) < 0.5)
            window_indices = np.where(
                use_random, windows.any_of(batch, rng), top_windows[batch]
            )
            # Scale down toxic inputs: the embeddings are fitted to the training texts, so unseen
            # toxic texts will give a weaker signal.
            scales = rng.uniform(settings.min_strength, 1, len(batch)).astype(
                np.float32
            )
            batch_inputs = (
                windows.codes(window_indices),
                labels[batch],
                np.where(labels[batch], scales, 1),
            )
            # Decay the learning rate linearly to zero over the last round so training converges.
            lr_scale = min(settings.rounds - round_index - step / settings.steps, 1)
            _train_step(model, optimizer, lexicon, *batch_inputs, lr_scale)
    return model


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, settings: TrainingConfig
) -> pa.Table:
    sample_order = [xxhash64("id", lit(settings.seed)), col("id")]
    matched_labels = semi_join(labels, texts, ["id"])
    sampled_labels = union_by_name(
        matched_labels.where(col("label") == label)
        .orderBy(*sample_order)
        .limit(settings.texts_per_label)
        for label in (0, 1)
    )
    num_bytes = octet_length("text")
    cumulative_bytes = F.sum(num_bytes).over(
        Window.partitionBy("label").orderBy(num_bytes, *sample_order)
    )
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("so_far", cumulative_bytes)
        .where(col("so_far") <= settings.bytes_per_label)
        .toArrow()
        .sort_by("id")
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a sample of the documents labelled 0 or 1 in ``labels``.

    Documents are sampled by a hash of the id, and the longest are dropped if the sample exceeds the
    byte limit. Null ids and other label values are ignored. An id with several labels is toxic if
    any of them is 1, and an id with several texts uses the last in sort order. Without examples of
    both classes, every text gets the same score, which is below 0.5 unless all examples were toxic.
    """
    row_id = col(id_column).alias("id")
    texts = documents.select(row_id, coalesce(text_column, lit("")).alias("text"))
    doc_labels = labels.select(row_id, col(label_column).try_cast("int").alias("label"))
    doc_labels = (
        doc_labels.where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sample = _sample_training_data(texts, doc_labels, settings)
    model = _fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), settings)
    return replace(model, embedding=model.embedding.astype(np.float16))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. It depends only on the text and needs no shuffle.

    Every window of a text is scored. A null or blank text is scored as one blank window.
    """

    @arrow_udf("DOUBLE")
    def score_udf(texts: pa.Array) -> pa.Array:
        return map_in_batches(model.scores, texts, _PORTION_BYTES)

    return documents.withColumn("toxicity", score_udf(text_column))
