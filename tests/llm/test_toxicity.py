import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from instep.llm import queries
from instep.llm.embedding import Lexicon, Texts
from instep.llm.recurrent import forward, gradients, initial_weights
from instep.llm.toxicity import (
    TrainingConfig,
    near_duplicate_weights,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    get_executed_plan,
    random_text,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# A made-up toxic word. Tests append suffixes to create variants.
TOXIC_WORD = "grumpz"


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n: int) -> str:
        word = f"{TOXIC_WORD}{'xyz'[n % 3]}" if n % 4 == 0 else "fine"
        return f"{random_text(n, n % 70)} {word} {random_text(-n, n % 50)}"

    examples = documents(spark, [(n, make_text(n)) for n in range(400)])
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    return fit_toxicity(examples, labels, TrainingConfig(texts_per_label=80, steps=40))


def reference_vector(model, word: str) -> np.ndarray:
    def lookup(table: np.ndarray, key: int) -> np.ndarray:
        rows = [
            key * factor % 2**64 >> 44
            for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
        ]
        return np.array([min(pair, key=abs) for pair in table[rows].T], float)

    padded = f" {word} ".encode()
    tables = model.embedding
    ngrams = [
        padded[i : i + size]
        for size in (4, 5, 6)
        for i in range(len(padded) - size + 1)
    ]
    rows = [
        lookup(tables.gram_vectors, int.from_bytes(ngram, "little")) for ngram in ngrams
    ]
    word_vector = lookup(tables.word_vectors, zlib.crc32(word.encode()))
    return np.concatenate([word_vector, np.tanh(0.4 * sum(rows, np.zeros(4)))])


def reference_states(
    weights: dict, direction: int, vectors: list[np.ndarray]
) -> list[np.ndarray]:
    states = [np.zeros(12)]
    for vector in vectors:
        x_proj = (
            weights["input"][direction] @ vector + weights["gate_bias"][direction, :, 0]
        )
        h_proj = weights["state"][direction] @ states[-1]
        reset, update = np.split(1 / (1 + np.exp(-x_proj[12:] - h_proj[12:])), 2)
        states.append(
            update * states[-1]
            + (1 - update) * np.tanh(x_proj[:12] + reset * h_proj[:12])
        )
    return states[1:]


def reference_score(model, text: str) -> float:
    """Score each window with an unbatched forward pass and return the maximum."""
    words = text.split()
    weights = model.weights
    scores = []
    for start in range(0, max(len(words) - 6, 1), 26):
        vectors = [
            reference_vector(model, word) for word in (words[start:] + [""] * 32)[:32]
        ]
        fwd = reference_states(weights, 0, vectors)
        bwd = reference_states(weights, 1, vectors[::-1])
        outputs = np.hstack([fwd, bwd[::-1]])
        pooled = np.average(
            outputs, axis=0, weights=np.exp(outputs @ weights["attention"])
        )
        scores.append(
            1 / (1 + np.exp(-pooled @ weights["output"] - weights["bias"][0]))
        )
    return max(scores)


def test_scores_match_reference_forward_pass(model):
    texts = [random_text(size, size) for size in (0, 1, 32, 33, 58, 59)]
    texts += [
        f"{random_text(1, offset)} a {TOXIC_WORD}x {random_text(2, 9)}"
        for offset in (0, 30, 56, 120)
    ]
    expected = [reference_score(model, text) for text in texts]
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(
        expected, abs=1e-5
    )


def test_non_toxic_words_and_ngrams_have_trained_embeddings(model):
    words = Texts.of(pa.array([random_text(n, n % 70) for n in range(0, 400, 4)])).words
    vectors = model.embedding.astype(np.float32).vectors(Lexicon.of(words, 20))[:-1]
    assert vectors[:, :4].any(axis=1).all() and vectors[:, 4:].any(axis=1).all()
    assert (
        vectors[:, 1:4].any(axis=1).mean() > 0.3
        and vectors[:, 5:].any(axis=1).mean() > 0.9
    )


@pytest.mark.parametrize("count", [0, 1, 4095, 4096, 4097, 10_000])
def test_batched_embedding_lookup_matches_full_lexicon_lookup(model, count):
    words = pa.array([f"{TOXIC_WORD}{n}" for n in range(count)], pa.string())
    expected = model.embedding.astype(np.float32).vectors(Lexicon.of(words, 20))
    assert model.embedding.vectors_of(words, 20) == pytest.approx(expected, abs=1e-6)


def test_near_duplicates_with_same_label_share_sample_weight():
    texts = [
        *[f"{random_text(1, 200)} {n}" for n in range(5)],
        random_text(2, 200),
        "",
        "",
    ]
    weights = near_duplicate_weights(
        Texts.of(pa.array(texts)), np.array([0, 0, 0, 0, 1, 0, 0, 0]), 16
    )
    assert weights.tolist() == [0.25] * 4 + [1] * 4


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = {name: values.shape for name, values in initial_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    vectors = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    d_weights, d_vectors = gradients(weights, forward(weights, vectors), d_logits)
    for values, grads in [
        (vectors, d_vectors),
        *[(weights[n], d_weights[n]) for n in weights],
    ]:
        for index in np.ndindex(values.shape):
            baseline = forward(weights, vectors).logits @ d_logits
            values[index] += 1e-7
            delta = forward(weights, vectors).logits @ d_logits - baseline
            values[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(grads[index], abs=1e-4)


def test_detects_toxic_word_at_any_position_and_in_unseen_variants(spark, model):
    toxic = [
        f"{random_text(1, 40_000)} {TOXIC_WORD}x",
        f"{TOXIC_WORD.upper()}Y! {random_text(2, 500)}",
        f"{random_text(3, 31)} {TOXIC_WORD}ful {random_text(4, 31)}",
        f"{TOXIC_WORD}z",
    ]
    scored = score_toxicity(
        documents(spark, EDGE_CASE_ROWS + list(enumerate(toxic))), model
    )
    assert "Exchange" not in get_executed_plan(scored)
    rows = collect_and_check_passthrough(scored)
    assert len(rows) == len(EDGE_CASE_ROWS) + len(toxic)
    assert all(0 <= row.toxicity <= 1 for row in rows)
    assert [row.text for row in rows if row.toxicity >= 0.5] == toxic
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, rejects",
    [
        ([], False),
        ([(1, 0), (7, 0), (4, None), (None, 1), (99, 1)], False),
        ([(7, 1)] * 3, True),
    ],
    ids=["none", "only clean", "only toxic"],
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, rejects):
    docs = documents(spark, EDGE_CASE_ROWS)
    fitted_model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    (score,) = {row.toxicity for row in score_toxicity(docs, fitted_model).collect()}
    assert (score >= 0.5) == rejects


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_data):
    labels = pq.read_table(Path(sample_data("sf0.1"), "labels.parquet")).to_pandas()
    scores = (
        queries.toxicity_scores(spark, sample_data("sf0.1")).toPandas().merge(labels)
    )
    held_out = scores[scores.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.015


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    original_dir = sample_data("sf0.001")
    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = queries.read(spark, original_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read(spark, original_dir, "documents")
    baseline, actual = (
        queries.with_toxicity(docs, str(path)) for path in (original_dir, tmp_path)
    )
    assert baseline.collect() == actual.collect()
