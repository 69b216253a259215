import math
import tracemalloc
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from instep.llm import context_mixing, language_model, queries
from instep.llm.context_mixing import (
    ByteModel,
    Contexts,
    Corpus,
    Mixer,
    blocks,
    log_odds,
)
from instep.llm.language_model import (
    context_counts,
    fit_byte_model,
    normalize_texts,
    score_texts,
)
from instep.llm.mixer_fitting import (
    count_situations,
    quantize_log_odds,
    input_histogram_shape,
)
from instep.llm.unigrams import count_words, score_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    random_text,
)

SMALL_CONTEXTS = Contexts(slot_bits=12)


def random_phrases(seed: int, count: int) -> bytes:
    phrases = [
        b"the night ferry",
        b"a long goodbye",
        b"caf\xc3\xa9 society",
        b"uncharacteristically",
    ]
    return b" ".join(Random(seed).choices(phrases, k=count))


def reference_bits(text: bytes):
    """Yield ``(byte offset, gate, contexts, value)`` for each bit of a text and its terminator."""
    for offset, byte in enumerate(text + b"\n"):
        history = (b"\n" * 8 + text)[offset : offset + 8]
        word = history.rpartition(b" ")[2]
        for bit in range(8):
            suffixes = [history[-2:], history[-4:], history[-6:], word]
            contexts = [
                (n, context, bit, byte >> 8 - bit) for n, context in enumerate(suffixes)
            ]
            yield offset, 2 * len(word) + bit // 4, contexts, byte >> 7 - bit & 1


def reference_cost(training: list[bytes], text: bytes, learning_rate: float) -> float:
    """Compute a text's log loss in bits, predicting P(bit = 1) bit by bit without hashing."""
    counts = defaultdict(lambda: [0.25, 0.25])
    for _, _, contexts, bit in (
        bit for train_text in training for bit in reference_bits(train_text)
    ):
        for context in contexts:
            counts[context][bit] += 1
    weights = np.full((18, 4), 0.25)
    correction = np.zeros(2)
    loss = 0
    for start, size in blocks(len(text) + 1):
        block = [bit for bit in reference_bits(text) if start <= bit[0] < start + size]
        weight_grad = np.zeros_like(weights)
        correction_grad = np.zeros(2)
        for _, gate, contexts, bit in block:
            logits = [
                math.log(counts[context][1] / counts[context][0])
                for context in contexts
            ]
            inputs = np.rint(12 * np.array(logits)) / 12
            mixed_logit = weights[gate] @ inputs
            clipped_logits = np.clip(mixed_logit, [-1, -4], [1, 4])
            prob_one = 1 / (1 + math.exp(-mixed_logit - correction @ clipped_logits))
            loss -= math.log2(prob_one if bit else 1 - prob_one)
            weight_grad[gate] += (bit - prob_one) * inputs
            correction_grad += (bit - prob_one) * clipped_logits / 18
        step = learning_rate / (1 + len(block) / 8 / 256)
        weights = weights + step * weight_grad
        correction = correction + step * correction_grad
    return loss


def build_context_counts(
    texts: list[bytes], contexts: Contexts = Contexts()
) -> np.ndarray:
    counts = np.zeros(contexts.shape, np.uint32)
    contexts.count(Corpus.of(texts), counts)
    return counts


def reference_tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_unigram_scores(
    training: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in training for token in reference_tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_per_text = (
        [counts[token] for token in reference_tokens(text)] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            pytest.approx(np.log10(np.add(freqs, 0.1) / total).sum()),
        )
        for freqs in freqs_per_text
    ]


TRAINING_TEXTS = [random_phrases(seed, 12) for seed in range(3)] + [b""]


@pytest.fixture(scope="module")
def model():
    return ByteModel(
        Contexts(), log_odds(build_context_counts(TRAINING_TEXTS)), Mixer.untrained(4)
    )


def test_batched_loss_matches_bitwise_reference(model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_BYTES_AT_ONCE", 2048)
    texts = [random_phrases(9, 40), b"", b"the nigh! ferr\xff", random_phrases(8, 3)]
    expected = [
        reference_cost(TRAINING_TEXTS, text, model.learning_rate) for text in texts
    ]
    assert model.read(Corpus.of(texts * 20))[0] == pytest.approx(
        expected * 20, rel=1e-4
    )


def test_normalization_lowercases_and_collapses_whitespace():
    texts = [None, "", " \t\n", "\rA" + " " * 1001 + "B\v\fc ", "É\u00a0\x1c\x85Z"]
    assert normalize_texts(pa.array(texts)) == [
        b" ".join(reference_tokens(text)[:-1]) for text in texts
    ]


def test_next_byte_probabilities_sum_to_one(model):
    prefix = random_phrases(5, 6) + b" the n"
    corpus = Corpus.of([prefix + bytes([byte]) for byte in range(256)])
    extended_loss, prefix_loss = (
        model.read(corpus._replace(lengths=corpus.lengths - trim_bytes))[0]
        for trim_bytes in (1, 2)
    )
    assert (2 ** (prefix_loss - extended_loss)).sum() == pytest.approx(1, abs=1e-4)


def test_online_mixer_updates_reduce_loss(model):
    corpus = Corpus.of([random_phrases(7, 500)])
    (adaptive_loss,), mixers = model.read(corpus)
    (frozen_loss,), _ = replace(model, learning_rate=0).read(corpus)
    assert adaptive_loss < 0.8 * frozen_loss
    assert mixers.weights[0, 0].std() > 0 and mixers.correction.all()


def test_aggregating_partial_counts_includes_every_byte(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FAN_IN", 2)
    monkeypatch.setattr(language_model, "_PORTION_BYTES", 100)
    monkeypatch.setattr(language_model, "_BYTES_PER_TABLE", 500)
    actual = context_counts(
        documents(spark, EDGE_CASE_ROWS).select("text"), SMALL_CONTEXTS
    )
    texts = [b" ".join(reference_tokens(text)[:-1]) for _, text in EDGE_CASE_ROWS]
    assert (actual == build_context_counts(texts, SMALL_CONTEXTS)).all()
    assert (actual.sum(axis=1) == 2 * sum(len(text) + 1 for text in texts)).all()


def test_edge_case_rows_get_finite_log_probabilities(spark):
    input_df = documents(spark, EDGE_CASE_ROWS)
    rows = collect_and_check_passthrough(
        score_texts(input_df, fit_byte_model(input_df, SMALL_CONTEXTS))
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(
        -math.inf < row.log10_probability < 0 < row.bits_per_byte for row in rows
    )
    assert (
        len({row.log10_probability for row in rows if not (row.text or "").strip()})
        == 1
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = fit_byte_model(documents(spark, []), SMALL_CONTEXTS)
    scored_rows = score_texts(documents(spark, EDGE_CASE_ROWS), untrained).collect()
    assert {row.bits_per_byte for row in scored_rows} == {8}
    assert score_texts(documents(spark, []), untrained).collect() == []


@pytest.mark.parametrize(
    "training, max_common", [(EDGE_CASE_ROWS, 0), (EDGE_CASE_ROWS, 100), ([], 100)]
)
def test_unigram_scores_are_exact_for_any_broadcast_vocabulary_size(
    spark, training, max_common
):
    vocabulary = count_words(documents(spark, training), max_common)
    assert vocabulary.common.num_rows <= max_common
    input_df = documents(
        spark, [*EDGE_CASE_ROWS, (8, f"LOWEST unknown {random_text('twice', 9)}")]
    )
    rows = collect_and_check_passthrough(score_words(input_df, vocabulary))
    expected = reference_unigram_scores(
        [text for _, text in training], [row.text for row in rows]
    )
    assert [(row.n_tokens, row.n_known, row.unigram_score) for row in rows] == expected
    assert len(rows) == len(EDGE_CASE_ROWS) + 1


def test_query_trains_on_ninety_percent_and_scores_holdout(
    spark, corpus_dir, sample_texts
):
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in sample_texts
    }
    assert {row.doc_id: row.held_out for row in rows} == held_out
    training = [text for doc_id, text in sample_texts.items() if not held_out[doc_id]]
    expected = reference_unigram_scores(
        training, [sample_texts[row.doc_id] for row in rows]
    )
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == expected
    assert {row.train_tokens for row in rows} == {
        sum(len(reference_tokens(t)) for t in training)
    }
    train_median, holdout_median = (
        np.median([row.bits_per_byte for row in rows if row.held_out == split])
        for split in (0, 1)
    )
    assert train_median < holdout_median < 2.6


def test_mixer_trains_on_every_bit_regardless_of_row_order_and_partitioning(
    spark, monkeypatch
):
    histograms = []
    monkeypatch.setattr(language_model, "fit_mixer", histograms.append)
    rows = [*EDGE_CASE_ROWS, *[(n, random_phrases(n, 9).decode()) for n in range(400)]]
    fit_byte_model(documents(spark, rows), SMALL_CONTEXTS)
    fit_byte_model(documents(spark, rows[::-1]).repartition(2), SMALL_CONTEXTS)
    num_bits = 8 * sum(
        len(b" ".join(reference_tokens(text)[:-1])) + 1 for _, text in rows
    )
    assert (
        histograms[0].sum(dtype=np.float64) == num_bits
        and (histograms[0] == histograms[1]).all()
    )


def test_mixer_trains_on_long_duplicate_texts(spark):
    def generate_text(seed: int, num_words: int) -> str:
        return " ".join(
            chr(0x4E00 + n) * 3 for n in Random(seed).choices(range(200), k=num_words)
        )

    rows = [(n, generate_text(n, 2000)) for n in range(8)] * 2
    fitted = replace(
        fit_byte_model(documents(spark, rows), SMALL_CONTEXTS), learning_rate=0
    )
    untrained = replace(fitted, mixer=Mixer.untrained(4))
    holdout_corpus = Corpus.of([generate_text(99, 200).encode()])
    assert fitted.read(holdout_corpus)[0] < 0.8 * untrained.read(holdout_corpus)[0]


def test_peak_driver_memory_stays_close_to_model_size(spark):
    input_df = documents(
        spark, list(enumerate(text.decode() for text in TRAINING_TEXTS))
    )
    tracemalloc.start()
    try:
        fitted = fit_byte_model(input_df)
        score_texts(input_df, fitted)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * fitted.odds.nbytes
    assert (fitted.odds == log_odds(build_context_counts(TRAINING_TEXTS))).all()


@pytest.mark.parametrize("orders", [(2, 4, 6), (0,), (7,), (1, 8)])
def test_preaggregated_counts_match_per_byte_counts(orders, monkeypatch):
    monkeypatch.setattr(context_mixing, "_BYTES_AT_ONCE", 64)
    monkeypatch.setattr(context_mixing, "_BYTES_PER_SORT", 500)
    contexts = Contexts(orders, slot_bits=12)
    num_tables = len(orders) + 1
    # Synthetic data that includes NUL bytes and words of varying length.
    texts = [*TRAINING_TEXTS, bytes(Random(1).choices(b"\0\0aa\xff ", k=3000))]

    def compute_counts() -> tuple[np.ndarray, np.ndarray]:
        counts = build_context_counts(texts, contexts)
        histogram = np.zeros(input_histogram_shape(num_tables), np.uint32)
        levels = quantize_log_odds(log_odds(counts), num_tables)
        count_situations(contexts, levels, Corpus.of(texts), histogram)
        return counts, histogram

    def count_per_byte(_, corpus: Corpus):
        for start, length in zip(corpus.starts, corpus.lengths):
            yield *corpus.at(slice(start, start + length)), np.ones(length)

    preaggregated = compute_counts()
    monkeypatch.setattr(Contexts, "tallies", count_per_byte)
    assert all(map(np.array_equal, preaggregated, compute_counts()))
