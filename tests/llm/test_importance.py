import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from instep.llm import importance, queries
from instep.llm.checksums import crc32_of_slices
from instep.llm.importance import NgramHasher, resample_by_importance
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    random_text,
)

RESULT_COLUMNS = ["n_features", "weight", "score", "rank"]


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_buckets(text: str | None, num_buckets: int = 10_000) -> list[int]:
    words = reference_words(text)
    ngrams = (
        words[i : i + size] for size in (1, 2, 3) for i in range(len(words) - size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]


def reference_sample(
    rows: list[tuple], target: list[str], percent: int
) -> dict[tuple, tuple]:
    features = {row: reference_buckets(row[1]) for row in rows}
    source_counts = Counter(bucket for row in rows for bucket in features[row])
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = [
        (target_counts[n] + 1) * source_total / ((source_counts[n] + 1) * target_total)
        for n in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]

    def score_row(row: tuple) -> tuple:
        digest = hashlib.sha256(
            f"42:{'' if row[0] is None else row[0]}".encode()
        ).hexdigest()
        noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        weight = sum(log_ratios[bucket] for bucket in features[row])
        return len(features[row]), weight, weight + noise

    scores = {row: score_row(row) for row in features}
    candidates = [row for row in features if len(reference_words(row[1])) >= 20]
    candidates.sort(key=lambda row: (-scores[row][2], row[0] is None, row[0]))
    ranks = {
        row: n + 1
        for n, row in enumerate(candidates[: percent * len(candidates) // 100])
    }
    return {row: (*scores[row], ranks.get(row)) for row in features}


def test_crc32_matches_zlib_for_any_slice_length():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 300_000, np.uint8)
    lengths = np.array([*range(200), *range(200), 4096, 99_999, 250_001])
    starts = rng.integers(0, 40_000, len(lengths))
    expected = [
        zlib.crc32(data[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    assert crc32_of_slices(data, starts, lengths).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text("aAbZ09 .`{@\nÉ漢") | st.text(), min_size=1))
def test_hashes_every_ngram_without_crossing_text_boundaries(texts):
    hashed = NgramHasher(buckets=97).of(pa.array(texts, pa.string()))
    assert hashed.words.tolist() == [len(reference_words(text)) for text in texts]
    expected = [
        (n, bucket)
        for n, text in enumerate(texts)
        for bucket in reference_buckets(text, 97)
    ]
    assert sorted(zip(hashed.texts.tolist(), hashed.buckets.tolist())) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "target", [[random_text("zero", 30), None, "ÜNÏ"], []], ids=["odd", "empty"]
)
def test_edge_case_rows_match_reference_sample(spark, target):
    input_df = documents(spark, EDGE_CASE_ROWS)
    target_df = documents(spark, enumerate(target))
    rows = collect_and_check_passthrough(
        resample_by_importance(input_df.withColumn("rank", lit("old")), target_df, 0.8)
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    actual = {
        (row.doc_id, row.text): tuple(row[name] for name in RESULT_COLUMNS)
        for row in rows
    }
    assert actual == reference_sample(EDGE_CASE_ROWS, target, percent=80)


def test_empty_corpus_returns_no_rows(spark):
    assert resample_by_importance(
        documents(spark, []), documents(spark, EDGE_CASE_ROWS), 1
    ).isEmpty()


def test_breaks_score_ties_by_ascending_id(spark, monkeypatch):
    monkeypatch.setattr(importance, "gumbel_noise", lambda *_: lit(0))
    input_df = documents(
        spark, [(n, random_text("same", 20)) for n in [None, *range(-49, 50)]]
    )
    sampled_rows = (
        resample_by_importance(input_df, input_df, 0.29).dropna(subset="rank").collect()
    )
    assert {row.doc_id: row.rank for row in sampled_rows} == {
        n - 50: n for n in range(1, 30)
    }


def test_importance_sample_query_matches_reference(spark, corpus_dir, sample_texts):
    target = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    expected = reference_sample(list(sample_texts.items()), target, percent=5)
    result_df = queries.importance_sample(spark, corpus_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", *RESULT_COLUMNS)
    ]
    assert set(map(tuple, result_df.collect())) == {
        (row[0], *metrics) for row, metrics in expected.items()
    }
