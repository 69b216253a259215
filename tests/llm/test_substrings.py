import hashlib
import re
from collections import Counter
from random import Random

import pytest

from instep.llm import queries
from instep.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    random_text,
)
from tests.support import settings


def reference_substring_dedup(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    hashes = [
        [hash(d[i : i + window]) for i in range(len(d) - window + 1)] for d in encoded
    ]
    counts = Counter(window_hash for doc_hashes in hashes for window_hash in doc_hashes)
    results = []
    for data, doc_hashes in zip(encoded, hashes):
        removal_mask = bytearray(len(data))
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def assert_matches_reference_dedup(rows: list, window: int) -> None:
    actual = [(list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows]
    assert actual == reference_substring_dedup([row.text for row in rows], window)


@pytest.mark.parametrize("window, max_fragments", [(16, 2000), (40, 2)])
def test_removes_dense_repeats_exactly_even_with_skewed_anchors(
    spark, window, max_fragments
):
    rng = Random(window)
    parts = ["".join(rng.choices("abé", k=rng.randrange(1, window))) for _ in range(12)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(150)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        deduped = remove_repeated_passages(
            documents(spark, enumerate(texts)), window, max_fragments=max_fragments
        )
        rows = collect_and_check_passthrough(deduped)
    assert len(rows) == len(texts)
    assert_matches_reference_dedup(rows, window)


def test_handles_edge_case_rows_and_window_boundaries(spark):
    sizes = enumerate([200, 199, 200])
    passage, shorter, split_text = (
        random_text(n, 40).replace("ö", "u")[:size] for n, size in sizes
    )
    boundary_rows = [
        *[(100, f"<{passage}>"), (101, f"[{passage}]")],
        *[(102, f"<{shorter}>"), (103, f"[{shorter}]")],
        *[(104, split_text[:100]), (105, split_text[100:]), (106, split_text)],
        *[(107, f"{random_text(4, 40)}é"), (108, f"{random_text(4, 40)}è")],
        (109, random_text("long", 40_000)[65_400:66_000]),
    ]
    rows = collect_and_check_passthrough(
        remove_repeated_passages(documents(spark, EDGE_CASE_ROWS + boundary_rows))
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        EDGE_CASE_ROWS + boundary_rows
    )
    assert_matches_reference_dedup(rows, 200)
    actual = {row.doc_id: row.kept_text for row in rows}
    assert [actual[n] for n in (1, 6, 100, 102, 106)] == [
        "",
        "",
        "<>",
        f"<{shorter}>",
        split_text,
    ]
    assert actual[107] == "�"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_dedup(spark, corpus_dir, sample_texts):
    expected = {}
    reference = reference_substring_dedup(list(sample_texts.values()), 200)
    for (doc_id, text), (spans, kept_bytes) in zip(sample_texts.items(), reference):
        size = len(text.encode())
        expected[doc_id] = (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    actual = queries.passage_removals(spark, corpus_dir).collect()
    assert {row.doc_id: row[1:] for row in actual} == expected
