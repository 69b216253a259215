import re
from collections import Counter, defaultdict
from random import Random

from instep.llm import queries
from instep.llm.repetition import RepetitionLimits, evaluate_repetition
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    get_executed_plan,
    random_text,
    words_of,
)


def covered_words(words: list[str], width: int) -> set[int]:
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return {
        i + n
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(width)
    }


def maximal_repeats(words: list[str], width: int) -> list[tuple]:
    padded = ["<", *words, ">"]
    contexts = defaultdict(list)
    for start in range(len(words)):
        for end in range(start + width, len(words) + 1):
            contexts[tuple(words[start:end])].append((padded[start], padded[end + 1]))
    return [
        ngram
        for ngram, pairs in contexts.items()
        if all(len(set(s)) > 1 for s in zip(*pairs))
    ]


def test_repeats_match_brute_force_search(spark):
    rng = Random(1)
    texts = [
        " ".join(rng.choices(["a", "bb", "ççç"][: n % 3 + 1], k=n)) for n in range(70)
    ]
    limits = RepetitionLimits(min_words=3)
    for row in collect_and_check_passthrough(
        evaluate_repetition(documents(spark, enumerate(texts)), limits)
    ):
        words = words_of(row.text)
        repeats, covered = maximal_repeats(words, 3), covered_words(words, 3)
        assert row.n_repeats == len(repeats)
        assert row.longest_repeat == max(map(len, repeats), default=0)
        assert [n for span in row.repeat_spans for n in range(*span)] == sorted(covered)
        assert row.covered_chars == sum(len(words[n]) for n in covered)


def test_rejects_text_exceeding_coverage_or_repeat_length_limit(spark):
    cases = {
        "one short repeat": (
            f"{random_text(1, 8)} {random_text(2, 300)} {random_text(1, 8)}",
            True,
        ),
        "much covered": (
            f"{random_text(1, 8)} {random_text(2, 30)} {random_text(1, 8)}",
            False,
        ),
        "one long repeat": (
            f"{random_text(1, 101)} {random_text(2, 3000)} {random_text(1, 101)}",
            False,
        ),
        "one word for ever": ("la " * 200_000, False),
    }
    result_df = evaluate_repetition(
        documents(spark, [(0, text) for text, _ in cases.values()])
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert {(row.text, row.kept) for row in result_df.collect()} == set(cases.values())


def test_edge_case_rows_are_evaluated_independently(spark):
    rows = collect_and_check_passthrough(
        evaluate_repetition(documents(spark, EDGE_CASE_ROWS))
    )
    assert [row.n_words for row in rows] == [
        len(words_of(text)) for _, text in EDGE_CASE_ROWS
    ]
    assert {(row.kept, row.covered_fraction) for row in rows} == {(True, 0.0)}
    assert evaluate_repetition(documents(spark, [])).collect() == []


def test_query_metrics_match_reference(spark, corpus_dir, sample_texts):
    rows = queries.repetition_verdicts(spark, corpus_dir).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        text = sample_texts[row.doc_id]
        words = words_of(text)
        lines = list(filter(words_of, text.split("\n")))
        num_repeated = len(covered_words(words, 5))
        failed = len(words) < 10 or 5 * num_repeated > len(words)
        assert row[1:7] == (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            num_repeated,
            failed,
        )
        assert not (failed and row.kept)
    assert sum(row.kept for row in rows) >= 0.98 * sum(
        not row.base_failed for row in rows
    )
