from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from instep.llm import queries
from instep.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_fingerprint_pairs,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    random_text,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(*[f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return {doc_id: min(group) for doc_id, group in groups.items()}


@pytest.mark.parametrize("distance", range(5))
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = Random(distance)
    base_hashes = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_positions = [0, 1, 17, 31, 32, 45, 62, 63]
    masks = [
        sum(1 << bit for bit in rng.sample(bit_positions, n % 5)) for n in range(40)
    ]
    values = [(base ^ mask) - 2**63 for base in base_hashes for mask in masks]
    df = spark.createDataFrame([(value,) for value in values], "fingerprint BIGINT")
    assert sorted(
        map(tuple, find_near_fingerprint_pairs(df, distance).collect())
    ) == sorted(
        (high, low)
        for low, high in combinations(sorted(set(values)), 2)
        if ((high ^ low) % 2**64).bit_count() <= distance
    )


def test_near_duplicates_are_grouped_transitively(spark):
    words = random_text("drift", 2200).split()
    texts = {n: " ".join(words[2 * n : 2000 + 2 * n]) for n in range(100)}
    fingerprints = {n: reference_fingerprint(text) for n, text in texts.items()}
    expected = reference_components(fingerprints)
    assert any(
        (fingerprints[n] ^ fingerprints[expected[n]]).bit_count() > 3 for n in texts
    )
    rows = group_near_duplicates(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.component_id for row in rows} == expected


def test_groups_edge_case_rows(spark):
    rows = collect_and_check_passthrough(
        group_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        assert row.fingerprint % 2**64 == reference_fingerprint(row.text)
        assert row.component_id == (row.doc_id if words_of(row.text) else 1)


def test_dedup_keeps_one_row_per_group(spark):
    duplicates = [
        (n, random_text("twice", 60).replace("a", "A")) for n in range(100, 400)
    ]
    docs = documents(spark, EDGE_CASE_ROWS + duplicates)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = {(1, None)} | {row for row in EDGE_CASE_ROWS if words_of(row[1])}
    assert Counter(
        (row.doc_id, row.text) for row in collect_and_check_passthrough(deduped)
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_all_pairs_comparison(spark, corpus_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    assert sorted(
        map(tuple, queries.near_duplicate_groups(spark, corpus_dir).collect())
    ) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in reference_components(fingerprints).items()
    )
