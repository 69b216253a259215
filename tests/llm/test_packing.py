import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from instep.llm import queries
from instep.llm.packing import pack_balanced_windows, pack_sequences, padded_sequences
from instep.llm.tokens import Encoder
from tests.llm.support import EDGE_CASE_ROWS, documents, get_executed_plan

EDGE_CASE_FRAGMENTS = [
    *"aZÉÿß×7'.!<| \n ́\x1cΣİ漢😀",
    "'s",
    "<|endoftext|>",
    "</w>",
    "word",
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def loaded(name: str = queries.TOKENIZER_FILE) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_token_ids(
    text: str | None, name: str = queries.TOKENIZER_FILE
) -> list[int]:
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    actual = loaded(name)[1].encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(text, name) for text in texts
    ]


def window_lengths(windows: list) -> list[int]:
    return [sum(part.length for part in window) for window in windows]


def reference_differencing(sizes: list[int], num_windows: int) -> list[int]:
    partitions = [(n, [size] + [0] * (num_windows - 1)) for n, size in enumerate(sizes)]
    while len(partitions) > 1:
        partitions.sort(key=lambda entry: (entry[1][-1] - entry[1][0], entry[0]))
        (index, first), (_, second), *rest = partitions
        partitions = [
            (index, sorted(map(sum, zip(first, second[::-1])), reverse=True)),
            *rest,
        ]
    return partitions[0][1]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50)), st.sampled_from([0.001, 0.1, 0.5]))
def test_packs_each_token_once_within_capacity(sizes, max_padding):
    windows = pack_balanced_windows(sizes, 50, max_padding)
    parts = [part for window in windows for part in window]
    tokens = [(item, start + n) for item, start, length in parts for n in range(length)]
    assert sorted(tokens) == [
        (item, n) for item, size in enumerate(sizes) for n in range(size)
    ]
    assert all(0 < load <= 50 for load in window_lengths(windows)) and all(
        part.length for part in parts
    )
    assert 50 * len(windows) <= max(
        sum(sizes) + 49, sum(sizes) / (1 - max_padding) + 1e-6
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1))
def test_matches_reference_differencing_with_large_padding_budget(sizes):
    windows = pack_balanced_windows(sizes, 50, max_padding=0.9)
    assert window_lengths(windows) == reference_differencing(sizes, len(windows))
    assert sum(map(len, windows)) == len(sizes)


@pytest.mark.parametrize(
    "capacity, max_padding, expected",
    [(16, 0.5, [16, 14]), (15, 0.5, [11, 11, 8]), (15, 0.1, [15, 15])],
)
def test_overflow_adds_window_or_splits_items(capacity, max_padding, expected):
    assert (
        window_lengths(pack_balanced_windows([8, 7, 6, 5, 4], capacity, max_padding))
        == expected
    )


@pytest.mark.parametrize(
    "tokens, pool", [(683, 256), (700, 256), (1025, 256), (1100, 3)]
)
def test_padding_stays_low_for_worst_case_uniform_lengths(spark, tokens, pool):
    docs = spark.range(0, 1600, 1, 2).selectExpr(
        "id doc_id", f"repeat('a ', {tokens - 1}) text"
    )
    lengths = sequence_lengths(
        pack_sequences(docs, tokenizer_path(), end_id=1, pool_sequences=pool).collect(),
        2048,
    )
    assert sum(lengths) == 1600 * tokens > 0.985 * 2048 * len(lengths)


def test_edge_case_rows_round_trip_through_packing(spark):
    packed = pack_sequences(
        documents(spark, EDGE_CASE_ROWS), tokenizer_path(), end_id=9, capacity=100
    )
    assert "Exchange" not in get_executed_plan(packed)
    pieces = packed.collect()
    sequence_lengths(pieces, 100)
    expected = [
        (doc_id, [*reference_token_ids(text), 9]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *entry)
        for piece in pieces
        for entry in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in expected
        for entry in enumerate(ids)
    )
    assert (
        pack_sequences(documents(spark, []), tokenizer_path(), end_id=9).collect() == []
    )


def test_padded_sequences_contain_pieces_followed_by_padding(spark):
    packed = pack_sequences(
        documents(spark, EDGE_CASE_ROWS), tokenizer_path(), end_id=9, capacity=100
    )
    sequences = {
        row.sequence_id: row for row in padded_sequences(packed, 7, 100).collect()
    }
    for row in sequences.values():
        assert np.frombuffer(row.token_ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            100 - row.n_tokens
        )
    for piece in packed.collect():
        row = sequences[piece.sequence_id]
        assert row.token_ids.startswith(piece.token_ids, 4 * piece.offset)
        assert row.doc_ids[row.offsets.index(piece.offset)] == piece.doc_id


def test_query_packs_each_token_once_with_low_padding(spark, corpus_dir, sample_texts):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    lengths = sequence_lengths(pieces, 2048)
    assert sum(lengths) > 0.98 * 2048 * len(lengths)
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in sample_texts.items():
        ids = np.array([*reference_token_ids(text), 1], "<u4")
        position = 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            position += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : position])
        assert position == len(ids)
