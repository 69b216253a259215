"""Pack tokenized documents into training sequences using multiway differencing.

See Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982).
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from instep.llm.arrays import release_memory, text_batch_slices
from instep.llm.tokens import Encoder

# Bytes of text to encode at once. Larger batches contain more repeated words.
_PORTION_BYTES = 16 << 20

_WINDOWS_PER_BATCH = 512

_INTEGER_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _INTEGER_COLUMNS], ("token_ids", pa.binary())]
)
_SCHEMA_DDL = ", ".join(
    [*[f"{name} BIGINT" for name in _INTEGER_COLUMNS], "token_ids BINARY"]
)


class Part(NamedTuple):
    """A contiguous slice of an item."""

    item: int
    start: int
    length: int


# One (load, parts) pair per window, sorted by descending load. Empty windows are omitted.
_Partition = list[tuple[int, tuple[Part, ...]]]


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, start: int, length: int) -> "_Piece":
        return self._replace(
            start=self.start + start, ids=self.ids[start : start + length]
        )


def _merge_partitions(
    left: _Partition, right: _Partition, num_windows: int
) -> _Partition:
    """Merge two partitions, pairing the fullest windows of one with the emptiest of the other."""
    overlap = max(len(left) + len(right) - num_windows, 0)
    left_split = len(left) - overlap
    right_split = len(right) - overlap
    pairs = zip(left[left_split:], reversed(right[right_split:]))
    merged = [
        (left_load + right_load, left_parts + right_parts)
        for (left_load, left_parts), (right_load, right_parts) in pairs
    ]
    return sorted(
        left[:left_split] + right[:right_split] + merged,
        key=itemgetter(0),
        reverse=True,
    )


def _partition_by_differencing(
    parts: Sequence[Part], num_windows: int, initial: _Partition | None = None
) -> _Partition:
    """Start with one partition per part and merge the two most imbalanced until one remains."""

    def make_heap_entry(
        index: int, partition: _Partition
    ) -> tuple[int, int, _Partition]:
        min_load = partition[-1][0] if len(partition) == num_windows else 0
        return min_load - partition[0][0], index, partition

    partitions = [[(part.length, (part,))] for part in parts] + (
        [initial] if initial else []
    )
    heap = sorted(
        make_heap_entry(index, partition) for index, partition in enumerate(partitions)
    )
    while len(heap) > 1:
        (_, index, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        heapq.heappush(
            heap, make_heap_entry(index, _merge_partitions(left, right, num_windows))
        )
    return heap[0][2]


def _trim_to_capacity(
    parts: Sequence[Part], free_space: int
) -> tuple[tuple[Part, ...], list[Part]]:
    """Return the parts that fit, longest first, and the overflow. At most one part is split."""
    packed, overflow = [], []
    for item, start, length in sorted(parts, key=lambda part: -part.length):
        fit_length = min(length, free_space)
        packed += [Part(item, start, fit_length)] if fit_length else []
        overflow += (
            [Part(item, start + fit_length, length - fit_length)]
            if fit_length < length
            else []
        )
        free_space -= fit_length
    return tuple(packed), overflow


def pack_balanced_windows(
    sizes: Sequence[int], capacity: int, max_padding: float = 0.01
) -> list[tuple[Part, ...]]:
    """Pack items with sizes from 1 to ``capacity`` into windows of roughly equal load.

    Starts with the minimum possible number of windows and adds more while any window overflows.
    If adding more would push the padding fraction above ``max_padding``, the overflow is instead
    split off and redistributed by differencing among the windows with free space.
    """
    if not sizes:
        return []
    items = [Part(item, 0, size) for item, size in enumerate(sizes)]
    min_windows = num_windows = math.ceil(sum(sizes) / capacity)
    max_windows = math.floor(sum(sizes) / capacity / (1 - max_padding))
    while (partition := _partition_by_differencing(items, num_windows))[0][
        0
    ] > capacity and num_windows < max_windows:
        num_windows = min(2 * num_windows - min_windows + 1, max_windows)
    full_windows = []
    while partition[0][0] > capacity:
        trimmed = [
            _trim_to_capacity(parts, capacity)
            for load, parts in partition
            if load >= capacity
        ]
        full_windows += [packed for packed, _ in trimmed]
        overflow = [part for _, excess in trimmed for part in excess]
        partition = _partition_by_differencing(
            overflow, num_windows - len(full_windows), partition[len(trimmed) :]
        )
    return full_windows + [parts for _, parts in partition]


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int, end_id: int
) -> Iterator[_Piece]:
    end_token = np.array([end_id], "<u4")
    for batch in batches:
        texts = batch["text"].fill_null("")
        for row_slice in text_batch_slices(texts, _PORTION_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoder.encode(texts[row_slice])
            ):
                ids = np.concatenate([ids, end_token])
                for start in range(0, len(ids), capacity):
                    yield _Piece(doc_id, start, len(ids), ids[start : start + capacity])
            release_memory()


def _pack_windows_by_pool(
    pieces: Iterable[_Piece], capacity: int, pool_tokens: int, max_padding: float
) -> Iterator[list[_Piece]]:
    """Pack one pool at a time, carrying pieces from underfilled windows over to the next pool."""

    def pack_pool(pool: list[_Piece]) -> Iterator[list[_Piece]]:
        for parts in pack_balanced_windows(
            [len(piece.ids) for piece in pool], capacity, max_padding
        ):
            yield [pool[item].cut(start, length) for item, start, length in parts]

    pool, tokens_added = [], 0
    for piece in pieces:
        if len(piece.ids) == capacity:
            yield [piece]
            continue
        pool.append(piece._replace(ids=piece.ids.copy()))
        if (tokens_added := tokens_added + len(piece.ids)) >= pool_tokens:
            windows, pool, tokens_added = pack_pool(pool), [], 0
            for window in windows:
                if (
                    sum(len(packed.ids) for packed in window)
                    >= (1 - 2 * max_padding) * capacity
                ):
                    yield window
                else:
                    pool += window
    yield from pack_pool(pool)


def _pack(
    batches: Iterable[pa.RecordBatch],
    tokenizer: str,
    capacity: int,
    end_id: int,
    **pooling,
) -> Iterator[pa.RecordBatch]:
    pieces = _tokenize_into_pieces(batches, Encoder(tokenizer), capacity, end_id)
    for window_batch in batched(
        enumerate(_pack_windows_by_pool(pieces, capacity, **pooling)),
        _WINDOWS_PER_BATCH,
    ):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            for doc_id, start, doc_tokens, ids in window:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids),
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids.tobytes(),
                    )
                )
                offset += len(ids)
        yield pa.record_batch(list(zip(*rows)), schema=_SCHEMA)


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    *,
    max_padding: float = 0.01,
    pool_sequences: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    Long documents are split at multiples of ``capacity``. Other splits are made only to keep
    padding within ``max_padding``. That bound holds for any document lengths, except for one
    sequence per task. Each task packs its own rows, ``pool_sequences`` sequences at a time, so
    there is no shuffle. The tokenizer file is read on the driver and serialized with the tasks.

    Returns one row per piece with ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id`` (unique but not consecutive), ``offset`` in that
    sequence, and ``token_ids`` as little-endian uint32 values. Other input columns are dropped.
    Null or empty text yields only the end token. Duplicate rows are each packed, and ties in
    length are broken by input order.
    """
    if capacity < 1 or pool_sequences < 1 or not 0 < max_padding < 1:
        raise ValueError(
            "capacity and pool_sequences must be at least 1, and max_padding a share"
        )
    pack = partial(
        _pack,
        tokenizer=Path(tokenizer_path).read_text(encoding="utf-8"),
        capacity=capacity,
        end_id=end_id,
        pool_tokens=pool_sequences * capacity,
        max_padding=max_padding,
    )
    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"), col(text_column).alias("text")
    )
    partition_offset = shiftleft(spark_partition_id().cast("long"), 32)
    return texts.mapInArrow(pack, _SCHEMA_DDL).withColumn(
        "sequence_id", partition_offset + col("sequence_id")
    )


def padded_sequences(pieces: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Concatenate and pad the pieces from ``pack_sequences`` into one training row per sequence.

    Returns ``sequence_id``, exactly ``capacity`` ``token_ids``, ``n_tokens`` excluding padding,
    and the pieces' ``doc_ids`` and ``offsets`` for masking attention between pieces.
    A sequence has at most ``capacity`` pieces, which bounds the group size.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    padding = lit(np.full(capacity, pad_id, "<u4").tobytes())
    tokens = aggregate("pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            substring(concat(tokens, padding), 1, 4 * capacity).alias("token_ids"),
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
