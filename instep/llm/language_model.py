"""Score texts by their code length in bits under a context-mixing model of a corpus.

Counts are additive, so each task counts its own partition and a tree aggregation sums the results.
The model's size is fixed by its ``Contexts``, so it can be sent to tasks to score texts in place.
Tasks also convert the totals to log odds, so the driver collects only the compressed log odds.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from instep.files import scratch_scope
from instep.llm.arrays import map_in_batches, release_memory, text_batch_slices
from instep.llm.context_mixing import ByteModel, Contexts, Corpus, log_odds
from instep.llm.frames import shuffle_partitions, stored, with_struct_fields
from instep.llm.mixer_fitting import (
    count_situations,
    fit_mixer,
    quantize_log_odds,
    input_histogram_shape,
)

_PORTION_BYTES = 8 << 20

# Cells per serialized table chunk, and the number of tasks merged at each aggregation level.
_CHUNK_CELLS, FAN_IN = 1 << 16, 256
_CHUNK_SCHEMA = "source INT, chunk INT, cells BINARY, counts BINARY"

# Tasks flush their 32-bit counts at this input size to prevent overflow.
_BYTES_PER_TABLE = 1 << 30

# Called once per task; returns a function that accumulates a corpus into an array of counts.
_CounterFactory = Callable[[], Callable[[Corpus, np.ndarray], None]]

# Lowercases A-Z and maps all ASCII whitespace to a space.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()


def _normalize_text(text: bytes) -> bytes:
    text = text.translate(_NORMALIZATION_TABLE).strip()
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return text


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Convert texts to model input bytes: lowercase A-Z, and trim and collapse whitespace."""
    return [
        _normalize_text(text or b"")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _sparse_chunk(source: int, chunk: int, counts: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(counts > 0)
    downcast_counts = counts.take(cells).astype(np.min_scalar_type(counts.max()))
    keys = [pa.array([key], pa.int32()) for key in (source, chunk)]
    blobs = [
        pa.array([values.tobytes()])
        for values in (cells.astype(np.uint16), downcast_counts)
    ]
    return pa.record_batch([*keys, *blobs], ["source", "chunk", "cells", "counts"])


def _count(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, ...], counter: _CounterFactory
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(shape, np.uint32)
    bytes_read = 0
    update_counts = counter()

    def flush_counts() -> Iterator[pa.RecordBatch]:
        for chunk, offset in enumerate(range(0, counts.size, _CHUNK_CELLS)):
            if (
                chunk_counts := counts.reshape(-1)[offset : offset + _CHUNK_CELLS]
            ).max():
                yield _sparse_chunk(0, chunk, chunk_counts)
                chunk_counts[:] = 0

    for batch in batches:
        for batch_slice in text_batch_slices(batch["text"], _PORTION_BYTES):
            corpus = Corpus.of(normalize_texts(batch["text"][batch_slice]))
            if (bytes_read := bytes_read + len(corpus.data)) > _BYTES_PER_TABLE:
                yield from flush_counts()
                bytes_read = len(corpus.data)
            update_counts(corpus, counts)
    yield from flush_counts()
    release_memory()


def _sum_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the summed counts per (source, chunk) key. The input must be sorted by that key."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group in groupby(rows, itemgetter("source", "chunk")):
        total = np.zeros(_CHUNK_CELLS, np.uint64)
        for row in group:
            cells = np.frombuffer(row["cells"], np.uint16)
            total[cells] += np.frombuffer(
                row["counts"], f"u{len(row['counts']) // len(cells)}"
            )
        yield *key, total


def _sum_chunks_sparse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_sparse_chunk(*total) for total in _sum_chunks(batches))


def _shuffle_chunks(chunks_df: DataFrame) -> DataFrame:
    """Group every ``FAN_IN`` sources into one, then repartition and sort for ``_sum_chunks``."""
    num_partitions = shuffle_partitions(chunks_df.sparkSession)
    rekeyed_df = chunks_df.withColumn(
        "source", floor(col("source") / FAN_IN).cast("int")
    )
    return rekeyed_df.repartition(
        num_partitions, "source", "chunk"
    ).sortWithinPartitions("source", "chunk")


def _aggregate_counts(
    texts: DataFrame, shape: tuple[int, ...], counter: _CounterFactory
) -> DataFrame:
    """Tree-aggregate counts over the ``text`` column, returning one row per non-empty chunk."""
    num_sources = texts.rdd.getNumPartitions()
    chunks_df = texts.mapInArrow(
        partial(_count, shape=shape, counter=counter), _CHUNK_SCHEMA
    )
    chunks_df = chunks_df.withColumn("source", spark_partition_id())
    while (num_sources := math.ceil(num_sources / FAN_IN)) > 1:
        chunks_df = _shuffle_chunks(chunks_df).mapInArrow(
            _sum_chunks_sparse, _CHUNK_SCHEMA
        )
    return _shuffle_chunks(chunks_df).mapInArrow(_sum_chunks_sparse, _CHUNK_SCHEMA)


def _collect_counts(counts_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    counts = np.zeros(math.prod(shape), np.float32)
    for _, chunk, total in _sum_chunks(counts_df.toArrow().to_batches()):
        chunk_counts = counts[chunk * _CHUNK_CELLS :][:_CHUNK_CELLS]
        chunk_counts[:] = total[: len(chunk_counts)]
    return counts.reshape(shape)


def _aggregate_context_counts(texts: DataFrame, contexts: Contexts) -> DataFrame:
    return _aggregate_counts(texts, contexts.shape, lambda: contexts.count)


def context_counts(texts: DataFrame, contexts: Contexts) -> np.ndarray:
    """Count how often each nibble follows each hashed context in the ``text`` column."""
    return _collect_counts(_aggregate_context_counts(texts, contexts), contexts.shape)


def _compress_chunk(cells: np.ndarray) -> bytes:
    return pa.compress(
        np.pad(cells, (0, _CHUNK_CELLS - len(cells))), "zstd", asbytes=True
    )


class _Packed(NamedTuple):
    """Tables serialized for tasks: compressed ``chunks`` by index, defaulting to ``blank``."""

    shape: tuple[int, ...]
    chunks: dict[int, bytes]
    blank: bytes | None = None

    @classmethod
    def of(cls, tables: np.ndarray) -> "_Packed":
        chunks = np.split(
            tables.reshape(-1), range(_CHUNK_CELLS, tables.size, _CHUNK_CELLS)
        )
        return cls(tables.shape, dict(enumerate(map(_compress_chunk, chunks))))

    def tables(self) -> np.ndarray:
        cells = np.empty(math.prod(self.shape), "<i4")
        for chunk, offset in enumerate(range(0, len(cells), _CHUNK_CELLS)):
            buffer = pa.decompress(
                self.chunks.get(chunk, self.blank), 4 * _CHUNK_CELLS, "zstd"
            )
            cells[offset : offset + _CHUNK_CELLS] = np.frombuffer(buffer, "<i4")[
                : len(cells) - offset
            ]
        return cells.reshape(self.shape)


def _convert_counts(
    counts_df: DataFrame,
    shape: tuple[int, ...],
    convert: Callable[[np.ndarray], np.ndarray],
) -> _Packed:
    """Sum, ``convert`` and compress each chunk of counts on the executors, then collect them."""

    def convert_and_compress(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunk, total in _sum_chunks(batches):
            yield pa.record_batch(
                {"chunk": [chunk], "packed": [_compress_chunk(convert(total))]}
            )

    chunks = (
        _shuffle_chunks(counts_df)
        .mapInArrow(convert_and_compress, "chunk BIGINT, packed BINARY")
        .collect()
    )
    return _Packed(
        shape, dict(chunks), _compress_chunk(convert(np.zeros(_CHUNK_CELLS)))
    )


def _count_mixer_inputs(
    texts: DataFrame, contexts: Contexts, counts_df: DataFrame
) -> np.ndarray:
    """Build a histogram of mixer inputs over ``texts``, using log odds from ``counts_df``."""
    num_tables, _ = contexts.shape
    quantized_odds = _convert_counts(
        counts_df, contexts.shape, lambda n: quantize_log_odds(log_odds(n), num_tables)
    )
    shape = input_histogram_shape(num_tables)
    histogram_df = _aggregate_counts(
        texts,
        shape,
        lambda: partial(count_situations, contexts, quantized_odds.tables()),
    )
    return _collect_counts(histogram_df, shape)


def fit_byte_model(
    documents: DataFrame, contexts: Contexts = Contexts(), *, text_column: str = "text"
) -> ByteModel:
    """Fit a byte-level model's counts and mixer on the full corpus. The default model is 64 MB.

    Fitting the mixer on a text's own counts would overfit to rare contexts. To avoid this, texts
    are split into two folds by hash, which keeps duplicates together, and each fold is evaluated
    with the other fold's counts.

    Duplicate texts are counted separately, and nulls are treated as empty. The result does not
    depend on row order or partitioning. With no training text, every byte costs eight bits.
    """
    texts = documents.select(col(text_column).alias("text"))
    even_df, odd_df = (
        texts.where(pmod(xxhash64("text"), lit(2)) == fold) for fold in (0, 1)
    )
    with scratch_scope():
        even_counts_df, odd_counts_df = (
            stored(_aggregate_context_counts(fold_df, contexts))
            for fold_df in (even_df, odd_df)
        )
        mixer = fit_mixer(
            _count_mixer_inputs(even_df, contexts, odd_counts_df)
            + _count_mixer_inputs(odd_df, contexts, even_counts_df)
        )
        packed_odds = _convert_counts(
            even_counts_df.union(odd_counts_df), contexts.shape, log_odds
        )
    release_memory()
    return ByteModel(contexts, packed_odds.tables(), mixer)


def _score_batch(texts: pa.Array, model: ByteModel) -> pa.Array:
    corpus = Corpus.of(normalize_texts(texts))
    bits, _ = model.read(corpus)
    scores = [-bits * math.log10(2), bits / corpus.lengths]
    return pa.StructArray.from_arrays(scores, ["log10_probability", "bits_per_byte"])


def score_texts(
    documents: DataFrame, model: ByteModel, *, text_column: str = "text"
) -> DataFrame:
    """Add each text's total ``log10_probability`` and ``bits_per_byte`` under ``model``.

    Both are computed on the output of ``normalize_texts`` plus an end-of-text byte, so null or
    blank texts are scored on that byte alone. Texts are scored independently, with no shuffle.
    """
    packed_odds = _Packed.of(model.odds)
    model_without_odds = replace(model, odds=None)

    @arrow_udf("log10_probability DOUBLE, bits_per_byte DOUBLE")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_fn = partial(
            _score_batch, model=replace(model_without_odds, odds=packed_odds.tables())
        )
        return (map_in_batches(score_fn, texts, _PORTION_BYTES) for texts in batches)

    return with_struct_fields(documents, score_batches(text_column))
