"""Exact substring deduplication across a corpus, using many small suffix arrays.

A suffix array of the whole corpus is too large for one task. Identical windows have identical
anchors (``instep.llm.anchors``), so it is enough to sort the suffixes around each anchor:

1. Mark a window as unique if its short anchor occurs only once. This resolves most of the text.
2. Deduplicate and count the spans of remaining windows. Split each distinct span into fragments
   around long anchors, then deduplicate and count the fragments.
3. Build a suffix array over each anchor's distinct fragments, making identical windows adjacent.

These steps output the *unique* windows. A passage with millions of copies is therefore aggregated
into one row before the shuffle, and no result has to be joined back to the copies.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    sequence,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from instep.llm.anchors import MIN_ANCHOR_BYTES, Fragments, split_into_fragments
from instep.llm.arrays import (
    byte_lengths,
    join_utf8,
    lengths_to_offsets,
    batch_slices,
    ranges,
    build_span_lists,
)
from instep.llm.frames import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    left_join_on_row_key,
    row_key,
    stored,
    materialize_result,
    with_struct_fields,
)
from instep.llm.suffixes import sort_by_grouping
from instep.scaling.grouping import skew_join

# Anchor lengths as fractions of a window. Short anchors mean fewer rows; long ones, less sorting.
_SHORT_ANCHOR, _LONG_ANCHOR = 0.52, 0.8

_FRAGMENTS_PER_ARRAY = 512

# A run of consecutive windows is packed into one integer: start * base + length.
_RUN_ENCODING_BASE = 1 << 32
_RUN_KEY = [*ROW_KEY, "run"]
_RUN_KEY_FIELDS = f"{ROW_KEY_FIELDS}, run BIGINT"


def _uncovered_window_runs(
    runs: pa.Array, window_counts: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return (row, start, end) for each range of windows not covered by that row's ``runs``."""
    # Flatten all rows' windows into one index space, with a separator slot between rows.
    offsets = lengths_to_offsets(window_counts + 1)
    run_starts, run_lengths = np.divmod(runs.flatten().to_numpy(), _RUN_ENCODING_BASE)
    run_starts += offsets[pc.list_parent_indices(runs).to_numpy()]
    starts = np.sort(np.concatenate([offsets[:-1], run_starts + run_lengths]))
    ends = np.sort(np.concatenate([run_starts, offsets[1:] - 1]))
    starts, ends = starts[starts < ends], ends[starts < ends]
    row = np.searchsorted(offsets, starts, side="right") - 1
    return list(
        zip(
            row.tolist(),
            (starts - offsets[row]).tolist(),
            (ends - offsets[row]).tolist(),
        )
    )


def _window_counts(texts: pa.Array, window: int) -> np.ndarray:
    return np.maximum(byte_lengths(texts) - window + 1, 0)


def _fragments(texts: pa.Array, window: int, anchor_bytes: int) -> Iterator[Fragments]:
    runs = [
        (row, 0, count)
        for row, count in enumerate(_window_counts(texts, window).tolist())
    ]
    return split_into_fragments(texts.to_pylist(), runs, window, anchor_bytes)


def _build_run_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    **columns,
) -> pa.RecordBatch:
    key_columns = {name: batch[name].take(rows) for name in ROW_KEY}
    return pa.record_batch(
        key_columns | {"run": starts * _RUN_ENCODING_BASE + lengths} | columns
    )


def _short_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    anchor_bytes = round(window * _SHORT_ANCHOR)
    for batch in batches:
        for fragments in _fragments(batch["bytes"], window, anchor_bytes):
            yield _build_run_batch(
                batch,
                fragments.row,
                fragments.start,
                fragments.windows,
                anchor=fragments.anchor_hashes(anchor_bytes),
            )


def _extract_unresolved_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``bytes`` of each run of windows outside a text's known unique ``runs``."""
    for batch in batches:
        if runs := _uncovered_window_runs(
            batch["runs"], _window_counts(batch["bytes"], window)
        ):
            texts = batch["bytes"].to_pylist()
            spans = [texts[row][start : end + window - 1] for row, start, end in runs]
            rows, starts, ends = np.array(runs).T
            run_batch = _build_run_batch(batch, rows, starts, ends - starts)
            yield run_batch.append_column("bytes", pa.array(spans, pa.binary()))


def _long_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment as a 128-bit ``anchor`` digest and the surrounding bytes (``flanks``).

    ``lead`` is the number of bytes before the anchor.
    """
    anchor_bytes = round(window * _LONG_ANCHOR)
    for batch in batches:
        span_starts = batch["run"].to_numpy() // _RUN_ENCODING_BASE
        for fragments in _fragments(batch["bytes"], window, anchor_bytes):
            data, anchor_starts = fragments.data, fragments.anchor.tolist()
            ends = fragments.first + fragments.windows + window - 1
            bounds = zip(fragments.first.tolist(), anchor_starts, ends.tolist())
            flanks = [
                data[start:pos] + data[pos + anchor_bytes : end]
                for start, pos, end in bounds
            ]
            digests = [
                xxh3_128_digest(data[pos : pos + anchor_bytes]) for pos in anchor_starts
            ]
            yield _build_run_batch(
                batch,
                fragments.row,
                span_starts[fragments.row] + fragments.start,
                fragments.windows,
                copies=batch["copies"].take(fragments.row),
                anchor=pa.array(digests, pa.binary()),
                lead=pa.array(fragments.anchor - fragments.first, pa.int32()),
                flanks=pa.array(flanks, pa.binary()),
            )


def _find_unique_runs(fragments: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the runs of unique windows in ``fragments``.

    The batch must include all fragments that could share a window. Each anchor is encoded as a
    single symbol above the byte range, which makes a window ``width`` symbols long.
    """
    sizes = byte_lengths(fragments["flanks"]) + 1
    offsets = lengths_to_offsets(sizes)[:-1]
    symbols = np.insert(
        np.frombuffer(join_utf8(fragments["flanks"]), np.uint8).astype(np.int32),
        offsets - np.arange(len(sizes)) + fragments["lead"].to_numpy(),
        256 + fragments["anchor"].dictionary_encode().indices.to_numpy(),
    )
    copies = np.zeros(len(symbols), np.int64)
    window_counts = sizes - width + 1
    copies[ranges(offsets, window_counts)] = np.repeat(
        fragments["copies"].to_numpy(), window_counts
    )

    order = sort_by_grouping(symbols)
    order = order[copies[order] > 0]
    windows = np.lib.stride_tricks.sliding_window_view(symbols, width)[order]
    equals_next = (windows[:-1] == windows[1:]).all(axis=1)
    is_unique = copies == 1
    is_unique[order[:-1][equals_next]] = is_unique[order[1:][equals_next]] = False

    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(offsets, starts, side="right") - 1
    run_starts = (
        fragments["run"].to_numpy()[rows] // _RUN_ENCODING_BASE + starts - offsets[rows]
    )
    return (
        fragments.select(ROW_KEY)
        .take(rows)
        .append_column("run", run_starts * _RUN_ENCODING_BASE + ends - starts)
    )


def _find_unique_runs_by_bucket(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``_find_unique_runs`` to chunks of complete buckets. Rows must be sorted by bucket."""
    last_bucket = None
    for batch in batches:
        batch = (
            batch if last_bucket is None else pa.concat_batches([last_bucket, batch])
        )
        _, bucket_sizes = np.unique(batch["bucket"].to_numpy(), return_counts=True)
        offsets = lengths_to_offsets(bucket_sizes)
        for chunk in batch_slices(bucket_sizes[:-1], _FRAGMENTS_PER_ARRAY):
            yield _find_unique_runs(
                batch[offsets[chunk.start] : offsets[chunk.stop]], width
            )
        last_bucket = batch[offsets[-2] :]
    if last_bucket is not None:
        yield _find_unique_runs(last_bucket, width)


def _counted(df: DataFrame, copies: Column, *group_columns: str) -> DataFrame:
    """Sum ``copies`` per group. The returned run key is only valid for groups with one copy."""
    run_key_aggs = [F.min(name).alias(name) for name in _RUN_KEY]
    return df.groupBy(*group_columns).agg(F.sum(copies).alias("copies"), *run_key_aggs)


def _assign_buckets(fragments: DataFrame, width: int, max_fragments: int) -> DataFrame:
    """Assign a ``bucket`` to the fragments of every anchor that may still have a unique window.

    To limit skew, anchors with more than ``max_fragments`` fragments are exploded into individual
    windows, which are bucketed by their content hash.
    """
    anchor_stats = (
        fragments.groupBy("anchor")
        .agg(
            (F.count("*") > max_fragments).alias("crowded"),
            F.min("copies").alias("fewest"),
        )
        .where(col("fewest") == 1)
    )
    candidates = stored(skew_join(fragments, anchor_stats, ["anchor"]))
    offset = col("skipped")
    window_columns = {
        "run": col("run")
        - col("run") % _RUN_ENCODING_BASE
        + offset.cast("long") * _RUN_ENCODING_BASE
        + 1,
        "lead": col("lead") - offset,
        "flanks": substring("flanks", offset + 1, width - 1),
    }
    windows = (
        candidates.where("crowded")
        .withColumn("skipped", explode(sequence(lit(0), length("flanks") - width + 1)))
        .withColumns(window_columns)
    )
    content_key = ["anchor", "lead", "flanks"]
    skewed = _counted(windows, col("copies"), *content_key).withColumn(
        "bucket", xxhash64(*content_key)
    )
    non_skewed = candidates.where(~col("crowded")).withColumn(
        "bucket", xxhash64("anchor")
    )
    return non_skewed.select(*skewed.columns).unionByName(skewed)


def _collect_runs_per_text(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*ROW_KEY).agg(collect_list("run").alias("runs"))


def _distinct_fragments(texts: DataFrame, cleared: DataFrame, window: int) -> DataFrame:
    spans = texts.join(cleared, ROW_KEY, "left").mapInArrow(
        partial(_extract_unresolved_spans, window=window),
        f"{_RUN_KEY_FIELDS}, bytes BINARY",
    )
    fragments = stored(_counted(spans, lit(1), "bytes")).mapInArrow(
        partial(_long_anchors, window=window),
        f"{_RUN_KEY_FIELDS}, copies BIGINT, anchor BINARY, lead INT, flanks BINARY",
    )
    return _counted(fragments, col("copies"), "anchor", "lead", "flanks")


def _find_unique_windows(
    texts: DataFrame, window: int, max_fragments: int
) -> DataFrame:
    """Return each text's ``runs`` of globally unique windows, omitting texts that have none."""
    short_anchors = texts.mapInArrow(
        partial(_short_anchors, window=window), f"{_RUN_KEY_FIELDS}, anchor BIGINT"
    )
    unique_anchor_runs = stored(
        _collect_runs_per_text(
            _counted(short_anchors, lit(1), "anchor").where(col("copies") == 1)
        )
    )
    fragments = materialize_result(
        texts.sparkSession,
        partial(_distinct_fragments, texts, unique_anchor_runs, window),
    )

    width = window - round(window * _LONG_ANCHOR) + 1
    suffix_array_runs = (
        _assign_buckets(fragments, width, max_fragments)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_unique_runs_by_bucket, width=width), _RUN_KEY_FIELDS)
    )
    all_runs = unique_anchor_runs.unionByName(_collect_runs_per_text(suffix_array_runs))
    return all_runs.groupBy(*ROW_KEY).agg(flatten(collect_list("runs")).alias("runs"))


def _remove_repeated_bytes(
    text: Column, unique_runs_column: str, window: int
) -> Column:
    @arrow_udf(
        "removed_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>, kept_bytes BINARY"
    )
    def remove_spans_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        span_bounds: list[list[int]] = [[] for _ in range(len(texts))]
        for row, start, end in _uncovered_window_runs(
            runs, _window_counts(texts, window)
        ):
            if span_bounds[row] and start <= span_bounds[row][-1]:
                span_bounds[row][-1] = end + window - 1
            else:
                span_bounds[row] += [start, end + window - 1]
        kept_bytes = [
            b"".join(
                data[start:end]
                for start, end in zip([0, *bounds[1::2]], [*bounds[::2], None])
            )
            for data, bounds in zip(texts.to_pylist(), span_bounds)
        ]
        offsets = [offset for bounds in span_bounds for offset in bounds]
        spans = build_span_lists(
            [len(bounds) // 2 for bounds in span_bounds], offsets[::2], offsets[1::2]
        )
        columns = [spans, pa.array(kept_bytes, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["removed_spans", "kept_bytes"])

    return remove_spans_udf(text, unique_runs_column)


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    max_fragments: int = 2000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, within or across rows, even if they overlap. Matches never cross
    text boundaries. Adds ``removed_spans`` (maximal, end-exclusive ranges of UTF-8 byte offsets),
    ``kept_bytes`` and ``kept_text``, in which partially removed characters become U+FFFD.

    Texts shorter than ``min_bytes`` are unchanged, and null texts become empty. Duplicate rows
    count as repeats of each other. ``max_fragments`` limits the size of one suffix array; anchors
    with more fragments are split, which doesn't affect the result.
    """
    if min_bytes < 2 * MIN_ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * MIN_ANCHOR_BYTES}")
    join_key = row_key(id_column, text_column)
    text = coalesce(text_column, lit("")).cast("binary")
    texts = documents.select(*join_key, text.alias("bytes"))
    unique_runs = materialize_result(
        documents.sparkSession,
        partial(_find_unique_windows, texts, min_bytes, max_fragments),
    )
    # Reuse an output column name for the runs to avoid colliding with a pass-through column.
    joined = left_join_on_row_key(
        documents, join_key, unique_runs.withColumnRenamed("runs", "removed_spans")
    )
    deduplicated = with_struct_fields(
        joined, _remove_repeated_bytes(text, "removed_spans", min_bytes)
    )
    return deduplicated.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )
