"""Extract the main text of web pages by diffing each page against the page with the nearest URL.

Pages with similar paths on the same host share a template, so their longest common subsequence of
lines is treated as boilerplate. Markup handles the cases a diff cannot: an ad that changes on every
page is still removed, and a paragraph quoted by two articles is still kept.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    col,
    lower,
    regexp_extract,
    struct,
    transform,
)
from xxhash import xxh3_64_intdigest

from instep.llm.frames import (
    ROW_KEY,
    left_join_on_row_key,
    row_key,
    unique_column_name,
    stored,
    materialize_result,
    with_struct_fields,
)
from instep.llm.markup import extract_page_lines
from instep.scaling.sequences import Sequences

# Group 1 captures the host; group 2 captures the path and query string.
_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^#]*)"

_OUTLINE_TYPE = pa.struct(
    {"lines": pa.list_(pa.int64()), "weights": pa.list_(pa.int32())}
)
_CANDIDATES_TYPE = pa.struct(
    {"texts": pa.list_(pa.string()), "undecided": pa.list_(pa.int32())}
)
_PAGE_DIFF_TYPE = pa.struct(
    {"paired_id": pa.int64(), "shared_lines": pa.list_(pa.int32())}
)


def _prefix_length(first: Sequence, second: Sequence) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(first, second)) if a != b)
    return next(mismatches, min(len(first), len(second)))


def _lcs_lengths(first: Sequence[int], second: Sequence[int]) -> np.ndarray:
    """Return the longest common subsequence length of ``first`` and each prefix of ``second``."""
    second, lengths = np.array(second), np.zeros(len(second) + 1, np.int32)
    for line in first:
        extended = np.maximum(lengths[1:], lengths[:-1] + (second == line))
        lengths[1:] = np.maximum.accumulate(extended)
    return lengths


def _align(first: list[int], second: list[int], places: list[int]) -> list[int]:
    """Return the indices of a longest common subsequence, using linear memory (Hirschberg, 1975).

    ``places`` holds the original index of each element of ``first``.
    """
    prefix_len = _prefix_length(first, second)
    suffix_len = _prefix_length(first[prefix_len:][::-1], second[prefix_len:][::-1])
    inner = slice(prefix_len, len(first) - suffix_len)
    first, second, indices = (
        first[inner],
        second[prefix_len : len(second) - suffix_len],
        places[inner],
    )
    if len(first) <= 1 or not second:
        matches = [i for i, line in zip(indices, first) if line in second]
    else:
        mid = len(first) // 2
        backward_lengths = _lcs_lengths(first[mid:][::-1], second[::-1])[::-1]
        split = int(np.argmax(_lcs_lengths(first[:mid], second) + backward_lengths))
        matches = _align(first[:mid], second[:split], indices[:mid])
        matches += _align(first[mid:], second[split:], indices[mid:])
    return places[:prefix_len] + matches + places[inner.stop :]


def shared_lines(lines: Sequence[int], other_lines: Sequence[int]) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    common = set(lines) & set(other_lines)
    indices = [i for i, line in enumerate(lines) if line in common]
    other_common = [line for line in other_lines if line in common]
    return _align([lines[i] for i in indices], other_common, indices)


def _build_outline(html: str | None) -> dict:
    """Return each line's hash and weight: its length if it may be main text, otherwise 0."""
    lines = extract_page_lines(html or "")
    return {
        "lines": [xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines],
        "weights": [0 if line.is_main is False else len(line.text) for line in lines],
    }


def _diff_with_neighbor(page: dict, copy_share: float) -> dict:
    """Diff a page against its closest neighbor by path, skipping near-duplicates."""
    neighbors = [page[side] for side in ("before", "after") if page[side]]
    neighbors.sort(key=lambda neighbor: -_prefix_length(page["path"], neighbor["path"]))
    for neighbor in neighbors:
        shared_indices = shared_lines(page["lines"], neighbor["lines"])
        if sum(page["weights"][i] for i in shared_indices) < copy_share * sum(
            page["weights"]
        ):
            return {"paired_id": neighbor["id"], "shared_lines": shared_indices}
    return {"paired_id": None, "shared_lines": []}


def _extract_candidates(html: str | None) -> dict:
    """Return the candidate main text lines and the indices of those markup cannot classify."""
    lines = extract_page_lines(html or "")
    return {
        "texts": [None if line.is_main is False else line.text for line in lines],
        "undecided": [i for i, line in enumerate(lines) if line.is_main is None],
    }


def _remove_template_lines(candidates: Column, shared_indices: Column) -> Column:
    texts = candidates["texts"]
    template_indices = array_intersect(shared_indices, candidates["undecided"])
    content_indices = array_except(transform(texts, lambda _, i: i), template_indices)
    return array_join(transform(content_indices, lambda i: texts[i]), " ")


def _diff_pages(pages: DataFrame, copy_share: float) -> DataFrame:
    """Compute ``paired_id`` and ``shared_lines`` per page, shuffling line hashes instead of text."""

    @arrow_udf("lines ARRAY<BIGINT>, weights ARRAY<INT>")
    def build_outlines(batch: pa.Array) -> pa.Array:
        return pa.array([_build_outline(html.as_py()) for html in batch], _OUTLINE_TYPE)

    @arrow_udf("paired_id BIGINT, shared_lines ARRAY<INT>")
    def compute_diffs(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_diff_with_neighbor(page.as_py(), copy_share) for page in batch],
            _PAGE_DIFF_TYPE,
        )

    outlines_df = with_struct_fields(
        pages.where(col("host") != ""), build_outlines("html")
    ).drop("html")
    neighbor = struct("id", "path", "lines")
    neighbors_df = (
        Sequences.of(stored(outlines_df), ["host"], ["path", *ROW_KEY])
        .with_previous("before", neighbor)
        .with_next("after", neighbor)
        .rows
    )
    diff = compute_diffs(struct("path", "lines", "weights", "before", "after"))
    return neighbors_df.select(*ROW_KEY, diff.alias("found")).select(
        *ROW_KEY, "found.*"
    )


def extract_main_text(
    pages: DataFrame,
    *,
    copy_share: float = 0.95,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's main text blocks, in order and space-separated.

    Also adds ``paired_id``, the id of the page it was compared with, and ``shared_lines``, the
    indices of their common lines. Pages are sorted by path within each host, and each is paired
    with the neighbor that has the longer common path prefix; ties go to the previous page. A
    neighbor that shares at least ``copy_share`` of the page's candidate main text is skipped as a
    near-duplicate. Large hosts are split across tasks.

    Unpaired pages, such as those with a null or malformed URL, are classified by markup alone.
    Null HTML produces an empty string. Duplicate rows count as one page.
    """

    @arrow_udf("texts ARRAY<STRING>, undecided ARRAY<INT>")
    def parse_candidates(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_candidates(html.as_py()) for html in batch], _CANDIDATES_TYPE
        )

    join_key = row_key(id_column, url_column, html_column)
    keyed_df = pages.select(
        *join_key,
        col(id_column).cast("long").alias("id"),
        lower(regexp_extract(url_column, _URL, 1)).alias("host"),
        regexp_extract(url_column, _URL, 2).alias("path"),
        col(html_column).alias("html"),
    )
    diffs_df = materialize_result(
        pages.sparkSession, lambda: _diff_pages(keyed_df, copy_share)
    )
    # Parse before the join so the HTML is shuffled only if the caller keeps that column.
    candidates_column = unique_column_name(pages, "lines")
    return (
        left_join_on_row_key(
            pages.withColumn(candidates_column, parse_candidates(html_column)),
            join_key,
            diffs_df,
        )
        .withColumn("shared_lines", coalesce("shared_lines", array()))
        .withColumn(
            "text", _remove_template_lines(col(candidates_column), col("shared_lines"))
        )
        .drop(candidates_column)
    )
