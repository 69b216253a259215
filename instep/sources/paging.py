"""Pagination rules that determine which ingested pages and items belong to a fetch.

A fetch reads pages at offsets 0, ``page_size``, ``2 * page_size`` and so on. It stops after a page
that is partial, reaches the reported total, or *crosses* the cursor of an incremental fetch (ends
with a play earlier than ``since``). Pages are evaluated independently and aggregated in blocks, so
no single task has to hold an entire fetch.
"""

from collections.abc import Callable, Sequence
from copy import copy
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    floor,
    lit,
    posexplode,
    size,
    struct,
    try_add,
    try_element_at,
    try_mod,
    when,
)

from instep.files import materialize
from instep.functions.times import MICROS_PER_SECOND
from instep.model import ITEM_TYPES, SCOPE_KEY
from instep.scaling.grouping import skew_join, union_by_name
from instep.sources.pages import (
    FETCH_BLOCK,
    PAGE_KEY,
    decode_pages,
    fetch_block,
    item_fields,
)

# Allowed range for a fetch's page size.
MIN_PAGE_SIZE, MAX_PAGE_SIZE = 25, 1000

# Number of pages of one fetch that are aggregated in a single task.
PAGES_PER_BLOCK = 4096

FETCH_COLUMNS = ["fetch_id", *SCOPE_KEY, "cycle_no", "since", "page_size", "started_at"]

# Arrival order of items within a scope.
ARRIVAL_ORDER = ["cycle_no", "start_index", "item_no"]

# Fetch columns required to evaluate a page.
_FETCH_OPTION_COLUMNS = ["since", "page_size"]


@cache
def has_valid_options() -> Column:
    """Return whether a fetch requests a known item type and an allowed page size."""
    is_valid_page_size = col("page_size").between(MIN_PAGE_SIZE, MAX_PAGE_SIZE)
    return is_valid_page_size & col("item_type").isin(ITEM_TYPES)


def is_full_fetch() -> Column:
    """Return whether a fetch covers its entire scope rather than only the plays since a cursor."""
    return col("since").isNull()


def is_successful() -> Column:
    """Return whether an evaluated fetch succeeded."""
    return col("failure").isNull()


def _pre_read_failure() -> Column:
    failure = when(col("error_kind").isNotNull(), "fetch_error")
    return failure.when(~has_valid_options(), "bad_options")


def _is_requested_page() -> Column:
    return (col("start_index") >= 0) & (try_mod("start_index", "page_size") == 0)


def _cursor_micros() -> Column:
    return col("since").cast("decimal(19, 0)") * MICROS_PER_SECOND


@cache
def _crosses_cursor() -> Column:
    last_play = try_element_at("play_times", lit(-1))
    ends_before_cursor = last_play.isNull() | (last_play < _cursor_micros())
    return ~is_full_fetch() & (size("play_times") > 0) & ends_before_cursor


def _aggregate_until_first_stop(
    page_ranges: DataFrame, key: list[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate page ranges into one range per key, excluding those after the first stop index."""
    first_stop = col("first_stop")
    return (
        page_ranges.withColumn(
            "first_stop", F.min("stop_index").over(Window.partitionBy(*key))
        )
        .where(first_stop.isNull() | (col("start_index") <= first_stop))
        .groupBy(*key)
        .agg(
            *[F.min(name).alias(name) for name in ("start_index", "stop_index")],
            *[F.sum(name).alias(name) for name in ("pages", "kept")],
            *[F.max(name).alias(name) for name in ("corrupt", "landed_at")],
            *extra_aggs,
        )
    )


def _join_pages_to_fetches(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the pages requested by ``fetches``, joined with their ``_FETCH_OPTION_COLUMNS``.

    If the pages are partitioned by block, that column is added to the join key so that dynamic
    partition pruning reads only the partitions for these fetches.
    """
    valid_fetches = fetches.where(col("error_kind").isNull() & has_valid_options())
    options = valid_fetches.select("fetch_id", *_FETCH_OPTION_COLUMNS)
    join_key = ["fetch_id"]
    if FETCH_BLOCK in pages.columns:
        pages = pages.withColumn(FETCH_BLOCK, col(FETCH_BLOCK).cast("long"))
        options = options.withColumn(FETCH_BLOCK, fetch_block())
        join_key = [*join_key, FETCH_BLOCK]
    return skew_join(pages, options, join_key).where(_is_requested_page())


def _compute_fetch_results(fetches: DataFrame, outlines: DataFrame) -> DataFrame:
    item_count = size("play_times")
    crosses_cursor = _crosses_cursor()
    reaches_total = try_add("start_index", item_count) >= col("total")
    is_stop_page = (
        col("corrupt")
        | (item_count < col("page_size"))
        | reaches_total
        | crosses_cursor
    )
    count_after_cursor = size(
        F.filter("play_times", lambda played_at: played_at > _cursor_micros())
    )
    pages = outlines.select(
        "fetch_id",
        "start_index",
        "landed_at",
        "corrupt",
        when(is_stop_page, col("start_index")).alias("stop_index"),
        when(crosses_cursor, count_after_cursor).otherwise(item_count).alias("kept"),
        lit(1).alias("pages"),
        floor(col("start_index") / col("page_size") / PAGES_PER_BLOCK).alias("block"),
    )
    block_key = ["fetch_id", "block"]
    deduped_pages = pages.repartition(*block_key).dropDuplicates(
        [*block_key, "start_index"]
    )
    # Union each fetch record with its blocks, ordered first, to avoid a join.
    record = struct(*FETCH_COLUMNS[1:], "error_kind").alias("record")
    records = fetches.select("fetch_id", record, lit(-1).alias("start_index"))
    partial_aggs = union_by_name(
        [_aggregate_until_first_stop(deduped_pages, block_key), records]
    )
    fetch_totals = _aggregate_until_first_stop(
        partial_aggs, ["fetch_id"], F.max("record").alias("record")
    )
    stop_index = col("stop_index")
    is_incomplete = stop_index.isNull() | (
        stop_index != (col("pages") - 1) * col("page_size")
    )
    failure = (
        _pre_read_failure()
        .when(is_incomplete, "missing_page")
        .when(col("corrupt"), "corrupt_page")
    )
    successful = is_successful()
    return (
        fetch_totals.select("*", "record.*")
        .withColumn("failure", failure)
        .select(
            *FETCH_COLUMNS,
            "error_kind",
            "failure",
            when(successful, col("pages")).otherwise(0).alias("pages_read"),
            when(successful, col("kept")).otherwise(0).alias("items_kept"),
            when(successful, col("landed_at")).alias("ready_at"),
        )
    )


def judge_outlines(fetches: DataFrame, outlines: DataFrame) -> DataFrame:
    """Evaluate fetches from already decoded page metadata. See ``evaluate_fetches``."""
    return _compute_fetch_results(fetches, _join_pages_to_fetches(outlines, fetches))


def _decode_fetch_pages(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    return decode_pages(_join_pages_to_fetches(pages, fetches), *_FETCH_OPTION_COLUMNS)


def evaluate_fetches(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per fetch with its ``failure``, or its page and item counts and arrival time.

    Failures are checked in order: ``fetch_error`` (a request failed), ``bad_options``, then
    ``missing_page`` or ``corrupt_page``, whichever occurs first. Pages after the stop index are
    ignored, even if corrupt.
    """
    return _compute_fetch_results(fetches, _decode_fetch_pages(fetches, pages))


def extract_accepted_items(
    pages: DataFrame, keep: Sequence[str], fields: Sequence[Column]
) -> DataFrame:
    """Explode decoded pages and select ``fields`` for each accepted item.

    ``pages`` must have a ``since`` cursor column. A page that crosses the cursor is filtered to
    plays strictly after it; other pages keep all their items.
    """
    exploded_items = posexplode(arrays_zip("items", "play_times")).alias(
        "item_no", "listed"
    )
    return (
        pages.select(
            *keep,
            "since",
            "start_index",
            _crosses_cursor().alias("crosses"),
            exploded_items,
        )
        .withColumns(
            {"item": col("listed.items"), "played_at": col("listed.play_times")}
        )
        .where(~col("crosses") | (col("played_at") > _cursor_micros()))
        .select(*keep, "since", "start_index", "item_no", "played_at", *fields)
    )


class Scan:
    """Fetch results and their items, computed by decoding each page only once.

    ``results`` is the output of ``evaluate_fetches``, as persisted and returned by ``keep``. A
    resumed job returns the previously persisted table, so late-arriving pages can't change a
    result it has already acted on. With ``brief``, items have only ``local_id`` and ``played_at``.

    Joining pages to fetches shuffles every page body. If nearly all pages match, it is cheaper to
    set ``in_place``, which decodes all pages before the join; the result is the same.
    """

    def __init__(
        self,
        fetches: DataFrame,
        pages: DataFrame,
        keep: Callable[[DataFrame], DataFrame] = materialize,
        brief: bool = False,
        in_place: bool = False,
    ):
        decoded = (
            decode_pages(pages) if in_place else _decode_fetch_pages(fetches, pages)
        )
        self._fields = item_fields()
        if brief:
            decoded = decoded.withColumn(
                "items", arrays_zip(col("items.Id").alias("Id"))
            )
            self._fields = self._fields[:1]
        decoded = materialize(decoded)
        self._decoded = decoded.drop(*_FETCH_OPTION_COLUMNS)
        self.results = keep(
            (judge_outlines if in_place else _compute_fetch_results)(fetches, decoded)
        )

    def with_results(self, results: DataFrame) -> "Scan":
        """Return a copy of this scan with different ``results``, e.g. with renumbered cycles."""
        new_scan = copy(self)
        new_scan.results = results
        return new_scan

    @property
    def items(self) -> DataFrame:
        """The accepted items for all results. See ``items_of``."""
        return self.items_of(self.results)

    def items_of(self, results: DataFrame, once: bool = False) -> DataFrame:
        """Return the accepted items of the successful fetches in ``results``, with their scope.

        Duplicate pages produce duplicate rows unless ``once`` is set. Deduplication is optional
        because most callers aggregate by key anyway.
        """
        successful = results.where(is_successful()).select(*FETCH_COLUMNS, "pages_read")
        was_read = col("start_index") < col("pages_read") * col("page_size")
        pages = skew_join(self._decoded, successful, ["fetch_id"]).where(
            _is_requested_page() & was_read
        )
        fetch_cols = [name for name in FETCH_COLUMNS if name != "since"]
        return extract_accepted_items(
            pages.dropDuplicates(PAGE_KEY) if once else pages, fetch_cols, self._fields
        )
