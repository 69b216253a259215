"""Land, locate and decode the raw JSON pages of server item listings."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from instep.functions.documents import value_ignoring_case, with_parsed_json
from instep.functions.times import floor_div, parse_instant
from instep.model import PROVIDERS

PAGE_KEY = ["fetch_id", "start_index"]

# The JSON schema of a page, omitting the text fields that no job reads.
PAGE_FIELDS = """
    Items ARRAY<STRUCT<
        Id STRING, Name STRING, SeriesName STRING, SeasonName STRING, RunTimeTicks BIGINT,
        ProviderIds MAP<STRING, STRING>,
        UserData STRUCT<
            LastPlayedDate STRING, PlayedPercentage DOUBLE, PlaybackPositionTicks BIGINT,
            PlayCount BIGINT, IsFavorite BOOLEAN, Played BOOLEAN>>>,
    TotalRecordCount BIGINT,
    StartIndex BIGINT"""

# The page columns needed by the pagination logic.
PAGE_METADATA_COLUMNS = [*PAGE_KEY, "landed_at", "corrupt", "total", "play_times"]

# Pages may be partitioned as ``fetch_block=<n>``, with this many consecutive fetch ids per block.
FETCH_BLOCK = "fetch_block"
FETCHES_PER_BLOCK = 4096


def fetch_block() -> Column:
    """Return the partition value for a fetch's pages."""
    return floor_div(col("fetch_id"), FETCHES_PER_BLOCK)


def land_pages(pages: DataFrame, data_dir: str) -> None:
    """Append pages to ``item_pages`` in ``data_dir``, partitioned by fetch block for pruning.

    All pages in that directory must be written this way.
    """
    rebalanced = pages.withColumn(FETCH_BLOCK, fetch_block()).hint(
        "rebalance", FETCH_BLOCK
    )
    writer = rebalanced.sortWithinPartitions(FETCH_BLOCK, *PAGE_KEY).write.partitionBy(
        FETCH_BLOCK
    )
    writer.parquet(f"{data_dir}/item_pages.parquet", mode="append")


@cache
def _play_times() -> Column:
    return transform("items.UserData.LastPlayedDate", parse_instant)


def decode_pages(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each raw page into a row of ``PAGE_METADATA_COLUMNS``, ``items`` and ``extra_columns``.

    A page is ``corrupt`` if it isn't a single JSON object, a field has the wrong type, or a play
    date isn't RFC 3339; its other decoded columns are then undefined. ``play_times`` holds each
    item's play time in microseconds, or null if it has none.
    """
    dates = col("items.UserData.LastPlayedDate")
    has_invalid_date = size(array_compact(dates)) != size(array_compact("play_times"))
    return (
        with_parsed_json(pages, "page", "body", PAGE_FIELDS)
        .withColumn("items", coalesce("page.Items", array()))
        .withColumn("play_times", _play_times())
        .withColumn("corrupt", col("page").isNull() | has_invalid_date)
        .withColumn("total", coalesce("page.TotalRecordCount", lit(0)))
        .select(*PAGE_METADATA_COLUMNS, "items", *extra_columns)
    )


@cache
def item_fields() -> tuple[Column, ...]:
    """Flatten the ``item`` struct into columns, defaulting missing values to '', 0 or false.

    Provider ids and the play date stay null, since their absence is meaningful.
    """

    def get_field(path: str, default: object) -> Column:
        return coalesce(f"item.{path}", lit(default))

    provider_ids = col("item.ProviderIds")
    return (
        get_field("Id", "").alias("local_id"),
        get_field("Name", "").alias("name"),
        get_field("SeriesName", "").alias("series_name"),
        get_field("SeasonName", "").alias("season_name"),
        get_field("RunTimeTicks", 0).alias("runtime"),
        *[
            value_ignoring_case(provider_ids, provider).alias(provider)
            for provider in PROVIDERS
        ],
        col("item.UserData.LastPlayedDate").alias("last_played_date"),
        get_field("UserData.PlayedPercentage", 0.0).alias("played_percentage"),
        get_field("UserData.PlaybackPositionTicks", 0).alias("playback_position_ticks"),
        get_field("UserData.IsFavorite", False).alias("is_favorite"),
        get_field("UserData.PlayCount", 0).alias("play_count"),
        get_field("UserData.Played", False).alias("played"),
    )


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and explode their items; a corrupt page yields one row, ``item_no`` -1."""
    corrupt = col("corrupt")
    valid_items = when(~corrupt, col("items")).alias("items")
    return (
        decode_pages(pages)
        .select(*PAGE_KEY, "corrupt", valid_items)
        .dropDuplicates(PAGE_KEY)
        .select(
            *PAGE_KEY, "corrupt", posexplode_outer("items").alias("item_no", "item")
        )
        .where(corrupt | col("item_no").isNotNull())
        .withColumn("fields", when(~corrupt, struct(*item_fields())))
        .select(
            *PAGE_KEY,
            coalesce("item_no", lit(-1)).alias("item_no"),
            "corrupt",
            "fields.*",
        )
    )
