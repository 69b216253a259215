"""Normalize items reported by servers to the library schema."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_seconds, when

from instep.functions.identity import clean_provider_id
from instep.functions.times import parse_instant, to_watched_date
from instep.model import COPY_KEY, EPISODE, ITEM_TYPES, LIBRARY_COLUMNS, SCOPE_KEY
from instep.scaling.grouping import get_latest_per_key
from instep.sources.paging import ARRIVAL_ORDER

# The order in which a copy's reports are applied.
REPORT_ORDER = ["received_at", "arrival_id"]


@cache
def _library_value_columns(seen_at: str) -> tuple[Column, ...]:
    """Return expressions that derive the library's non-key columns from a flattened item."""
    is_episode = col("item_type") == EPISODE
    empty, zero = lit(""), lit(0)
    return (
        coalesce("name", empty).alias("name"),
        coalesce(when(is_episode, col("series_name")), empty).alias("series_name"),
        coalesce(when(is_episode, col("season_name")), empty).alias("season_name"),
        clean_provider_id(col("imdb")).alias("imdb_id"),
        clean_provider_id(col("tmdb")).alias("tmdb_id"),
        clean_provider_id(when(is_episode, col("tvdb"))).alias("tvdb_id"),
        coalesce("runtime", zero).alias("runtime"),
        to_watched_date(col("played_at")).alias("watched_date"),
        coalesce("played_percentage", zero).alias("watched_progress"),
        coalesce("playback_position_ticks", zero).alias("watched_position_ticks"),
        coalesce("is_favorite", lit(False)).alias("is_favorite"),
        unix_seconds(seen_at).alias("last_seen"),
    )


@cache
def _parse_last_played_date() -> Column:
    return parse_instant(col("last_played_date"))


def normalize_fetched(items: DataFrame) -> DataFrame:
    """Convert the items of a ``Scan`` to library rows, keeping their fetch id and arrival order."""
    return items.select(
        "fetch_id", *ARRIVAL_ORDER, *COPY_KEY, *_library_value_columns("started_at")
    )


def normalize_reports(feed: DataFrame) -> DataFrame:
    """Convert a batch or streaming item feed to library rows with the ``REPORT_ORDER`` columns.

    Reports with an unknown type or an unparseable play date get a ``reject_reason`` of
    ``item_type`` or ``date``, and null in all library columns except the copy key.
    """
    is_invalid_date = col("last_played_date").isNotNull() & col("played_at").isNull()
    reject_reason = when(~col("item_type").isin(ITEM_TYPES), "item_type").when(
        is_invalid_date, "date"
    )
    values = when(
        col("reject_reason").isNull(), struct(*_library_value_columns("received_at"))
    )
    local_id = coalesce("local_id", lit("")).alias("local_id")
    return (
        feed.select("*", "provider_ids.*", "user_data.*")
        .withColumn("played_at", _parse_last_played_date())
        .withColumn("reject_reason", reject_reason)
        .withColumn("values", values)
        .select(*REPORT_ORDER, *SCOPE_KEY, local_id, "values.*", "reject_reason")
    )


def filter_accepted_reports(reports: DataFrame) -> DataFrame:
    """Return the normalized reports that passed validation."""
    return reports.where(col("reject_reason").isNull()).select(
        *LIBRARY_COLUMNS, *REPORT_ORDER
    )


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the deduplicated reports that failed validation, with their ``reject_reason``."""
    rejected = reports.where(col("reject_reason").isNotNull())
    return rejected.select(*REPORT_ORDER, *COPY_KEY, "reject_reason").distinct()


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest accepted report for each copy, even if it has an older play date."""
    return get_latest_per_key(filter_accepted_reports(reports), COPY_KEY, REPORT_ORDER)
