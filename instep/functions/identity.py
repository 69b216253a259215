"""Match keys that identify the same title across servers with different item IDs."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    substring,
    when,
)

from instep.model import EPISODE


def clean_provider_id(text: Column) -> Column:
    """Extract the numeric provider ID, e.g. 133093 from ``tt0133093``; null if missing or 0.

    Non-ASCII digits are kept so that the cast yields null: stripping them would give a wrong ID.
    """
    digits = regexp_replace(text, r"[^\p{Nd}-]+", "")
    return nullif(digits.try_cast("long"), lit(0))


def provider_key(provider: str) -> Column:
    """Build a library row's provider key, e.g. ``imdb_133093``; null if the ID is missing."""
    return concat(lit(f"{provider}_"), col(f"{provider}_id").cast("string"))


@cache
def match_key() -> Column:
    """Build a match key from the first available of IMDb, TMDb, TVDB (episodes only) ID or name.

    The name-based fallback also includes the runtime and, for episodes, the series and season.
    """
    is_episode = col("item_type") == EPISODE
    series_season = when(is_episode, concat_ws("_", "series_name", "season_name"))
    return coalesce(
        provider_key("imdb"),
        provider_key("tmdb"),
        when(is_episode, provider_key("tvdb")),
        concat_ws(
            "_", lit("name"), "name", series_season, col("runtime").cast("string")
        ),
    )


def key_tier(key: Column | str = "match_key") -> Column:
    """Return the source of a match key: ``imdb``, ``tmdb``, ``tvdb`` or ``name``."""
    return substring(key, 1, 4)
