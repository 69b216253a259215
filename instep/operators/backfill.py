"""Propose missing IMDb ids using data from all households, so that more copies match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    min_by,
    struct,
)

from instep.model import COPY_KEY
from instep.scaling.grouping import get_latest_per_key, skew_join

# Providers whose ids are used as lookup keys, in priority order.
LOOKUP_PROVIDERS = ["tmdb", "tvdb"]

_LOOKUP_KEY = ["item_type", "via", "number"]


def _lookups(copies: DataFrame) -> DataFrame:
    provider_ids = array(*[f"{provider}_id" for provider in LOOKUP_PROVIDERS])
    exploded_ids = explode(map_from_arrays(lit(LOOKUP_PROVIDERS), provider_ids))
    return copies.select(
        *COPY_KEY, "imdb_id", exploded_ids.alias("via", "number")
    ).dropna(subset="number")


def propose_imdb_ids(library: DataFrame) -> DataFrame:
    """For each copy without an IMDb id, propose the one most households map its other ids to.

    Each household counts once regardless of its number of copies. Ties go to the lowest id.
    """
    has_imdb_id = col("imdb_id").isNotNull()
    votes = (
        _lookups(library.where(has_imdb_id))
        .groupBy(*_LOOKUP_KEY, "imdb_id")
        .agg(count_distinct("household_id").alias("votes"))
    )
    top_candidates = votes.groupBy(*_LOOKUP_KEY).agg(
        min_by("imdb_id", struct(-col("votes"), "imdb_id")).alias("proposed_imdb_id"),
        F.max("votes").alias("votes"),
        count("*").alias("candidates"),
    )
    proposals = skew_join(
        _lookups(library.where(~has_imdb_id)), top_candidates, _LOOKUP_KEY
    ).select(*COPY_KEY, "via", "proposed_imdb_id", "votes", "candidates")
    return get_latest_per_key(
        proposals, COPY_KEY, [-array_position(lit(LOOKUP_PROVIDERS), col("via"))]
    )
