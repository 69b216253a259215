"""Last-writer-wins reconciliation: find stale copies and compute their updates.

A copy's *source* is the most recently played copy of its title on another server, with ties broken
by lowest server and then lowest local id. A copy is stale if its source is strictly newer. Copies
on the same server never update each other.

Titles can be heavily skewed: all movies without an id, name or runtime share one key. Titles are
therefore aggregated and joined back instead of applying a window over all copies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    max_by,
    row_number,
    struct,
    when,
)

from instep.functions.identity import match_key
from instep.model import COPY_KEY, PLAYBACK_COLUMNS, TITLE_KEY
from instep.scaling.grouping import get_latest_per_key, skew_join


def with_match_key(library: DataFrame) -> DataFrame:
    """Add the ``match_key`` column to the library."""
    return library.withColumn("match_key", match_key())


def is_played() -> Column:
    """Return a predicate for copies that have a play to propagate."""
    return col("watched_date") > 0


def _source_candidate(carry: Sequence[str] = ()) -> Column:
    """Pack a copy's source values into a struct that sorts the best candidate first."""
    age = bitwise_not("watched_date").alias("age")
    return struct(age, "server", "local_id", *PLAYBACK_COLUMNS, *carry)


def get_top_sources(
    copies: DataFrame, title_key: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return each title's ``best`` source and its ``runner_up``, the best on any other server.

    A title never needs more than these two sources. Spark also applies the top-2 limit before the
    shuffle, so window partitions stay small even for titles on many servers.
    """
    best_per_server = copies.groupBy(*title_key, "server").agg(
        F.min(_source_candidate(carry)).alias("offer")
    )
    rank = row_number().over(
        Window.partitionBy(*title_key).orderBy("offer.age", "server")
    )
    return (
        best_per_server.withColumn("place", rank)
        .where(col("place") <= 2)
        .groupBy(*title_key)
        .agg(
            F.min("offer").alias("best"),
            F.min(when(col("place") == 2, col("offer"))).alias("runner_up"),
        )
    )


def best_remote_source(best: Column, runner_up: Column) -> Column:
    """Return ``best`` if it is on a different server from the copy, otherwise ``runner_up``."""
    return when(best["server"] != col("server"), best).otherwise(runner_up)


def with_sources(
    library: DataFrame, carry: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Add a ``source`` struct to each copy, null if the copy is up to date.

    The struct holds the source's server, local id, playback values and ``carry`` columns.
    ``within`` lists extra grouping columns; each group is reconciled independently.
    """
    title_key = [*TITLE_KEY, *within]
    copies = with_match_key(library)
    candidate = best_remote_source(col("best"), col("runner_up"))
    return (
        skew_join(
            copies,
            get_top_sources(copies.where(is_played()), title_key, carry),
            title_key,
            "left",
        )
        .withColumn(
            "source", when(candidate["watched_date"] > col("watched_date"), candidate)
        )
        .drop("best", "runner_up")
    )


def find_stale_copies(
    library: DataFrame, carry: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``with_sources`` that need an update."""
    return with_sources(library, carry, within).where(col("source").isNotNull())


def update_columns(carry: Sequence[str] = ()) -> list[Column | str]:
    """Return the columns that project a copy and its ``source`` to an update row."""
    source_columns = [f"source.{name}" for name in (*carry, *PLAYBACK_COLUMNS)]
    return [*COPY_KEY, col("source.server").alias("source_server"), *source_columns]


def plan_updates(
    library: DataFrame, carry: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Return the updates for all servers: each stale copy's key with its source's values."""
    return find_stale_copies(library, carry, within).select(
        *within, *update_columns(carry)
    )


def get_target_copies(library: DataFrame, target: str) -> DataFrame:
    """Return all copies, played or not, on each household's ``target`` server, with match keys."""
    return with_match_key(library.where(col("server") == target))


def get_remote_plays(library: DataFrame, target: str) -> DataFrame:
    """Return the played copies on servers other than ``target``, with match keys."""
    return with_match_key(library.where((col("server") != target) & is_played()))


def plan_updates_for(
    library: DataFrame, target: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute ``plan_updates`` for one target server, which needs only one source per title."""
    best = F.min(_source_candidate(carry)).alias("source")
    best_sources = get_remote_plays(library, target).groupBy(*TITLE_KEY).agg(best)
    return (
        skew_join(get_target_copies(library, target), best_sources, TITLE_KEY)
        .where(col("source.watched_date") > col("watched_date"))
        .select(*update_columns(carry))
    )


def get_latest_remote_dates(library: DataFrame, target: str) -> DataFrame:
    """Return each title's latest ``watched_date`` outside ``target`` and its ``tied`` copy count."""
    plays_by_date = get_remote_plays(library, target).groupBy(
        *TITLE_KEY, "watched_date"
    )
    return get_latest_per_key(
        plays_by_date.agg(count("*").alias("tied")), TITLE_KEY, ["watched_date"]
    )


def get_latest_remote_copies(library: DataFrame, target: str) -> DataFrame:
    """Return each title's most recently played copies outside ``target``, including ties."""
    latest_dates = get_latest_remote_dates(library, target)
    return skew_join(
        get_remote_plays(library, target), latest_dates, [*TITLE_KEY, "watched_date"]
    ).select(*COPY_KEY, "match_key", *PLAYBACK_COLUMNS, "tied")


def get_latest_copy_per_title(library: DataFrame) -> DataFrame:
    """Return the latest copy of each played title, with the title's copy and server counts."""
    carry = ["name", "series_name"]
    by_date = [*TITLE_KEY, "watched_date"]
    by_server = [*TITLE_KEY, "server"]
    partial_aggregates = (
        with_match_key(library)
        .withColumn("offer", when(is_played(), _source_candidate(carry)))
        .groupingSets([by_date, by_server], *TITLE_KEY, "watched_date", "server")
        .agg(F.min("offer").alias("offer"), count("*").alias("copies"))
    )
    return (
        partial_aggregates.groupBy(*TITLE_KEY)
        .agg(
            F.min("offer").alias("winner"),
            F.sum(when(col("server").isNotNull(), col("copies"))).alias("copies"),
            count("server").alias("servers"),
            max_by("copies", "watched_date").alias("newest_copies"),
        )
        .where(col("winner").isNotNull())
        .select(
            *TITLE_KEY,
            *[
                f"winner.{name}"
                for name in ("server", "local_id", *carry, *PLAYBACK_COLUMNS)
            ],
            "copies",
            "servers",
            "newest_copies",
        )
    )


def converged_copies(library: DataFrame) -> DataFrame:
    """Return the final state of each copy that changes when updates are applied to convergence.

    Convergence takes at most two passes, so the result is computed directly. The first pass
    propagates the best source to all other servers, and the runner-up to older copies on the best
    source's server. If both sources have the same play date, those copies are then final;
    otherwise they receive the best source's values in the second pass.
    """
    copies = with_match_key(library)
    top_sources = get_top_sources(copies, TITLE_KEY).where(
        col("runner_up").isNotNull() & (col("best.watched_date") > 0)
    )
    copy_date, best_date, runner_up_date = (
        col(f"{prefix}watched_date") for prefix in ("", "best.", "runner_up.")
    )
    is_on_best_server = col("server") == col("best.server")
    needs_second_pass = is_on_best_server & (runner_up_date < best_date)
    final_state = when(
        is_on_best_server & (runner_up_date == best_date), col("runner_up")
    ).otherwise(col("best"))
    is_updated_twice = (
        needs_second_pass & (runner_up_date > 0) & (runner_up_date > copy_date)
    )
    return (
        skew_join(copies, top_sources, TITLE_KEY)
        .where(copy_date < best_date)
        .withColumn("final", final_state)
        .select(
            *COPY_KEY,
            copy_date.alias("old_watched_date"),
            *[f"final.{name}" for name in PLAYBACK_COLUMNS],
            when(is_updated_twice, 2).otherwise(1).alias("times_updated"),
            when(needs_second_pass, 2).otherwise(1).alias("last_round"),
        )
    )
