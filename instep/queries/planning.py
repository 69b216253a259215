"""Planning queries: stale copies, their planned updates and the impact of applying them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from instep.model import COPY_KEY, EPISODE, HOUSEHOLD_KEY, MOVIE, PLAYBACK_COLUMNS
from instep.operators import reconcile
from instep.operators.normalize import get_latest_reports, normalize_reports
from instep.operators.replan import diff_updates
from instep.operators.requests import user_data_requests
from instep.queries import read
from instep.reports.backlog import (
    count_overwrites,
    count_pending_per_scope,
    summarize_series_progress,
)
from instep.sources.users import resolve_accounts

# Default server for single-target queries.
MAIN = "main"


def _read_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "stored_copies")


def _plan_target_updates(
    library: DataFrame, target: str, item_type: str, name_cols: list[str]
) -> DataFrame:
    copies = library.where(col("item_type") == item_type)
    updates = reconcile.plan_updates_for(copies, target, carry=name_cols)
    return updates.select(*HOUSEHOLD_KEY, "local_id", *name_cols, *PLAYBACK_COLUMNS)


def plan_all_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stale copies on all servers with their source and new values."""
    return reconcile.plan_updates(
        _read_library(spark, data_dir), carry=["name", "series_name"]
    )


def plan_movie_updates(
    spark: SparkSession, data_dir: str, target: str = MAIN
) -> DataFrame:
    """Plan the movie updates for each household's ``target`` server."""
    return _plan_target_updates(_read_library(spark, data_dir), target, MOVIE, ["name"])


def plan_episode_updates(
    spark: SparkSession, data_dir: str, target: str = MAIN
) -> DataFrame:
    """Plan the episode updates for each household's ``target`` server."""
    return _plan_target_updates(
        _read_library(spark, data_dir), target, EPISODE, ["name", "series_name"]
    )


def stale_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stale copy with its exact source copy, to explain the planned update."""
    source_fields = ("server", "local_id", "watched_date")
    source_cols = [
        col(f"source.{name}").alias(f"source_{name}") for name in source_fields
    ]
    stale = reconcile.find_stale_copies(_read_library(spark, data_dir))
    return stale.select(*COPY_KEY, "match_key", "watched_date", *source_cols)


def target_rows(spark: SparkSession, data_dir: str, target: str = MAIN) -> DataFrame:
    """Return a plan's target side: the match key and playback state of each copy on ``target``."""
    copies = reconcile.get_target_copies(_read_library(spark, data_dir), target)
    return copies.select(*COPY_KEY, "match_key", *PLAYBACK_COLUMNS)


def remote_watched(spark: SparkSession, data_dir: str, target: str = MAIN) -> DataFrame:
    """Return a plan's source side: the match key and playback state of each played remote copy."""
    copies = reconcile.get_remote_plays(_read_library(spark, data_dir), target)
    return copies.select(*COPY_KEY, "match_key", *PLAYBACK_COLUMNS)


def latest_remote_date(
    spark: SparkSession, data_dir: str, target: str = MAIN
) -> DataFrame:
    """Return each title's latest play date on any server other than ``target``."""
    return reconcile.get_latest_remote_dates(_read_library(spark, data_dir), target)


def latest_candidates(
    spark: SparkSession, data_dir: str, target: str = MAIN
) -> DataFrame:
    """Return all copies with a title's latest remote play; tie-breaking is only a convention."""
    return reconcile.get_latest_remote_copies(_read_library(spark, data_dir), target)


def pick_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's merged history: the latest state of every played title."""
    return reconcile.get_latest_copy_per_title(_read_library(spark, data_dir))


def converge_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of each stale copy once all servers have converged."""
    return reconcile.converged_copies(_read_library(spark, data_dir))


def update_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request path and body for each update whose server has a resolved user."""
    accounts = resolve_accounts(read(spark, data_dir, "media_servers"))
    requests = user_data_requests(
        reconcile.plan_updates(_read_library(spark, data_dir)), accounts
    )
    return requests.dropna(subset="user_id").select(
        *COPY_KEY, "url_path", "last_played_date", "body"
    )


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned updates that the item feed adds, resolves or changes."""
    latest_reports = get_latest_reports(
        normalize_reports(read(spark, data_dir, "item_feed"))
    )
    return diff_updates(_read_library(spark, data_dir), latest_reports)


def plan_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first plays, favourites and resume positions that a sync would set, per scope."""
    return count_overwrites(_read_library(spark, data_dir))


def pending_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending updates for every configured scope."""
    return count_pending_per_scope(
        _read_library(spark, data_dir), read(spark, data_dir, "media_servers")
    )


def series_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the played episodes before and after a sync, per server and series."""
    return summarize_series_progress(_read_library(spark, data_dir))
