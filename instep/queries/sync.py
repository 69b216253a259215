"""Queries that run the sync end to end, or only its ingestion or delivery phase."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from instep.client import dry_run
from instep.model import COPY_KEY, PLAYBACK_COLUMNS, UPDATE_COLUMNS
from instep.operators.cursors import with_cursor
from instep.operators.library import Prune
from instep.plans.delivery import mark_unplayed_as_played, push_pending
from instep.plans.ingest import ingest_fetches
from instep.plans.store import Store
from instep.plans.sync import SyncOptions, run_all_cycles, run_first_cycles
from instep.queries import create_temp_store


def _with_next_cursor(outcomes: DataFrame, store: Store) -> DataFrame:
    return with_cursor(outcomes, store.cursors.read()).withColumnRenamed(
        "last_sync", "next_cursor"
    )


def sync_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each household's first cycle and return the sent updates with their scope's new cursor."""
    job = run_first_cycles(create_temp_store(spark, data_dir), dry_run)
    return _with_next_cursor(
        job.outcomes.read().select(*UPDATE_COLUMNS, "ok"), job.store
    )


def sync_cycles(
    spark: SparkSession, data_dir: str, prune: Prune = Prune.AFTER_FULL
) -> DataFrame:
    """Run all landed cycles and return the updates sent in each."""
    job = run_all_cycles(
        create_temp_store(spark, data_dir), dry_run, SyncOptions(prune=prune)
    )
    return job.outcomes.read().select("cycle_no", *UPDATE_COLUMNS, "ok")


def sync_cycles_prune_always(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sync_cycles`` with pruning after both full and delta fetches."""
    return sync_cycles(spark, data_dir, Prune.ALWAYS)


def refresh_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the library after applying the upserts and pruning of all landed fetches."""
    return ingest_fetches(create_temp_store(spark, data_dir))


def push_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the stored library's pending updates; return each outcome and its scope's new cursor."""
    store = create_temp_store(spark, data_dir)
    outcomes = push_pending(store, dry_run, run_time=datetime.now(UTC))
    return _with_next_cursor(
        outcomes.select(*COPY_KEY, *PLAYBACK_COLUMNS, "outcome", "status_code"), store
    )


def write_mark_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark titles as played on servers that never played them and return each request's outcome."""
    return mark_unplayed_as_played(create_temp_store(spark, data_dir), dry_run)
