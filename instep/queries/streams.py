"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from instep.client import dry_run
from instep.model import SCOPE_KEY
from instep.queries import create_temp_store
from instep.streaming.assembly import PageAssemblyStream
from instep.streaming.library import LibraryStream, PendingUpdatesStream
from instep.streaming.monitoring import FailedWritesStream, RequestMetricsStream
from instep.streaming.outbox import OutboxDeliveryStream, TriggeredSyncStream
from instep.streaming.sync import SyncStream
from instep.streaming.triggers import BurstStream, ThrottleStream


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync incoming fetches; return each scope's cycle, copy and update totals and final cursor."""
    return (
        SyncStream(create_temp_store(spark, data_dir), dry_run).drain().scope_totals()
    )


def stream_triggered_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync on webhook calls and return the updates planned in each household's latest cycle."""
    return (
        TriggeredSyncStream(create_temp_store(spark, data_dir)).drain().latest_updates()
    )


def stream_deliver_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver webhook-triggered updates and return each copy's latest update and its outcome."""
    return (
        OutboxDeliveryStream(create_temp_store(spark, data_dir), dry_run)
        .drain()
        .last_deliveries()
    )


def stream_throttle_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each POST was accepted or throttled by its household's cooldown."""
    job = ThrottleStream(create_temp_store(spark, data_dir)).drain()
    return job.decisions.read().select("call_id", "household_id", "ts", "accepted")


def stream_trigger_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each household's webhook calls into bursts."""
    return BurstStream(create_temp_store(spark, data_dir)).drain().bursts.read()


def stream_upsert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the report stream into the library and return each copy with its current report."""
    job = LibraryStream(create_temp_store(spark, data_dir)).drain()
    return job.library.table.read().drop("received_at")


def stream_pending_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copies that are still stale after processing the report stream."""
    return (
        PendingUpdatesStream(create_temp_store(spark, data_dir)).drain().pending.read()
    )


def stream_page_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches emitted once all their pages arrived, with their completion time."""
    completed = (
        PageAssemblyStream(create_temp_store(spark, data_dir)).drain().released()
    )
    return completed.select(
        "fetch_id", *SCOPE_KEY, "cycle_no", "pages_read", "items_kept", "ready_at"
    )


def stream_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, errors and latencies by hour across all households."""
    return (
        RequestMetricsStream(create_temp_store(spark, data_dir)).drain().hourly.read()
    )


def stream_failed_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copies whose latest write failed."""
    return FailedWritesStream(create_temp_store(spark, data_dir)).drain().failing.read()
