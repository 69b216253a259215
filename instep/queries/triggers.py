"""Queries for webhook calls and for the sync cycles triggered by webhooks and timers."""

from pyspark.sql import DataFrame, SparkSession

from instep.operators.schedule import full_cycle_times
from instep.operators.throttle import webhook_answers
from instep.queries import read
from instep.reports.triggers import (
    extract_client_ips,
    find_first_requests,
    find_frequent_callers,
    count_triggers,
)


def _read_webhook_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "webhook_calls")


def throttle_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's response under throttling and the accepted call that began its cooldown."""
    return webhook_answers(_read_webhook_calls(spark, data_dir))


def trigger_client_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client IP address of each webhook call."""
    return extract_client_ips(_read_webhook_calls(spark, data_dir))


def trigger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triggers received, triggers rejected and cooldowns started per household and source."""
    return count_triggers(_read_webhook_calls(spark, data_dir))


def trigger_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay from each accepted call to the household's next server request."""
    return find_first_requests(
        _read_webhook_calls(spark, data_dir), read(spark, data_dir, "request_log")
    )


def daemon_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's full fetch schedule for the week after its start."""
    return full_cycle_times(
        read(spark, data_dir, "households"), _read_webhook_calls(spark, data_dir)
    )


def approx_heavy_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: client IPs that account for roughly 0.5% or more of all calls."""
    return find_frequent_callers(_read_webhook_calls(spark, data_dir))
