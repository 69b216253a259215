"""Service health queries: metrics, requests, deliveries and the audit trail."""

from pyspark.sql import DataFrame, SparkSession

from instep.operators.cursors import summarize_deliveries
from instep.plans.publish import publish_metrics, publish_request_log
from instep.queries import read, create_temp_store
from instep.reports import deliveries, traffic


def export_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all service counters, gauges and histograms per household."""
    return publish_metrics(create_temp_store(spark, data_dir))


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each household's requests, and its errors by kind and path."""
    return traffic.count_requests(read(spark, data_dir, "request_log"))


def request_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of response latency by household, path and status."""
    return traffic.compute_request_latencies(read(spark, data_dir, "request_log"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency quantiles across all households, which fixed buckets can't provide."""
    return traffic.estimate_daily_latency_quantiles(
        read(spark, data_dir, "request_log")
    )


def operation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error count and latency histogram of each store operation."""
    return traffic.compute_operation_latencies(read(spark, data_dir, "operation_log"))


def server_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a server failed three or more consecutive requests."""
    return traffic.find_outages(read(spark, data_dir, "request_log"))


def redact_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's endpoint and its URL with the API key redacted."""
    published = publish_request_log(create_temp_store(spark, data_dir))
    return published.select("request_id", "safe_url", "had_key", "endpoint")


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the write count, failure count and earliest play per cycle and scope."""
    return summarize_deliveries(read(spark, data_dir, "deliveries"))


def delivery_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's attempt count and whether it was eventually delivered."""
    return deliveries.summarize_update_attempts(read(spark, data_dir, "deliveries"))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the audit log against deliveries for missing, duplicate and orphaned rows per scope."""
    audit_log = read(spark, data_dir, "audit_log")
    return deliveries.find_audit_gaps(read(spark, data_dir, "deliveries"), audit_log)


def write_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each copy's latest audited write is reflected in the library."""
    audit_log = read(spark, data_dir, "audit_log")
    return deliveries.verify_writes(audit_log, read(spark, data_dir, "stored_copies"))


def trace_audited_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each audited write to the title it changed and the copy where the play originated."""
    audit_log = read(spark, data_dir, "audit_log")
    return deliveries.trace_writes(audit_log, read(spark, data_dir, "stored_copies"))


def propagation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the time plays take to propagate to each server."""
    return deliveries.compute_lag_percentiles(read(spark, data_dir, "audit_log"))
