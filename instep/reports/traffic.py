"""Reports on counts, latencies and outages for server requests and store operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    percentile_approx,
    struct,
    unix_seconds,
    when,
)

from instep.functions.histograms import latency_histogram
from instep.functions.times import utc_date
from instep.functions.web import endpoint, has_api_key, path_label, without_api_keys
from instep.model import HOUSEHOLD_KEY, SERVER_KEY
from instep.scaling.sequences import Sequences

QUANTILES = {"p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def has_response() -> Column:
    """Return whether a logged request has a response and a duration, regardless of status."""
    return col("status_code").isNotNull() & col("duration_s").isNotNull()


def count_requests(requests: DataFrame) -> DataFrame:
    """Count each household's ``total`` requests, and its ``errors`` by kind and path."""
    is_error = col("error_kind").isNotNull()
    metrics = when(is_error, lit(["total", "errors"])).otherwise(lit(["total"]))
    url_path = when(is_error, path_label()).alias("url_path")
    labels = [
        when(col("metric") == "errors", col(name)).otherwise("").alias(name)
        for name in ("error_kind", "url_path")
    ]
    return (
        requests.select("request_id", *HOUSEHOLD_KEY, "error_kind", url_path)
        .distinct()
        .withColumn("metric", explode(metrics))
        .groupBy(*HOUSEHOLD_KEY, "metric", *labels)
        .agg(count("*").alias("requests"))
    )


def compute_request_latencies(requests: DataFrame) -> DataFrame:
    """Compute a latency histogram per household, path and status for requests with a response."""
    url_path = path_label().alias("url_path")
    return (
        requests.where(has_response())
        .select("request_id", *HOUSEHOLD_KEY, url_path, "status_code", "duration_s")
        .distinct()
        .groupBy(*HOUSEHOLD_KEY, "url_path", "status_code")
        .agg(*latency_histogram(col("duration_s")))
    )


def compute_operation_latencies(operations: DataFrame) -> DataFrame:
    """Count ``errors`` and build a success latency histogram per household and store operation."""
    is_success = col("ok")
    return (
        operations.select(
            "operation_id", *HOUSEHOLD_KEY, "operation_name", "duration_s", "ok"
        )
        .distinct()
        .groupBy(*HOUSEHOLD_KEY, "operation_name")
        .agg(
            count_if(~is_success).alias("errors"),
            *latency_histogram(when(is_success, col("duration_s"))),
        )
    )


def estimate_daily_latency_quantiles(
    requests: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate the ``QUANTILES`` of response time in seconds, per UTC day and HTTP method."""
    day = utc_date(unix_seconds("ts")).alias("request_day")
    approx_quantiles = percentile_approx(
        "duration_s", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        requests.where(has_response())
        .select("request_id", day, "http_method", "duration_s")
        .distinct()
        .groupBy("request_day", "http_method")
        .agg(count("*").alias("observed"), approx_quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def find_outages(requests: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive failed requests per server, with their recovery times.

    This is a gaps-and-islands query: a run of failures and the success that ends it have the same
    number of prior successes, which serves as the grouping key.
    """
    is_success = col("ok")
    outcomes = requests.select(
        *SERVER_KEY, "ts", "request_id", isnull("error_kind").alias("ok")
    )
    ordered_outcomes = Sequences.of(outcomes, SERVER_KEY, ["ts", "request_id"])
    return (
        ordered_outcomes.with_running_sum("successes", is_success.cast("int"))
        .rows.groupBy(
            *SERVER_KEY, (col("successes") - is_success.cast("int")).alias("run")
        )
        .agg(
            F.min(struct("ts", "request_id")).alias("first"),
            F.max(when(~is_success, col("ts"))).alias("last_failed_at"),
            count_if(~is_success).alias("failures"),
            F.max(when(is_success, col("ts"))).alias("recovered_at"),
        )
        .where(col("failures") >= min_failures)
        .select(
            col("first.request_id").alias("first_request_id"),
            *SERVER_KEY,
            col("first.ts").alias("began_at"),
            "last_failed_at",
            "failures",
            "recovered_at",
        )
    )


def redact_requests(requests: DataFrame) -> DataFrame:
    """Replace ``url`` with redacted ``safe_url``, ``had_key`` and ``endpoint``, and deduplicate."""
    url = col("url")
    return (
        requests.withColumn("safe_url", without_api_keys(url))
        .withColumns({"had_key": has_api_key(url), "endpoint": endpoint(url)})
        .drop("url")
        .distinct()
    )
