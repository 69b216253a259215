"""Export the service's counters, gauges and histograms as a table of samples per household."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from instep.functions.histograms import BUCKETS
from instep.model import HOUSEHOLD_KEY
from instep.reports.traffic import (
    compute_operation_latencies,
    compute_request_latencies,
    count_requests,
)
from instep.scaling.grouping import union_by_name

SAMPLE_KEY = [*HOUSEHOLD_KEY, "metric", "label_a", "label_b", "le"]


def _gauge(
    metric: str, value_col: str, labels: Sequence[str] = (), le: str = ""
) -> Column:
    label_values = [col(label).cast("string") for label in labels] + [lit("")] * 2
    return struct(
        lit(metric).alias("metric"),
        label_values[0].alias("label_a"),
        label_values[1].alias("label_b"),
        lit(le).alias("le"),
        col(value_col).cast("double").alias("value"),
    )


def _counter(metric: str, value_col: str, labels: Sequence[str] = ()) -> Column:
    """Build a counter sample if the count is positive; otherwise return null."""
    return when(col(value_col) > 0, _gauge(metric, value_col, labels))


def _histogram(metric: str, labels: Sequence[str]) -> list[Column]:
    bounds = {name: str(bound) for name, bound in BUCKETS.items()} | {
        "observed": "+Inf"
    }
    samples = [
        _gauge(f"{metric}_sum", "sum_seconds", labels),
        _gauge(f"{metric}_count", "observed", labels),
        *[_gauge(f"{metric}_bucket", name, labels, le) for name, le in bounds.items()],
    ]
    return [when(col("observed") > 0, sample) for sample in samples]


def _explode_samples(report: DataFrame, *samples: Column) -> DataFrame:
    return report.select(*HOUSEHOLD_KEY, inline(array(*samples))).dropna(
        subset="metric"
    )


def build_trigger_samples(trigger_counts: DataFrame) -> DataFrame:
    """Convert the output of ``count_triggers`` to rows of ``SAMPLE_KEY`` and ``value``."""
    samples_per_source = _explode_samples(
        trigger_counts,
        _counter("events_requests_total", "received", ["event_source"]),
        _counter("events_request_errors_total", "rejected", ["event_source"]),
        _counter("events_cooldown_phases_total", "cooldowns"),
    )
    return samples_per_source.groupBy(*SAMPLE_KEY).agg(F.sum("value").alias("value"))


def build_metric_samples(
    *,
    inventory: DataFrame,
    pending: DataFrame,
    requests: DataFrame,
    operations: DataFrame,
) -> DataFrame:
    """Build metric samples as rows of ``SAMPLE_KEY`` and ``value``.

    ``inventory`` and ``pending`` are per-scope reports; ``requests`` and ``operations`` are logs.
    """
    scope_labels = ["server", "type_label"]
    operation_labels = ["operation_name"]
    request_counter = when(
        col("metric") == "total", _counter("requests_total", "requests")
    ).otherwise(
        _counter("requests_errors_total", "requests", ["error_kind", "url_path"])
    )
    return union_by_name(
        [
            _explode_samples(
                inventory,
                _gauge("media_items_total", "item_count", scope_labels),
                _gauge(
                    "media_items_fetched_timestamp_seconds", "fetched_at", scope_labels
                ),
            ),
            _explode_samples(
                pending,
                _gauge("media_items_updated_userdata_total", "pending", scope_labels),
            ),
            _explode_samples(count_requests(requests), request_counter),
            _explode_samples(
                compute_request_latencies(requests),
                *_histogram("requests_time_total", ["url_path", "status_code"]),
            ),
            _explode_samples(
                compute_operation_latencies(operations),
                _counter("database_query_errors_total", "errors", operation_labels),
                *_histogram("database_queries_time_total", operation_labels),
            ),
        ]
    )
