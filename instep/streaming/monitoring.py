"""Incrementally maintains dashboard and alerting tables from the request and delivery streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when, window

from instep.files import materialize
from instep.functions.histograms import BUCKETS, latency_histogram
from instep.functions.web import is_success_status
from instep.model import COPY_KEY
from instep.plans.store import Store
from instep.reports.deliveries import attempt_order
from instep.reports.traffic import has_response
from instep.scaling.grouping import skew_join, semi_join
from instep.session import run_concurrently
from instep.sinks.logs import Table
from instep.sources.tables import COPY_FIELDS
from instep.streaming.job import StreamJob

HOURLY_REQUESTS = Table(
    "hourly_requests",
    f"""hour_start TIMESTAMP, http_method STRING, requests BIGINT, errors BIGINT,
    {", ".join(f"{bucket} BIGINT" for bucket in BUCKETS)}, observed BIGINT, sum_seconds DOUBLE""",
    key=["hour_start", "http_method"],
)
RECENT_ATTEMPTS = Table(
    "recent_attempts",
    f"{COPY_FIELDS}, delivery_id BIGINT, sent_at TIMESTAMP, watched_date BIGINT, status_code INT",
    key=["household_id", "delivery_id"],
    bucket_by="household_id",
)
FAILING_COPIES = Table(
    "failing_copies",
    f"""{COPY_FIELDS}, delivery_id BIGINT, watched_date BIGINT, status_code INT, failures BIGINT,
    failing_since TIMESTAMP""",
    key=COPY_KEY,
    bucket_by="household_id",
)


class RequestMetricsStream(StreamJob):
    """Maintains ``hourly``: request and error counts and a latency histogram per UTC hour and method.

    There is no watermark: late requests always count, so Spark keeps every request ID in state.
    """

    output_mode = "update"

    def __init__(self, store: Store):
        super().__init__(store)
        self.hourly = store.keyed(HOURLY_REQUESTS)

    def source(self, files_per_batch: int | None) -> DataFrame:
        latency_seconds = when(has_response(), col("duration_s")).alias("seconds")
        requests = self.inputs.stream("request_log", files_per_batch).select(
            "request_id", "ts", "http_method", "error_kind", latency_seconds
        )
        return (
            requests.dropDuplicates(["request_id", "ts"])
            .groupBy(window("ts", "1 hour"), "http_method")
            .agg(
                count("*").alias("requests"),
                count("error_kind").alias("errors"),
                *latency_histogram(col("seconds")),
            )
            .withColumn("hour_start", col("window.start"))
        )

    def apply(self, batch: DataFrame, step: int) -> None:
        self.hourly.merge(step, batch)


class FailedWritesStream(StreamJob):
    """Maintains ``failing``: the copies whose latest write failed and when their failures began.

    Attempts can arrive out of order, so ``attempts`` retains each copy's last success and all
    subsequent failures. Earlier attempts can no longer affect the result.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.attempts = store.keyed(RECENT_ATTEMPTS)
        self.failing = store.keyed(FAILING_COPIES)

    def source(self, files_per_batch: int | None) -> DataFrame:
        deliveries = self.inputs.stream("deliveries", files_per_batch)
        return deliveries.select(
            *COPY_KEY, "delivery_id", "sent_at", "watched_date", "status_code"
        )

    def apply(self, batch: DataFrame, step: int) -> None:
        stored_attempts = materialize(
            semi_join(self.attempts.read(before=step, of=batch), batch, COPY_KEY)
        )
        attempts = stored_attempts.unionByName(batch)
        max_attempt_order = F.max(attempt_order()).alias("last")
        last_successes = (
            attempts.where(is_success_status())
            .groupBy(*COPY_KEY)
            .agg(max_attempt_order)
        )
        recent_attempts = materialize(
            skew_join(attempts, last_successes, COPY_KEY, "left")
            .where(col("last").isNull() | (attempt_order() >= col("last")))
            .drop("last")
            .distinct()
        )
        latest_attempt = max_by(
            struct("delivery_id", "watched_date", "status_code"), attempt_order()
        )
        failing = (
            recent_attempts.where(~is_success_status())
            .groupBy(*COPY_KEY)
            .agg(
                latest_attempt.alias("latest"),
                count("*").alias("failures"),
                F.min("sent_at").alias("failing_since"),
            )
            .select(*COPY_KEY, "latest.*", "failures", "failing_since")
        )
        previously_failing = semi_join(
            self.failing.read(before=step, of=batch), batch, COPY_KEY
        )
        run_concurrently(
            self.spark,
            lambda: self.attempts.merge(step, recent_attempts, deletes=stored_attempts),
            lambda: self.failing.merge(step, failing, deletes=previously_failing),
        )
