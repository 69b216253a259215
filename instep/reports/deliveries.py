"""Reports on update delivery outcomes, sync lag and audit log accuracy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from instep.files import materialize
from instep.functions.web import is_success_status
from instep.model import COPY_KEY, PLAYBACK_COLUMNS, SCOPE_KEY, SERVER_KEY, TITLE_KEY
from instep.operators.audit import WRITE, successful_writes
from instep.operators.reconcile import (
    is_played,
    get_top_sources,
    best_remote_source,
    with_match_key,
)
from instep.scaling.grouping import (
    get_latest_per_key,
    skew_join,
    union_by_name,
    anti_join,
)
from instep.scaling.sequences import Sequences

LAG_PERCENTILES = (50, 90, 99)


def attempt_order() -> Column:
    """Return the sort key that orders the delivery attempts for a copy."""
    return struct("sent_at", "delivery_id")


def find_audit_gaps(deliveries: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Count writes per scope found in both logs or only one, over the period both logs cover."""
    first_sent = deliveries.agg(unix_seconds(F.min("sent_at"))).scalar()
    last_audited = audit_log.agg(F.max("change_date")).scalar()
    sent_writes = successful_writes(deliveries, keep=["delivery_id"])
    was_sent = col("deliveries") > 0
    audit_count = col("audits")
    return (
        union_by_name(
            [
                sent_writes.select(*WRITE, "delivery_id"),
                audit_log.select(*WRITE, "audit_id"),
            ]
        )
        .where(col("change_date").between(first_sent, last_audited))
        .groupBy(*WRITE)
        .agg(
            count("delivery_id").alias("deliveries"), count("audit_id").alias("audits")
        )
        .groupBy(*SCOPE_KEY)
        .agg(
            count_if(was_sent & (audit_count > 0)).alias("matched"),
            count_if(audit_count == 0).alias("unaudited"),
            count_if(~was_sent).alias("unexplained"),
            count_if(audit_count > 1).alias("audited_twice"),
        )
    )


def verify_writes(audit_log: DataFrame, library: DataFrame) -> DataFrame:
    """Check each copy's latest audited write against the library and count writes of that date."""
    writes_per_date = audit_log.groupBy(*COPY_KEY, "new_watched_date").agg(
        F.max(struct("change_date", "audit_id")).alias("latest"),
        count_distinct("change_date").alias("times_written"),
    )
    stored_date = col("watched_date")
    written_date = col("new_watched_date")
    write_status = (
        when(stored_date.isNull(), "removed")
        .when(stored_date == written_date, "kept")
        .when(stored_date > written_date, "newer")
        .when(col("last_seen") < col("latest.change_date"), "not_refetched")
        .otherwise("reverted")
    )
    return (
        get_latest_per_key(writes_per_date, COPY_KEY, ["latest"])
        .join(library, COPY_KEY, "left")
        .select(
            *COPY_KEY,
            "latest.change_date",
            "new_watched_date",
            "times_written",
            stored_date.alias("stored_watched_date"),
            write_status.alias("verdict"),
        )
    )


def trace_writes(audit_log: DataFrame, library: DataFrame) -> DataFrame:
    """Enrich each audited write with the title it changed and the copy its play originated on.

    An *origin* is a copy of the same title on another server that has the written date but never
    received it as a write. ``origins`` counts them, and the first by server and local id is
    reported. A play may have many origins, so writes are joined only to counts and two candidates
    per play to avoid join fan-out.
    """
    copies = with_match_key(library)
    play_key = [*TITLE_KEY, "watched_date"]
    writes = audit_log.select(
        "audit_id",
        *COPY_KEY,
        "change_date",
        col("new_watched_date").alias("watched_date"),
    )
    origins = anti_join(copies.where(is_played()), writes, [*COPY_KEY, "watched_date"])
    origins = materialize(
        origins.select(*COPY_KEY, "match_key", "name", *PLAYBACK_COLUMNS)
    )
    origins_per_server = origins.groupBy(*play_key, "server").agg(
        count("*").alias("beside")
    )
    origins_per_play = (
        origins.groupBy(*play_key)
        .count()
        .join(get_top_sources(origins, play_key, ["name"]), play_key)
    )

    title_cols = ["name", "series_name", "match_key"]
    writes_with_titles = skew_join(
        writes, copies.select(*COPY_KEY, *title_cols), COPY_KEY, "left"
    )
    writes_with_origins = skew_join(
        writes_with_titles, origins_per_play, play_key, "left"
    )
    origin = best_remote_source(col("best"), col("runner_up"))
    return skew_join(
        writes_with_origins, origins_per_server, [*play_key, "server"], "left"
    ).select(
        *writes.columns[:-1],
        col("watched_date").alias("new_watched_date"),
        *title_cols,
        (zeroifnull("count") - zeroifnull("beside")).alias("origins"),
        *[
            origin[name].alias(f"origin_{name}")
            for name in ("server", "local_id", "name")
        ],
    )


def summarize_update_attempts(deliveries: DataFrame) -> DataFrame:
    """Summarize the attempts and outcome of each update, keyed by copy and play date.

    An undelivered update is ``superseded`` if a newer one was delivered, and ``open`` otherwise.
    """
    update_key = [*COPY_KEY, "watched_date"]
    attempts = deliveries.select(
        *update_key, "sent_at", "delivery_id", "status_code"
    ).distinct()
    updates = attempts.groupBy(*update_key).agg(
        count("*").alias("attempts"),
        F.min("sent_at").alias("first_sent_at"),
        F.min(when(is_success_status(), attempt_order())).alias("success"),
    )
    latest_delivered = (
        deliveries.where(is_success_status())
        .groupBy(*COPY_KEY)
        .agg(F.max("watched_date").alias("arrived"))
    )
    first_success = col("success")
    failures_before_success = (
        skew_join(attempts.where(~is_success_status()), updates, update_key)
        .where(first_success.isNull() | (attempt_order() < first_success))
        .groupBy(*update_key)
        .agg(count("*").alias("failures_before"))
    )
    outcome = (
        when(first_success.isNotNull(), "delivered")
        .when(col("arrived") > col("watched_date"), "superseded")
        .otherwise("open")
    )
    update_stats = updates.join(failures_before_success, update_key, "left").fillna(
        0, "failures_before"
    )
    return skew_join(update_stats, latest_delivered, COPY_KEY, "left").select(
        *update_key,
        "attempts",
        "failures_before",
        "first_sent_at",
        first_success["sent_at"].alias("delivered_at"),
        outcome.alias("outcome"),
    )


def compute_lag_percentiles(audit_log: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles per server of the seconds from play to first write.

    Plays dated after their first write are excluded and counted separately as ``future_dated``.
    """
    lag, play_count = col("lag"), col("at_lag")
    histogram = (
        audit_log.groupBy(*COPY_KEY, "new_watched_date")
        .agg(F.min("change_date").alias("arrival"))
        .groupBy(*SERVER_KEY, (col("arrival") - col("new_watched_date")).alias("lag"))
        .agg(count("*").alias("at_lag"))
    )
    ordered_lags = Sequences.of(histogram, SERVER_KEY, ["lag"])
    valid_count = when(lag >= 0, play_count).otherwise(0)
    totals = ordered_lags.rows.groupBy(*SERVER_KEY).agg(
        F.sum(valid_count).alias("plays")
    )

    def percentile(percent: int) -> Column:
        meets_rank = (lag >= 0) & (col("rank") * 100 >= col("plays") * percent)
        return F.min(when(meets_rank, lag))

    return (
        skew_join(
            ordered_lags.with_running_sum("rank", valid_count).rows, totals, SERVER_KEY
        )
        .groupBy(*SERVER_KEY, "plays")
        .agg(
            F.sum(play_count - valid_count).alias("future_dated"),
            *[
                percentile(percent).alias(f"p{percent}_seconds")
                for percent in LAG_PERCENTILES
            ],
            percentile(100).alias("max_seconds"),
        )
    )
