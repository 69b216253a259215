"""Reports on server fetch results. Each report takes the output of ``evaluate_fetches``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    lower,
    max_by,
    sort_array,
    transform,
    unix_seconds,
    when,
)

from instep.files import materialize
from instep.model import CYCLE_KEY, SCOPE_KEY, SERVER_KEY
from instep.operators.cursors import scopes_of
from instep.scaling.grouping import get_latest_per_key, skew_join
from instep.sources.paging import is_full_fetch, is_successful


def _format_fetch_errors() -> Column:
    """Aggregate failed fetches into a ``server:failure;server:failure`` string sorted by server."""
    failures = collect_list(when(~is_successful(), array("server", "failure")))
    return array_join(
        transform(sort_array(failures), lambda pair: array_join(pair, ":")), ";"
    )


def summarize_cycle_status(results: DataFrame) -> DataFrame:
    """Summarize failed fetches per cycle and item type, and flag whether it can be reconciled.

    A single failure blocks the item type on all servers, because a plan built without one server's
    latest plays could overwrite them.
    """
    cycle_window = Window.partitionBy(*CYCLE_KEY)
    return (
        results.groupBy(*CYCLE_KEY, "item_type")
        .agg(
            count("*").alias("servers"),
            count("failure").alias("failed_servers"),
            _format_fetch_errors().alias("errors"),
        )
        .withColumn("reconcile", col("failed_servers") == 0)
        .withColumn("household_ok", bool_and("reconcile").over(cycle_window))
    )


def get_latest_inventory(results: DataFrame) -> DataFrame:
    """Return the item count and timestamp of each scope's latest successful full fetch."""
    full_fetches = results.where(is_successful() & is_full_fetch())
    item_counts = full_fetches.select(
        *SCOPE_KEY, "cycle_no", "items_kept", "started_at"
    )
    return get_latest_per_key(item_counts, SCOPE_KEY, ["cycle_no"]).select(
        *SERVER_KEY,
        lower("item_type").alias("type_label"),
        col("items_kept").alias("item_count"),
        unix_seconds("started_at").alias("fetched_at"),
    )


def compute_freshness(
    results: DataFrame, servers: DataFrame, library: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return each configured scope's last successful fetch time and its failure count since."""
    results = materialize(results)
    successful_cycle = when(is_successful(), col("cycle_no"))
    last_success = results.groupBy(*SCOPE_KEY).agg(
        F.max(successful_cycle).alias("last_good")
    )
    is_after_last_success = col("last_good").isNull() | (
        col("cycle_no") > col("last_good")
    )
    fetch_stats = (
        skew_join(results, last_success, SCOPE_KEY)
        .groupBy(*SCOPE_KEY)
        .agg(
            max_by("started_at", successful_cycle).alias("last_ok_at"),
            max_by("started_at", when(is_full_fetch(), successful_cycle)).alias(
                "last_full_at"
            ),
            count_if(is_after_last_success).alias("failures_since"),
        )
    )
    last_seen = library.groupBy(*SCOPE_KEY).agg(F.max("last_seen").alias("last_seen"))
    return (
        scopes_of(servers)
        .join(fetch_stats, SCOPE_KEY, "left")
        .join(last_seen, SCOPE_KEY, "left")
        .join(cursors, SCOPE_KEY, "left")
        .fillna(0, "failures_since")
    )
