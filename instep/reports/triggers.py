"""Reports on webhook callers, rejected triggers and trigger-to-sync latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    struct,
    unix_micros,
)

from instep.files import materialize
from instep.functions.times import MICROS_PER_SECOND, floor_div
from instep.functions.web import client_ip, client_ip_source
from instep.model import HOUSEHOLD_KEY
from instep.operators.throttle import (
    COOLDOWN_SECONDS,
    accepted_triggers,
    decide_triggers,
)

# Number of counters in the frequent-items sketch; estimation error is within 0.03% of total calls.
MAX_TRACKED_ADDRESSES = 10_000


def extract_client_ips(calls: DataFrame) -> DataFrame:
    """Extract each distinct call's ``client_ip`` and its source field, ``taken_from``."""
    return calls.select(
        "call_id",
        client_ip().alias("client_ip"),
        client_ip_source().alias("taken_from"),
    ).distinct()


def find_frequent_callers(calls: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find client IPs whose estimated ``calls`` make up at least ``min_share`` of all calls.

    Each task emits one fixed-size sketch, regardless of the number of distinct addresses.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("the sketch can only tell shares from 0.001 to 1 apart")
    top_k = expr(
        f"approx_top_k(client_ip, {round(2 / min_share)}, {MAX_TRACKED_ADDRESSES})"
    )
    return (
        extract_client_ips(calls)
        .agg(count("*").alias("total"), top_k.alias("top"))
        .select("total", inline("top").alias("client_ip", "calls"))
        .where(col("calls") >= col("total") * min_share)
        .drop("total")
    )


def count_triggers(calls: DataFrame) -> DataFrame:
    """Count received triggers, rejected triggers and cooldowns started per household and source."""
    is_accepted = col("accepted")
    return (
        decide_triggers(calls, "event_source")
        .groupBy(*HOUSEHOLD_KEY, "event_source")
        .agg(
            count("*").alias("received"),
            count_if(~is_accepted).alias("rejected"),
            count_if(is_accepted).alias("cooldowns"),
        )
    )


def find_first_requests(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the household's first request within each accepted call's cooldown, and the wait time.

    The range join uses time buckets one cooldown wide. Each call joins to its own bucket and the
    next. A bucket contains at most one accepted call, so a request matches at most two calls.
    """
    cooldown_micros = COOLDOWN_SECONDS * MICROS_PER_SECOND
    ts_micros = unix_micros("ts")
    bucket = floor_div(ts_micros, cooldown_micros)
    accepted_calls = materialize(accepted_triggers(calls))
    candidate_buckets = explode(array(bucket, bucket + 1)).alias("slot")
    bucketed_calls = accepted_calls.select(
        "call_id", *HOUSEHOLD_KEY, ts_micros.alias("called"), candidate_buckets
    )
    bucketed_requests = requests.select(
        "request_id", *HOUSEHOLD_KEY, ts_micros.alias("sent"), bucket.alias("slot")
    )
    first_requests = (
        bucketed_requests.join(bucketed_calls, [*HOUSEHOLD_KEY, "slot"])
        .select(
            "call_id", "request_id", (col("sent") - col("called")).alias("wait_micros")
        )
        .where(col("wait_micros").between(0, cooldown_micros - 1))
        .groupBy("call_id")
        .agg(F.min(struct("wait_micros", "request_id")).alias("first"))
    )
    return accepted_calls.join(first_requests, "call_id", "left").select(
        "call_id", *HOUSEHOLD_KEY, "first.request_id", "first.wait_micros"
    )
