"""Predict request latency to tune timeouts and detect unusually slow responses.

Log duration is modelled as a sum of effects for request type, hour of day and server. Each effect
is the mean residual after the preceding effects, shrunk towards zero for groups with few examples,
so an unseen server is treated as average.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    percentile_approx,
    pmod,
    regexp_extract,
    unix_seconds,
)

from instep.files import materialize
from instep.functions.times import floor_div
from instep.functions.web import endpoint
from instep.model import SERVER_KEY

# Grouping columns for each effect, in fitting order.
EFFECTS = (["http_method", "endpoint", "page_size"], ["hour"], SERVER_KEY)

# Pseudocount of zero-residual examples added to each group when fitting an effect.
SHRINKAGE = 0.5

# A request is flagged as slow if it exceeds this multiple of its expected duration.
SLOW_FACTOR = 3

# Fixed-point resolution of log durations. Summing integers makes the result order-independent.
_UNIT = 1e-5


def extract_latency_features(requests: DataFrame) -> DataFrame:
    """Extract deduplicated features for requests with a response and a positive duration."""
    url = coalesce("url", lit(""))
    return (
        requests.where(col("status_code").isNotNull() & (col("duration_s") > 0))
        .select(
            "request_id",
            *SERVER_KEY,
            "ts",
            "http_method",
            "duration_s",
            endpoint(url).alias("endpoint"),
            regexp_extract(url, r"[?&]Limit=(\d+)", 1).alias("page_size"),
            pmod(floor_div(unix_seconds("ts"), 3600), lit(24)).alias("hour"),
        )
        .distinct()
    )


def expected_durations(features: DataFrame, train_before: datetime) -> DataFrame:
    """Train on requests before ``train_before`` and predict ``expected_seconds`` for the rest.

    ``features`` is the output of ``extract_latency_features``.
    """
    is_training = col("ts") < lit(train_before)
    stats = materialize(
        features.where(is_training)
        .groupBy(*[name for effect in EFFECTS for name in effect])
        .agg(
            count("*").alias("n"),
            F.sum(floor(log("duration_s") / _UNIT)).alias("total"),
        )
    )
    intercept = lit(round(stats.agg(F.sum("total") / F.sum("n")).first()[0] or 0)).cast(
        "long"
    )
    stats, scored = (
        df.withColumn("fit", intercept) for df in (stats, features.where(~is_training))
    )
    residual = F.sum(col("total") - col("fit") * col("n")) / (F.sum("n") + SHRINKAGE)
    for group_cols in EFFECTS:
        effect_df = materialize(
            stats.groupBy(*group_cols).agg(floor(residual).alias("effect"))
        )
        stats, scored = (
            _add_effect(df, effect_df, group_cols) for df in (stats, scored)
        )
    expected_seconds = exp(col("fit") * _UNIT)
    return scored.select(
        "request_id",
        "duration_s",
        expected_seconds.alias("expected_seconds"),
        (col("duration_s") > SLOW_FACTOR * expected_seconds).alias("slow"),
    )


def _add_effect(df: DataFrame, effect_df: DataFrame, join_keys: list[str]) -> DataFrame:
    updated_fit = col("fit") + coalesce("effect", lit(0))
    return (
        df.join(effect_df, join_keys, "left")
        .withColumn("fit", updated_fit)
        .drop("effect")
    )


def duration_quality(
    scored: DataFrame, features: DataFrame, train_before: datetime
) -> DataFrame:
    """Compute the mean absolute log error of the model and of a training-median baseline."""
    train_df = features.where(col("ts") < lit(train_before))
    median = train_df.agg(percentile_approx("duration_s", 0.5)).scalar()
    log_duration = log("duration_s")
    return scored.withColumn("median", median).agg(
        count("*").alias("scored"),
        avg(F.abs(log("expected_seconds") - log_duration)).alias("log_error"),
        avg(F.abs(log("median") - log_duration)).alias("baseline_log_error"),
    )
