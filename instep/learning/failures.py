"""Predict which writes will fail so that a sync can defer them.

Some servers are persistently unreliable, while others have temporary outages. The logistic
regression therefore uses two features: a server's all-time and recent failure rates, both computed
as of the start of the write's sync cycle.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    try_divide,
    unix_micros,
)

from instep.files import materialize
from instep.functions.times import MICROS_PER_SECOND
from instep.functions.web import is_success_status
from instep.model import SERVER_KEY
from instep.scaling.grouping import union_by_name
from instep.scaling.sequences import Sequences

RECENT_HOURS = 13

# Smoothing pseudocounts, which set the prior for a server with no history.
PRIOR_FAILURES, PRIOR_SUCCESSES = 0.25, 1.5

_CYCLE_KEY = [*SERVER_KEY, "cycle_started_at"]
_FEATURES = ["long_run", "recent"]


def _log_odds(failures: Column, attempts: Column) -> Column:
    return log((failures + PRIOR_FAILURES) / (attempts - failures + PRIOR_SUCCESSES))


def _build_history_features(attempts: DataFrame) -> DataFrame:
    """Compute ``_FEATURES`` per server and cycle from attempts sent strictly before the cycle.

    Two probe rows per cycle are unioned with the attempts to sample the running totals at the
    cycle start and ``RECENT_HOURS`` earlier. Probes have null IDs, so they sort first on ties.
    """
    lookback_micros = lit([0, RECENT_HOURS * 3600 * MICROS_PER_SECOND])
    probes = (
        attempts.select(*_CYCLE_KEY)
        .distinct()
        .withColumn("look_back", explode(lookback_micros))
        .withColumn("at", unix_micros("cycle_started_at") - col("look_back"))
    )
    sent_micros = unix_micros("sent_at").alias("at")
    outcomes = attempts.select(*SERVER_KEY, sent_micros, "delivery_id", "failed")
    running_totals = (
        Sequences.of(
            union_by_name([outcomes, probes]),
            SERVER_KEY,
            ["at", "delivery_id", "look_back"],
        )
        .with_running_sum("attempts", isnotnull("delivery_id").cast("int"))
        .with_running_sum("failures", col("failed").eqNullSafe(True).cast("int"))
    )
    recent_counts = [F.max(name) - F.min(name) for name in ("failures", "attempts")]
    return (
        running_totals.rows.dropna(subset="look_back")
        .groupBy(*_CYCLE_KEY)
        .agg(
            _log_odds(F.max("failures"), F.max("attempts")).alias("long_run"),
            _log_odds(*recent_counts).alias("recent"),
        )
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return the failure log-odds, or ``long_run`` if a class has no examples."""
    examples = materialize(
        train_df.groupBy(
            *_FEATURES, col("failed").cast("double").alias("label")
        ).count()
    )
    if examples.select("label").distinct().count() < 2:
        return col("long_run")
    features_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        examples
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        features_df
    )
    # Round off floating-point noise from the nondeterministic order of gradient aggregation.
    *weights, intercept = (
        round(float(coef), 3) for coef in (*model.coefficients, model.intercept)
    )
    return sum(
        (col(name) * weight for name, weight in zip(_FEATURES, weights)), lit(intercept)
    )


def score_deliveries(deliveries: DataFrame, train_before: datetime) -> DataFrame:
    """Train on deliveries before ``train_before`` and predict ``failure_score`` for the rest."""
    failed = (~is_success_status()).alias("failed")
    attempts = materialize(
        deliveries.select("delivery_id", *_CYCLE_KEY, "sent_at", failed).distinct()
    )
    dataset = attempts.join(materialize(_build_history_features(attempts)), _CYCLE_KEY)
    is_training = col("sent_at") < lit(train_before)
    prob = 1 / (1 + exp(-_fit(dataset.where(is_training))))
    return dataset.where(~is_training).select(
        "delivery_id", "failed", prob.alias("failure_score")
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve, counting tied pairs as 0.5."""
    failed = col("failed")
    failures = col("failures")
    successes = col("successes")
    score_counts = predictions.groupBy("failure_score").agg(
        count_if(failed).alias("failures"), count_if(~failed).alias("successes")
    )
    ranked = Sequences.whole(score_counts, ["failure_score"]).with_running_sum(
        "so_far", successes
    )
    concordant_pairs = F.sum(failures * (col("so_far") - successes / 2))
    total_pairs = F.sum(failures).cast("double") * F.sum(successes)
    return ranked.rows.agg(
        F.sum(failures + successes).alias("scored"),
        try_divide(concordant_pairs, total_pairs).alias("area_under_roc"),
    )
