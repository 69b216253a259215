"""Jobs that train a model and publish its predictions and evaluation metrics."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from instep.files import materialize, scratch_scope
from instep.learning.failures import compute_roc_auc, score_deliveries
from instep.learning.latency import (
    duration_quality,
    expected_durations,
    extract_latency_features,
)
from instep.learning.titles import predict_imdb_ids, evaluate_matches
from instep.plans.publish import publish
from instep.plans.store import Store


def _publish_metrics(store: Store, name: str, metrics: DataFrame) -> None:
    """Publish and log a single-row metrics table."""
    logging.getLogger(__name__).info(
        "%s: %s", name, publish(store, name, metrics).first()
    )


@scratch_scope()
def train_title_matcher(store: Store, held_out_household: Column) -> DataFrame:
    """Train on labelled copies outside the held-out households and predict IMDb ids for the rest.

    Publishes predictions to ``title_matches``, and precision and recall to ``title_match_quality``.
    """
    library = store.library.read()
    is_training = col("imdb_id").isNotNull() & ~held_out_household
    training = library.where(is_training)
    matches = publish(
        store, "title_matches", predict_imdb_ids(training, library.where(~is_training))
    )
    _publish_metrics(store, "title_match_quality", evaluate_matches(matches, training))
    return matches


@scratch_scope()
def train_failure_model(store: Store, train_before: datetime) -> DataFrame:
    """Predict the failure probability of deliveries at or after ``train_before``.

    Publishes predictions to ``failure_scores`` and the ROC AUC to ``failure_score_quality``.
    """
    scores = score_deliveries(store.inputs.read("deliveries"), train_before)
    scores = publish(store, "failure_scores", scores)
    _publish_metrics(store, "failure_score_quality", compute_roc_auc(scores))
    return scores


@scratch_scope()
def train_duration_model(store: Store, train_before: datetime) -> DataFrame:
    """Predict the duration of requests at or after ``train_before``.

    Publishes predictions to ``expected_durations``, and the errors of the model and of a median
    baseline to ``duration_quality``.
    """
    features = materialize(extract_latency_features(store.inputs.read("request_log")))
    predictions = publish(
        store, "expected_durations", expected_durations(features, train_before)
    )
    _publish_metrics(
        store, "duration_quality", duration_quality(predictions, features, train_before)
    )
    return predictions
