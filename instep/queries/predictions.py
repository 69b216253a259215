"""Prediction queries that fit a model on a training split and score the remaining rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from instep.model import COPY_KEY
from instep.plans.training import (
    train_duration_model,
    train_failure_model,
    train_title_matcher,
)
from instep.queries import create_temp_store


def learn_title_matcher(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict the IMDb id of every copy that lacks one or belongs to a held-out household."""
    held_out_household = col("household_id") % hold_out_every == 0
    return train_title_matcher(
        create_temp_store(spark, data_dir), held_out_household
    ).select(
        *COPY_KEY,
        isnotnull("imdb_id").alias("held_out"),
        "predicted_imdb_id",
        "confidence"
    )


def predict_delivery_failure(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 8, 25, tzinfo=UTC),
) -> DataFrame:
    """Return the failure probability and actual outcome of deliveries from ``train_before`` on."""
    return train_failure_model(create_temp_store(spark, data_dir), train_before)


def predict_request_seconds(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 9, 6, tzinfo=UTC),
) -> DataFrame:
    """Predict the duration of requests from ``train_before`` on, and flag slow outliers."""
    return train_duration_model(create_temp_store(spark, data_dir), train_before)
