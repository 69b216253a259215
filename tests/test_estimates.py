"""Tests for sketch accuracy against exact counts and for model predictions on held-out data."""

import math
from collections import defaultdict
from datetime import UTC
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from instep.learning.failures import score_deliveries
from instep.learning.latency import expected_durations, extract_latency_features
from instep.learning.titles import predict_imdb_ids
from instep.queries import matching, operations, predictions, read, sql
from instep.reports.triggers import find_frequent_callers
from tests.support import (
    at,
    copy,
    delivery,
    make_df,
    cluster_like_settings,
    request,
    run_sql,
    settings,
    values,
)


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return sample_data("sf0.1")


def test_approx_distinct_titles_are_within_five_percent(spark, data_dir, awkward_dir):
    exact_sql = f"""
        SELECT coalesce(item_type, 'all'), coalesce(key_tier, 'all'), count(*),
               count(DISTINCT work), count(DISTINCT work) FILTER (watched_date > 0)
        FROM (SELECT *, (item_type, match_key) AS work FROM ({sql.build_statement("keyed_copies")}))
        GROUP BY ROLLUP (item_type, key_tier) ORDER BY ALL"""
    for input_dir in (data_dir, awkward_dir):
        estimates_df = matching.approx_distinct_titles(spark, input_dir)
        exact_counts = zip(*run_sql(input_dir, exact_sql).to_pydict().values())
        for actual, expected in zip(
            values(estimates_df, *estimates_df.columns), exact_counts, strict=True
        ):
            assert actual[:3] == expected[:3]
            assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_latency_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, awkward_dir
):
    for input_dir in (data_dir, awkward_dir):
        groups = defaultdict(list)
        for row in run_sql(input_dir, "SELECT DISTINCT * FROM request_log").to_pylist():
            if row["status_code"] is not None and row["duration_s"] is not None:
                day = row["ts"].astimezone(UTC).date()
                groups[day, row["http_method"]].append(row["duration_s"])
        actual = operations.approx_latency_quantiles(spark, input_dir).collect()
        assert {row[:2]: row.observed for row in actual} == {
            k: len(v) for k, v in groups.items()
        }
        for row in actual:
            durations = np.array(groups[row[:2]])
            for quantile, estimate in zip(
                (0.75, 0.9, 0.95, 0.99), row[3:], strict=True
            ):
                assert estimate in durations
                assert (durations <= estimate).mean() >= quantile - 0.005
                assert (durations < estimate).mean() <= quantile + 0.005


def test_finds_frequent_callers_when_cardinality_exceeds_sketch_capacity(spark):
    call_id = col("id")
    bucket = call_id % 1000
    address = (
        when(bucket < 300, "")
        .when(bucket < 305, "heavy")
        .when(bucket < 308, "light")
        .otherwise(call_id.cast("string"))
    )
    headers = dict.fromkeys(["x_forwarded_for", "x_real_ip"], lit(""))
    calls_df = spark.range(200_000).withColumns(
        {"call_id": call_id, "remote_addr": address, **headers}
    )
    actual = dict(
        find_frequent_callers(
            calls_df.union(calls_df.where(address == "light"))
        ).collect()
    )
    assert actual == pytest.approx({"": 60_000, "heavy": 1000}, abs=200)


def test_title_matcher_tolerates_misspellings_and_ignores_existing_imdb_id(spark):
    ticks_per_hour = 36_000_000_000
    train_rows = [
        copy("a", household_id=household, imdb_id=imdb_id, name=name, runtime=runtime)
        for household in range(9)
        for imdb_id, name, runtime in [
            (1, "Night Ferry", ticks_per_hour),
            (2, "Night Ferry", 2 * ticks_per_hour),
        ]
    ]
    test_rows = [
        copy(
            "a",
            imdb_id=2,
            name="NIGHT.FERRY (1999)",
            runtime=ticks_per_hour + 30_000_000,
        ),
        copy("b", imdb_id=None, name="Nigth Ferry", runtime=2 * ticks_per_hour),
        copy("c", imdb_id=1, name="Day Train", runtime=3 * ticks_per_hour),
        copy("d", imdb_id=1, item_type="Episode", runtime=ticks_per_hour),
        copy("e", imdb_id=None, name="", runtime=0),
    ]
    predictions_df = predict_imdb_ids(
        *[make_df(spark, "stored_copies", rows) for rows in (train_rows, test_rows)]
    )
    expected = {"a": 1, "b": 2, "c": None, "d": None, "e": None}
    assert dict(values(predictions_df, "server", "predicted_imdb_id")) == expected


def test_failure_score_has_no_label_leakage_from_current_or_later_cycles(spark):
    rng = Random(2)

    def make_delivery(delivery_id: int, status_code: int | None) -> dict:
        started_at = at(delivery_id // 10 * 20_000)
        server_name = "abc"[delivery_id % 3] if delivery_id < 299 else "unseen"
        return delivery(
            delivery_id,
            status_code,
            server=server_name,
            cycle_started_at=started_at,
            sent_at=started_at,
        )

    history = [
        make_delivery(n, rng.choice([200, 200, 200 if n % 3 else None]))
        for n in range(290)
    ]

    def compute_scores(last_status: int) -> list:
        df = make_df(
            spark,
            "deliveries",
            history + [make_delivery(n, last_status) for n in range(290, 300)],
        )
        return values(score_deliveries(df, at(500_000)), "delivery_id", "failure_score")

    baseline_scores = compute_scores(200)
    assert baseline_scores == compute_scores(500)
    assert len(baseline_scores) == 50 and all(
        0 < score < 1 for _, score in baseline_scores
    )


def test_models_handle_empty_training_data(spark):
    features_df = extract_latency_features(
        make_df(spark, "request_log", [request(1, 5, url=None)])
    )
    assert expected_durations(features_df, at(0)).first().expected_seconds > 0
    assert (
        0
        < score_deliveries(make_df(spark, "deliveries", [delivery(1)]), at(0)).first()[
            2
        ]
        < 1
    )
    empty_df, test_df = (
        make_df(spark, "stored_copies", rows) for rows in ([], [copy("a")])
    )
    assert values(predict_imdb_ids(empty_df, test_df), "server", "confidence") == [
        ("a", None)
    ]


@pytest.mark.parametrize(
    "query",
    [
        predictions.learn_title_matcher,
        predictions.predict_delivery_failure,
        predictions.predict_request_seconds,
    ],
)
def test_predictions_are_independent_of_partitioning(spark, sample_data, query):
    def collect_predictions() -> list:
        predictions_df = query(spark, sample_data("sf0.01"))
        return values(predictions_df, *predictions_df.columns)

    expected = collect_predictions()
    with settings(spark, cluster_like_settings(5)):
        assert collect_predictions() == expected
