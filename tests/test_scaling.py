"""Tests for physical plan properties that affect scalability."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from instep.operators import reconcile
from instep.queries import fetching, planning
from instep.scaling import grouping, selection
from tests.support import copy, make_df, cluster_like_settings, settings, values


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "operator",
    [
        reconcile.plan_updates,
        reconcile.converged_copies,
        lambda library_df: reconcile.plan_updates_for(library_df, "1"),
    ],
)
def test_skewed_title_triggers_adaptive_skew_join(spark, operator):
    template = (
        make_df(spark, "stored_copies", [copy("a", tmdb_id=1, tvdb_id=1)])
        .first()
        .asDict()
    )
    id_col = col("id")
    library_df = spark.range(60_000).withColumns(
        {name: lit(value) for name, value in template.items()}
        | {
            "server": (id_col % 2).cast("string"),
            "local_id": md5(id_col.cast("string")),
            "imdb_id": when(id_col % 3 == 0, -1).otherwise(id_col),
            "watched_date": id_col % 1000,
        }
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, cluster_like_settings(32) | skew_conf):
        assert "skew=true" in get_executed_plan(operator(library_df))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_executed_plan(
            planning.plan_movie_updates(spark, sample_data("sf0.001"))
        )
    assert "EqualTo(item_type,Movie)" in plan and "GreaterThan(watched_date,0)" in plan
    assert "last_seen" not in plan and "Python" not in plan


@pytest.mark.parametrize("query", [planning.plan_all_updates])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_data, query):
    plan = get_executed_plan(query(spark, sample_data("sf0.001")))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_json_is_parsed_once_when_filtered(spark, sample_data):
    users_df = fetching.resolve_users(spark, sample_data("sf0.001")).where(
        "outcome = 'ok'"
    )
    assert get_executed_plan(users_df).count("from_json") == 1


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_filter_by_ids_is_exact_with_or_without_broadcast(spark, broadcast_bytes):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        filtered_df = selection.filter_by_ids(
            spark.range(10), spark.range(2, 8, 2), "id"
        )
        assert values(filtered_df, "id") == [2, 4, 6]
        assert ("Broadcast" in get_executed_plan(filtered_df)) == (broadcast_bytes > 0)


def test_many_to_many_join_distributes_skewed_key_across_partitions(spark):
    left_df = spark.range(300).selectExpr("greatest(id - 199, 0) AS key", "id")
    right_df = spark.range(150).selectExpr(
        "greatest(id - 99, 0) AS key", "id AS other_id"
    )
    with settings(spark, cluster_like_settings(8)):
        joined_df = grouping.many_to_many_join(
            left_df, right_df, ["key"], pairs_per_part=500
        )
        actual = values(
            joined_df.withColumn("task", spark_partition_id()), "id", "other_id", "task"
        )
    assert [row[:2] for row in actual] == values(
        left_df.join(right_df, "key"), "id", "other_id"
    )
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 3
    )


@pytest.mark.parametrize("most, also", [(4, []), (3, [-8]), (2, [-8, 3, 4])])
def test_closest_id_ranges_are_merged_when_max_terms_is_exceeded(
    spark, monkeypatch, most, also
):
    monkeypatch.setattr(selection, "MAX_TERMS", most)
    ids = [5, -9, -7, 1, 2, 2]
    filtered_df = spark.range(-20, 20).where(selection.in_id_ranges("id", ids))
    assert values(filtered_df, "id") == sorted({*ids, *also})
