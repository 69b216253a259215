"""Tests for behavior shared by the corpus jobs."""

import pytest

from instep.llm import queries
from instep.llm.__main__ import main
from tests.support import assert_same_rows, cluster_like_settings, settings


def test_job_runs_from_command_line(spark, sample_data, tmp_path):
    input_dir = sample_data("sf0.001")
    output = str(tmp_path / "verdicts")
    main(["repetition", "--input", input_dir, "--output", output])
    assert (
        spark.read.parquet(output).count()
        == queries.read(spark, input_dir, "documents").count()
    )


@pytest.mark.parametrize("query", [queries.source_mix, queries.toxicity_scores])
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, sample_data, tmp_path, query
):
    input_dir = sample_data("sf0.001")
    for table in ("documents", "labels"):
        repartitioned = queries.read(spark, input_dir, table).repartition(5)
        repartitioned.write.parquet(f"{tmp_path}/{table}.parquet")
    baseline = query(spark, input_dir).toArrow()
    with settings(spark, cluster_like_settings(partitions=7)):
        actual = query(spark, str(tmp_path)).toArrow()
    decision_columns = [name for name in baseline.column_names if name != "score"]
    assert_same_rows(baseline.select(decision_columns), actual.select(decision_columns))
