from itertools import permutations
from math import factorial
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from instep.llm import queries
from instep.llm.filter_audit import (
    compute_edge_removals,
    compute_filter_contributions,
    lattice_edges,
    expand_filter_orders,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def assert_matches_brute_force(spark, data_dir: str, glob_suffix: str = "") -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(
                f"{data_dir}/{table}.parquet{glob_suffix}"
            ).create_view(table)
        expected = connection.sql(queries.FILTER_INTERACTIONS_SQL).to_arrow_table()
    actual = queries.filter_interactions(spark, data_dir).toArrow()
    assert expected.num_rows and actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def land(spark, data_dir, documents: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
    }
    for name, table in tables.items():
        df = with_conflicting_columns(spark.createDataFrame(*table)).withColumn(
            "a", lit("own")
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("filters", [1, 2, 5, 8])
def test_edge_permutation_counts_match_shapley_weights(filters):
    edges = lattice_edges(filters)
    assert len(edges) == filters * 2 ** (filters - 1)
    for edge in edges:
        num_applied = edge.state.bit_count()
        assert edge.orders == factorial(num_applied) * factorial(
            filters - 1 - num_applied
        )


def test_step_counts_match_sequential_filtering(spark):
    rng = Random(1)
    filter_names = ["state", "bit", "removed"]
    rows = [
        (rng.choice([None, "", "b"]), *rng.choices([True, False, None], k=4))
        for _ in range(300)
    ]
    input_df = spark.createDataFrame(rows, ["part", *filter_names, "good"])
    filters = {name: col(name) for name in filter_names}
    edges_df = compute_edge_removals(
        input_df, filters, col("part"), {"lost": col("good")}
    )
    expected = []
    for group_key in ("", "b"):
        for order in permutations(filter_names):
            remaining = [row for row in rows if (row[0] or "") == group_key]
            for step, name in enumerate(order, start=1):
                removed = [
                    row for row in remaining if row[1 + filter_names.index(name)]
                ]
                remaining = [row for row in remaining if row not in removed]
                good_removed = sum(bool(row[4]) for row in removed)
                expected.append(
                    (
                        group_key,
                        ",".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        good_removed,
                    )
                )
    steps_df = expand_filter_orders(edges_df, filter_names)
    assert values(
        steps_df, *"part filter_order step kept removed lost".split()
    ) == sorted(expected)
    assert not any(
        operator in get_executed_plan(steps_df)
        for operator in ("Cartesian", "NestedLoop", "Python")
    )


def test_overlapping_filters_split_contribution_equally(spark):
    id_col = col("id")
    filters = {"low": id_col < 6, "lowest": id_col < 2, "even": id_col % 2 == 0}
    contributions_df = compute_filter_contributions(
        compute_edge_removals(spark.range(10), filters, lit(None))
    )
    assert values(contributions_df, "filter", "if_first", "if_last", "on_average") == [
        ("even", 5, 2, pytest.approx(1 / 3 + 1 + 2)),
        ("low", 6, 2, pytest.approx(1 / 3 + 1 / 2 + 1 + 2)),
        ("lowest", 2, 0, pytest.approx(1 / 3 + 1 / 2)),
    ]


def test_edge_case_rows_and_boundary_texts_match_brute_force(spark, tmp_path):
    boundary_texts = [
        random_text(1, 199),
        random_text(2, 200),
        "a a b b",
        "a a a b b",
        "a A",
        "x|y",
    ]
    boundary_texts += [
        "A" + "é" * 49,
        "A" + "é" * 48,
        *[random_text("copied", 200)] * 3,
    ]
    text_rows = [*EDGE_CASE_ROWS, *enumerate(boundary_texts, start=10)]
    rows = [(*row, [None, "", "a"][n % 3]) for n, row in enumerate(text_rows)]
    labels = [
        (None, 1, 1),
        (1, None, 1),
        (7, 1, 0),
        (19, 1, 1),
        (20, 0, None),
        (99, 1, 1),
    ]
    assert_matches_brute_force(spark, land(spark, tmp_path, rows, labels), "/*.parquet")


def test_duplicate_labels_are_counted_once(spark, tmp_path):
    data_dir = land(
        spark, tmp_path, [(1, "short", "a")], [(1, 1, 0), (1, 1, 0), (1, 0, 0)]
    )
    steps_df = queries.filter_interactions(spark, data_dir).where(
        "filter_order = 'BACDE'"
    )
    assert values(steps_df, "step", "kept", "good_lost", "shapley")[:3] == [
        *[(1, 1, 0, 0), (2, 0, 1, 120)],
        (3, 0, 0, 0),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        queries.filter_interactions(spark, land(spark, tmp_path, [], [])).collect()
        == []
    )


def test_filter_interactions_query_matches_brute_force(spark, corpus_dir):
    assert_matches_brute_force(spark, corpus_dir)
