"""Tests for clustering, fuzzy name matching and drift on worst-case inputs."""

from random import Random

import pytest
from pyspark.sql.functions import explode, lit, right, sequence

from instep.operators.clusters import cluster_copies
from instep.operators.near_names import find_similar_name_pairs
from instep.queries.matching import near_name_matches, server_pair_drift
from instep.reports.drift import SERVERS_PER_TASK
from instep.scaling import components, similarity
from tests.support import assert_matches_sql, copy, make_df, values


def test_long_id_chain_converges_to_one_cluster_in_few_iterations(spark, monkeypatch):
    imdb_ids = Random(3).sample(range(1, 1000), 200)
    chain = [
        copy(
            "b",
            local_id=f"{n:03}",
            imdb_id=imdb_id,
            tmdb_id=n // 2,
            tvdb_id=(n + 1) // 2,
        )
        for n, imdb_id in enumerate(imdb_ids)
    ]
    unlinked = copy("a", imdb_id=None, tmdb_id=max(imdb_ids))
    calls, shorten = [], components._shorten
    monkeypatch.setattr(
        components, "_shorten", lambda *args: calls.append(1) or shorten(*args)
    )
    clusters_df = cluster_copies(make_df(spark, "stored_copies", [*chain, unlinked]))
    assert set(values(clusters_df, *clusters_df.columns[4:])) == {
        ("b", "000", 200, 200),
        ("a", "1", 1, 1),
    }
    assert len(calls) <= 10


def test_skewed_title_is_not_self_joined(spark):
    similar_copy = copy("z", imdb_id=None, name="Night Ferry!")
    skewed_df = make_df(spark, "stored_copies", [copy("a", imdb_id=None)]).withColumn(
        "local_id", explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
    )
    skewed_df = skewed_df.withColumn("server", right("local_id", lit(1)))
    pairs_df = find_similar_name_pairs(
        skewed_df.unionByName(make_df(spark, "stored_copies", [similar_copy]))
    )
    assert values(pairs_df.groupBy("similarity").count(), "similarity", "count") == [
        (0.9, 200_000)
    ]


@pytest.mark.parametrize("pairs_per_entry", [0, similarity.PAIRS_PER_ENTRY])
def test_bucket_splitting_preserves_all_similar_name_matches(
    spark, workspace, monkeypatch, pairs_per_entry
):
    monkeypatch.setattr(similarity, "PAIRS_PER_ENTRY", pairs_per_entry)
    rng = Random(5)
    copies = [
        copy(
            rng.choice("ab"),
            local_id=str(i),
            imdb_id=rng.choice([None, None, i]),
            name="".join(rng.choices("aAbc", k=rng.randrange(2, 30))),
            runtime=rng.randrange(-3, 4) * 50_000_000 + rng.randrange(2),
        )
        for i in range(400)
    ]
    pairs_df = near_name_matches(spark, workspace.land(stored_copies=copies).data_dir)
    assert_matches_sql(pairs_df, workspace.data_dir, "near_name_matches")
    assert 0.6 in values(pairs_df, "similarity")


def test_large_bucket_yields_few_candidate_pairs(spark):
    rng, num_sets = Random(6), 4000
    rows = [(set_id, rng.sample(range(100), 10)) for set_id in range(num_sets)]
    sets_df = spark.createDataFrame(rows, "id BIGINT, elements ARRAY<INT>")
    entries_df = sets_df.selectExpr(
        "id", "10 AS size", "0L AS bucket", "true AS seeks", "true AS offers"
    )
    assert (
        similarity.find_candidate_pairs(entries_df, sets_df, 0.6).count()
        < num_sets**2 / 50
    )


def test_drift_matches_sql_when_servers_span_multiple_tasks(spark, workspace):
    rng = Random(8)
    copies = [
        copy(
            f"server-{i}",
            rng.choice([-1, 0, 1, 2]),
            local_id=str(title_id),
            imdb_id=title_id,
        )
        for i in range(2 * SERVERS_PER_TASK + 1)
        for title_id in {1, *rng.sample(range(2, 9), 2)}
    ]
    data_dir = workspace.land(stored_copies=copies).data_dir
    assert_matches_sql(
        server_pair_drift(spark, data_dir), data_dir, "server_pair_drift"
    )
