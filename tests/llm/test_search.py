import math
from random import Random

import duckdb
import numpy as np
import pytest

from instep.llm import queries, search
from instep.llm.blocks import BlockIndex, partition_vectors
from instep.llm.search import VectorIndex, quantize_vector, top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, iter_plan_operators

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def reference_search(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in vectors.items():
        scores = {
            n: sum(a * b for a, b in zip(query, vector))
            for n, vector in vectors.items()
        }
        top_k = sorted(set(vectors) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, start=1)
        ]
    return sorted(results)


def build_block_index(
    ids: np.ndarray, vectors: np.ndarray, block_size: int, dtype: type
) -> BlockIndex:
    blocks = partition_vectors(vectors, block_size)
    return BlockIndex(
        [ids[block] for block in blocks], [vectors[block] for block in blocks], dtype
    )


@pytest.mark.parametrize("max_regions", [5, search.MAX_REGIONS])
def test_ties_across_tiles_are_broken_by_smallest_id(spark, monkeypatch, max_regions):
    monkeypatch.setattr(search, "MAX_REGIONS", max_regions)
    rng = Random(1)
    vectors = {
        n: rng.choices(range(-2, 3), k=3) if n % 3 else [1, 2, 1]
        for n in range(-20, 99)
    }
    df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    actual = top_inner_products(
        df.where("vec_id < 0"), df, k=4, block_size=4, tile_size=11
    )
    assert (
        sorted(map(tuple, actual.collect())) == reference_search(vectors, 4)[: 20 * 4]
    )


def test_search_prunes_clustered_segments_without_shuffling_index(spark):
    rng = np.random.default_rng(3)
    centroids = rng.choice([-100, 100], (12, 16))
    vectors = np.tile(centroids, (50, 1)) + rng.integers(-2, 3, (600, 16))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = VectorIndex.of(df, block_size=8, tile_size=25)
    query_df = df.where("vec_id < 12")
    top_k = index.search(query_df, 3)
    assert (
        sorted(map(tuple, top_k.collect()))
        == reference_search(dict(df.collect()), 3)[:36]
    )
    visits = index.visits(query_df.toDF("id", "vector"), top_k, 3, slice(None))
    assert visits.count() < 12 * 24 / 4
    plan = iter_plan_operators(index.hits(visits, 3))
    scans = [
        (node, ancestors)
        for node, ancestors in plan
        if node.nodeName().startswith("Scan")
    ]
    (ancestors,) = [
        ancestors for node, ancestors in scans if "vectors" in node.schema().toDDL()
    ]
    assert not any("Exchange" in name for name in ancestors)


def test_block_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (16, 12))
    vectors = np.repeat(centroids, 128, axis=0) + rng.integers(-2, 3, (2048, 12))
    ids = rng.permutation(2048)
    index = build_block_index(ids, vectors, 16, float)
    scores, _ = index.search(np.full(16, -1), centroids, 5)
    assert (scores == -np.sort(-centroids @ vectors.T)[:, :5]).all()
    assert index.blocks_scored < 0.25 * 16 * 128


@pytest.mark.parametrize("block_size", [1, 7, 128])
def test_block_search_is_exact_with_many_duplicate_vectors(block_size):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 10, (600, 6))
    ids = rng.permutation(600)
    vectors[::3] = 9
    scores, matches = build_block_index(ids, vectors, block_size, np.float32).search(
        ids, vectors, 5
    )
    actual = zip(
        np.repeat(ids, 5), np.tile(range(1, 6), 600), matches.ravel(), scores.ravel()
    )
    assert sorted(actual) == reference_search(
        dict(zip(ids.tolist(), vectors.tolist())), 5
    )


@pytest.mark.parametrize("large", [2**11, 2**12, 2**25, 2**27])
def test_distinguishes_adjacent_scores_at_float_precision_limits(spark, large):
    vectors = {1: [large, 1], 2: [large, 0], 3: [large, 1], 4: [large, -1]}
    df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    actual = top_inner_products(df, df, k=2, block_size=2).collect()
    assert sorted(map(tuple, actual)) == reference_search(vectors, 2)


def test_handles_edge_case_vectors(spark):
    valid = {1: [2**30 + 1, 3], 2: [2**30 + 1, -1], 3: [], 4: [0, 0, 9], 5: [-1]}
    invalid = [(6, None), (7, [1, None]), (None, [1, 1]), (4, [0, 0, 9]), (5, [-7])]
    df = with_conflicting_columns(
        spark.createDataFrame([*valid.items(), *invalid], VECTORS_SCHEMA)
    )
    actual = top_inner_products(df, df, k=9).collect()
    assert sorted(map(tuple, actual)) == reference_search(valid, 9)
    assert top_inner_products(df, df.limit(0), k=9).collect() == []
    assert top_inner_products(df.limit(0), df, k=9).collect() == []


def test_handles_high_dimensional_query_and_index_vectors(spark):
    vectors = {1: [1] * 50_000, 2: [0] * 49_999 + [7], 3: [5], 4: [2] * 60_000}
    df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    actual = top_inner_products(df.where("vec_id = 4"), df.where("vec_id < 4"), k=3)
    assert sorted(map(tuple, actual.collect())) == reference_search(vectors, 3)[-3:]


def test_quantization_rounds_down_and_requires_finite_components(spark):
    rows = [
        ([0.5, -0.001],),
        ([1e30],),
        ([math.nan],),
        ([-math.inf],),
        ([None],),
        (None,),
    ]
    df = spark.createDataFrame(rows, "embedding ARRAY<FLOAT>")
    actual = [row[0] for row in df.select(quantize_vector("embedding", 256)).collect()]
    assert actual == [[128, -1], [2**63 - 1], None, None, None, None]


def test_query_matches_brute_force_search(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(queries.nearest_embeddings(spark, corpus_dir).toArrow(), expected)
