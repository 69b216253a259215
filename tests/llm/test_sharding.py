import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from instep.llm import queries, sharding
from instep.llm.sharding import shard_by_size, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    documents,
    get_executed_plan,
)
from tests.support import cluster_like_settings, settings


def collect_in_position_order(rows: list) -> list:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for _, shard in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard]
        assert slots == list(range(len(slots)))
    return rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    key = when(col("id") % 2 == 0, 77).otherwise(xxhash64("id"))
    size = pmod(F.hash("id"), lit(50)) + 1
    return spark.range(3000).select(
        col("id").alias("doc_id"), key.alias("k"), size.alias("n")
    )


@pytest.mark.parametrize("tolerance", [0, 0.05])
def test_shards_are_sorted_and_balanced_with_hot_key(spark, skewed, tolerance):
    with settings(spark, cluster_like_settings(partitions=20)):
        sharded = shard_by_size(skewed, 7, col("k"), col("n"), tolerance=tolerance)
        rows = collect_in_position_order(
            sharded.withColumn("task", spark_partition_id()).collect()
        )
    assert [(row.k, row.doc_id) for row in rows] == sorted(
        (row.k, row.doc_id) for row in rows
    )
    sizes = [sum(row.n for row in rows if row.shard == shard) for shard in range(7)]
    target_size = sum(sizes) / 7
    for shard, cumulative_size in enumerate(accumulate(sizes), start=1):
        assert abs(cumulative_size - shard * target_size) <= max(
            26, tolerance * target_size + 1
        )
    assert max(Counter(row.task for row in rows).values()) < 3000 / 14


@pytest.mark.parametrize("key", ["id div 3", "xxhash64(id div 3)"])
def test_small_key_groups_are_not_split_across_shards(spark, key):
    df = spark.range(3000).selectExpr(
        "-id AS doc_id", f"{key} AS k", "2 * (id % 5) + 21 AS n"
    )
    rows = sorted(df.collect(), key=lambda row: (row.k, row.doc_id))
    offsets = [0, *accumulate(row.n for row in rows)]
    key_starts = [n for n in range(1, len(rows)) if rows[n].k != rows[n - 1].k]
    splits = [
        min(key_starts, key=lambda n: abs(offsets[n] - offsets[-1] * s // 7))
        for s in range(1, 7)
    ]
    shards = enumerate(map(slice, [0, *splits], [*splits, None]))
    expected = [
        (*row, n, slot) for n, span in shards for slot, row in enumerate(rows[span])
    ]
    actual = shard_by_size(df, 7, col("k"), col("n"), tolerance=0).collect()
    assert list(map(tuple, collect_in_position_order(actual))) == expected


def test_probe_count_depends_on_shard_count_not_partition_count(spark, skewed):
    histogram_patch = patch.object(sharding, "_histogram", wraps=sharding._histogram)
    with settings(
        spark, {"spark.sql.shuffle.partitions": 2000}
    ), histogram_patch as histogram:
        shard_by_size(skewed, 3, col("k"), col("n"))
    assert max(len(call.args[1]) for call in histogram.call_args_list) <= 2 * (
        sharding.FAN_OUT + 2
    )


def test_plan_has_one_shuffle_and_no_python_udfs(skewed):
    plan = get_executed_plan(shard_by_size(skewed, 5, col("k"), col("n")))
    assert plan.count("Exchange") == 1
    assert not any(word in plan for word in ("Python", "Arrow", "from_json"))


def test_written_shards_preserve_slot_order(skewed, tmp_path):
    write_shards(shard_by_size(skewed, 2, col("k"), col("n")), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []], ids=["odd", "weightless", "empty"]
)
def test_edge_case_rows_are_assigned_exactly_one_slot(spark, rows):
    docs = documents(spark, rows).withColumn("shard", lit("stale"))
    actual = collect_in_position_order(
        collect_and_check_passthrough(
            shard_by_size(docs, 4, col("doc_id"), length("text"))
        )
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(0 <= row.shard < 4 for row in actual)


def test_query_is_independent_of_partition_count(spark, corpus_dir, sample_texts):
    rows = collect_in_position_order(
        queries.shard_assignments(spark, corpus_dir).collect()
    )
    with settings(spark, cluster_like_settings(partitions=50)):
        assert (
            collect_in_position_order(
                queries.shard_assignments(spark, corpus_dir).collect()
            )
            == rows
        )
    assert {row.shard for row in rows} == set(range(24))
    groups, shards = Counter(), Counter()
    for row in rows:
        groups[row.text_crc32, row.shard] += row.size
        shards[row.shard] += row.size
    assert all(
        abs(size - shards.total() / 24) <= max(groups.values())
        for size in shards.values()
    )
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    }
