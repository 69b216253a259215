"""Tests for state tables and scratch directories."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from instep.files import materialize, create_scratch_dir, scratch_scope
from instep.scaling import selection
from instep.session import run_concurrently
from instep.sinks.logs import Log, IndexedLog, Table, list_committed_parts
from instep.sinks.state import KeyedTable, BucketLayout
from tests.support import (
    copy,
    count_spark_jobs,
    iter_plan_operators,
    count_rows_read,
    stopped_before,
    values,
)

NOTES = Table("notes", "id BIGINT, kind STRING", key=["id"])


def notes(spark, **id_by_kind):
    return spark.createDataFrame(
        [(note_id, kind) for kind, note_id in id_by_kind.items()], NOTES.schema
    )


def snapshot_steps(spark, state_dir) -> list[int]:
    return [part.last for part in list_committed_parts(spark, f"{state_dir}/notes")]


def test_append_is_idempotent_and_ignores_partial_writes(spark, tmp_path):
    Log(spark, tmp_path, NOTES).append(0, notes(spark, first=1))
    with stopped_before("notes"):
        Log(spark, tmp_path, NOTES).append(1, notes(spark, lost=2))
    log = Log(spark, tmp_path, NOTES)
    assert values(log.read(), "kind") == ["first"]
    log.append(0, lambda: pytest.fail("a finished step was built again"))
    log.append(1, notes(spark, second=2))
    assert values(log.read(), "kind") == ["first", "second"]


def test_indexed_log_prunes_steps_by_id_range(spark, tmp_path):
    log = IndexedLog(spark, tmp_path, NOTES, "id")
    assert log.highest_id() == 0
    for step, id_by_kind in enumerate(
        [{"a": 1, "b": 5}, {}, {"c": 10, "d": 15}, {"e": 20}]
    ):
        log.append(step, notes(spark, **id_by_kind))
    batch_df = notes(spark, repeated=15, late=12, new=20)
    assert values(log.unseen(batch_df), "kind") == ["late"]
    assert values(log.unseen(batch_df, before=3), "kind") == ["late", "new"]
    assert not any("/000000000-" in file for file in log.unseen(batch_df).inputFiles())
    assert IndexedLog(spark, tmp_path, NOTES, "id").highest_id() == 20


def test_merge_writes_only_change_sets_until_compaction(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, tmp_path, NOTES, notes(spark, a=1, b=2), max_change_sets=2
        )

    open_table().merge(0, notes(spark, c=3))
    open_table().merge(1, notes(spark, d=1), deletes=notes(spark, kept=1, gone=2))
    open_table().merge(2, notes(spark, e=2), deletes=notes(spark, gone=3))
    open_table().merge(2, notes(spark, repeated=9))
    open_table().merge(3, notes(spark, f=4))
    assert [values(open_table().read(before=step), "kind") for step in range(5)] == [
        ["a", "b"],
        ["a", "b", "c"],
        ["c", "d"],
        ["d", "e"],
        ["d", "e", "f"],
    ]
    assert snapshot_steps(spark, tmp_path) == [0, 3]


def test_log_compaction_does_not_drop_or_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Log, "fan_in", 2)
    for steps in (range(3), range(3, 14)):
        log = IndexedLog(spark, tmp_path, NOTES, "id")
        for step in steps:
            log.append(step, spark.sql(f"SELECT {step}L AS id, 'note' AS kind"))
    for log in (log, IndexedLog(spark, tmp_path, NOTES, "id")):
        assert [part.folds for part in log.parts] == [2, 1, 1, 1, 0, 0, 0, 0]
        assert values(log.read(), "id") == list(range(14))
        assert values(log.read(since=1, before=5), "id") == [1, 2, 3, 4]
        assert values(
            log.append(2, lambda: pytest.fail("a step was built again")), "id"
        ) == [2]
        assert values(log.unseen(spark.range(4), before=2), "id") == [2, 3]
        assert log.highest_id() == 13
    assert list(tmp_path.glob("notes/000000002-*")) and not list(
        tmp_path.glob("notes/000000003-*")
    )


def test_empty_or_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    large_df = spark.range(50_000).selectExpr("id", "md5(string(id)) AS kind")
    table = KeyedTable(spark, tmp_path, NOTES, large_df, max_change_sets=1)
    table.merge(0, large_df.limit(0))
    assert not list(tmp_path.rglob("*.parquet"))
    for step in range(1, 5):
        table.merge(step, large_df.limit(1), deletes=spark.range(step, step + 1))
    files_before = set(tmp_path.rglob("*.parquet"))
    table.merge(5, large_df.limit(0))
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert snapshot_steps(spark, tmp_path) == [1] and table.read().count() == 50_000 - 4


def test_rejects_out_of_order_step(spark, tmp_path):
    log = Log(spark, tmp_path / "log", NOTES)
    table = KeyedTable(spark, tmp_path, NOTES)
    for write in (log.append, table.merge):
        write(5, notes(spark, new=1))
        with pytest.raises(RuntimeError, match="already past step 0"):
            write(0, notes(spark, lost=2))


def test_cleanup_removes_only_old_snapshots_from_current_run(spark, tmp_path):
    KeyedTable(spark, tmp_path, NOTES).replace(0, notes(spark, earlier_run=1))
    table = KeyedTable(spark, tmp_path, NOTES)
    for step in range(1, 5):
        table.replace(step, notes(spark, this_run=step))
    assert snapshot_steps(spark, tmp_path) == [0, 3, 4]


def test_partitioned_table_preserves_empty_strings_and_allows_empty_snapshot(
    spark, tmp_path
):
    table = KeyedTable(
        spark, tmp_path, Table("notes", NOTES.schema, ["id"], partition_by=["kind"])
    )
    assert values(table.replace(0, notes(spark, **{"": 1, "007": 2})), "kind") == [
        "",
        "007",
    ]
    assert table.replace(1, notes(spark)).isEmpty()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = Path(urlsplit(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert file.is_relative_to(urlsplit(checkpoint_dir).path)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_bucket_count_is_derived_from_initial_library_size_and_persisted(
    workspace, monkeypatch
):
    workspace.land(stored_copies=[copy("a")])
    total_bytes = sum(
        file.stat().st_size for file in Path(workspace.data_dir).glob("*/*.parquet")
    )
    monkeypatch.setattr("instep.plans.store.BUCKET_BYTES", total_bytes // 20)
    assert workspace.store().fixed("buckets") == "20"
    assert workspace.land(stored_copies=[copy("b")]).store().fixed("buckets") == "20"


def test_sparse_id_lookup_skips_most_snapshot_and_change_set_rows(
    spark, tmp_path, monkeypatch
):
    def sample_ids(count: int):
        ids = rng.sample(range(30_000), count)
        return spark.createDataFrame(zip(ids), "id BIGINT").coalesce(1).cache()

    rng, id_col = Random(1), col("id")
    df = spark.range(600_000).select((id_col % 30_000).alias("id"), id_col.alias("n"))
    spec = Table("notes", "id BIGINT, n BIGINT, step INT", ["id", "n"], bucket_by="id")
    table = KeyedTable(
        spark, tmp_path, spec, layout=BucketLayout(buckets=3, page_rows=lambda: 20)
    )
    table.replace(0, df.withColumn("step", lit(0)))
    for step in range(1, 5):
        changes_df = df.join(sample_ids(1500), "id").withColumn("step", lit(step))
        table.merge(step, changes_df.where("n % 7 > 0"), deletes=changes_df)
    ids_df, actual = sample_ids(300), []
    rows_read = count_rows_read(
        spark, lambda: actual.extend(values(table.read(of=ids_df), "n", "step"))
    )
    assert actual == values(table.read().join(ids_df, "id"), "n", "step")
    assert {step for _, step in actual} == set(range(5)) and len(actual) < 300 * 20
    assert rows_read < 0.04 * 600_000
    monkeypatch.setattr(selection, "MAX_LISTED_IDS", 10)
    assert values(table.read(of=ids_df), "n", "step") == actual
    assert table.read(of=ids_df.limit(0)).isEmpty()


def test_append_collects_metrics_in_single_spark_job(spark, tmp_path):
    def append_and_check_metrics() -> None:
        df = spark.range(3, 9).withColumn("kind", lit("note"))
        assert log.append_measured(0, df, count=F.count("*")).values == {"count": 6}
        assert log.highest_id() == 8

    log = IndexedLog(spark, tmp_path, NOTES, "id")
    assert [
        count_spark_jobs(spark, append_and_check_metrics)
        for _ in ("written", "repeated")
    ] == [1, 1]


def test_next_step_is_recovered_from_sharded_marker_directories(workspace):
    store = workspace.land(households=[]).store()
    for num_steps in (999, 2, 1_000_000):
        with store.step("long"):
            store.extend_step(num_steps)
    Path(workspace.state_dir, "steps/m001/t002").mkdir()
    assert workspace.store().next_step == store.next_step == 1_001_001
    assert (
        len({marker.parent for marker in Path(store.state_dir).glob("steps/**/*.done")})
        == 3
    )


def test_dense_id_lookup_uses_single_scan(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, Table("notes", NOTES.schema, ["id"], bucket_by="id")
    )
    table.replace(0, spark.range(3000).withColumn("kind", lit("note")))
    ids_df, actual = spark.range(0, 3000, 2), []
    result_df = table.read(of=ids_df)
    assert (
        count_rows_read(spark, lambda: actual.extend(values(result_df, "id")))
        <= 3000 + 1500
    )
    assert actual == list(range(0, 3000, 2))
    assert (
        sum("parquet" in node.nodeName() for node, _ in iter_plan_operators(result_df))
        == 1
    )
