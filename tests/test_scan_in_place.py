"""Tests for in-place scans, which decode raw pages without shuffling them."""

from random import Random

from instep.client import dry_run
from instep.sources.paging import Scan
from instep.streaming.sync import SyncStream
from tests.support import (
    assert_same_rows,
    make_fetch,
    item,
    cluster_like_settings,
    page,
    server,
    settings,
    sum_stage_metric,
)


def test_in_place_scan_matches_default_scan(spark, awkward_dir):
    tables = [
        spark.read.parquet(f"{awkward_dir}/{n}.parquet")
        for n in ("fetches", "item_pages")
    ]
    default_scan = Scan(*tables)
    in_place_scan = Scan(*tables, in_place=True)
    assert_same_rows(in_place_scan.results.toArrow(), default_scan.results.toArrow())
    assert_same_rows(in_place_scan.items.toArrow(), default_scan.items.toArrow())


def test_backlog_processing_does_not_shuffle_raw_pages(workspace):
    workspace.land(
        media_servers=[server("a")], fetches=[make_fetch(n, f"s{n}") for n in range(4)]
    )
    for n in range(4):
        # Pad a field that no job reads with random text so compression can't hide a shuffle.
        workspace.land(
            item_pages=[page(n, [item(Overview=Random(n).randbytes(250_000).hex())])]
        )
    job = SyncStream(workspace.store(), dry_run)
    with settings(workspace.spark, cluster_like_settings(partitions=2)):
        assert (
            sum_stage_metric(workspace.spark, job.drain, "shuffleWriteBytes") < 250_000
        )
    assert job.store.library.read().count() == 4
