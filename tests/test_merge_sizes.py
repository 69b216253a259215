"""Tests that larger merges use more tasks while the rows per task stay bounded."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from instep.plans.ingest import ingest_feed, ingest_fetches
from tests.support import copy, make_fetch, item, page, report


def rows_per_bucket(workspace, monkeypatch, job) -> list[int]:
    monkeypatch.setattr("instep.sinks.state.MERGE_ROWS", 40)
    job(workspace.store())
    files = Path(workspace.state_dir).glob("library/*/*/*.parquet")
    return [pq.read_metadata(file).num_rows for file in files]


@pytest.mark.parametrize("stored", [1, 399])
def test_bucket_count_scales_with_library_and_fetch_size(
    workspace, monkeypatch, stored
):
    workspace.land(
        stored_copies=[copy("a", local_id=str(n)) for n in range(stored)],
        fetches=[make_fetch(1, "b", page_size=500)],
        item_pages=[page(1, [item(n) for n in range(stored, 400)])],
    )
    bucket_sizes = rows_per_bucket(workspace, monkeypatch, ingest_fetches)
    assert sum(bucket_sizes) == 400 and max(bucket_sizes) < 70


@pytest.mark.parametrize("stored", [1, 399])
def test_bucket_count_scales_with_library_and_feed_size(workspace, monkeypatch, stored):
    workspace.land(
        stored_copies=[copy("a", local_id=str(n)) for n in range(stored)],
        item_feed=[report(n, "b", local_id=str(n)) for n in range(stored, 400)],
    )
    bucket_sizes = rows_per_bucket(workspace, monkeypatch, ingest_feed)
    assert sum(bucket_sizes) == 400 and max(bucket_sizes) < 70
