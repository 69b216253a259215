"""Tests for the pagination rules applied to landed and client-fetched pages."""

import pytest

from instep.scaling.selection import prefilter_by_ids
from instep.sources import paging
from instep.sources.pages import FETCHES_PER_BLOCK, land_pages
from instep.sources.paging import Scan, evaluate_fetches
from instep.streaming.assembly import PageAssemblyStream
from tests.support import (
    at,
    make_fetch,
    make_df,
    item,
    iter_plan_operators,
    page,
    count_rows_read,
    server,
    values,
)

FULL_PAGE = [item(local_id, played=500) for local_id in range(25)]


def tables(spark, fetches, pages):
    return make_df(spark, "fetches", fetches), make_df(spark, "item_pages", pages)


@pytest.mark.parametrize("pages_per_block", [1, 2, paging.PAGES_PER_BLOCK])
def test_fetch_result_uses_first_matching_rule(spark, monkeypatch, pages_per_block):
    monkeypatch.setattr(paging, "PAGES_PER_BLOCK", pages_per_block)

    # The "<html>" body simulates an error page.
    def corrupt_page(start_index):
        return {"items": [], "start_index": start_index, "body": "<html>"}

    def full_page(start_index, total=99):
        return {"items": FULL_PAGE, "start_index": start_index, "total": total}

    partial_page = {"items": FULL_PAGE[:3], "start_index": 25, "total": 99}
    cases = [
        (
            {},
            [
                full_page(0),
                full_page(0),
                full_page(0) | {"landed_at": at(5000)},
                partial_page,
            ],
            (None, 2, 28),
        ),
        ({}, [full_page(0, total=25), corrupt_page(25)], (None, 1, 25)),
        ({}, [full_page(0), corrupt_page(10), partial_page], (None, 2, 28)),
        (
            {},
            [
                full_page(0),
                full_page(25),
                full_page(50, total=75),
                full_page(75, total=999),
            ],
            (None, 3, 75),
        ),
        ({}, [{"items": []}], (None, 1, 0)),
        ({}, [], ("missing_page", 0, 0)),
        ({}, [full_page(0)], ("missing_page", 0, 0)),
        ({}, [full_page(0), corrupt_page(50)], ("missing_page", 0, 0)),
        ({}, [full_page(0), corrupt_page(25)], ("corrupt_page", 0, 0)),
        ({"page_size": 0}, [corrupt_page(0)], ("bad_options", 0, 0)),
        ({"item_type": "Audio"}, [{"items": []}], ("bad_options", 0, 0)),
        (
            {"page_size": 24, "error_kind": "read_data"},
            [{"items": []}],
            ("fetch_error", 0, 0),
        ),
    ]
    fetches = [
        make_fetch(fetch_id, **options)
        for fetch_id, (options, _, _) in enumerate(cases)
    ]
    pages = [
        page(fetch_id, **spec)
        for fetch_id, (_, page_specs, _) in enumerate(cases)
        for spec in page_specs
    ]
    results_df = evaluate_fetches(*tables(spark, fetches, pages))
    assert values(results_df, "fetch_id", "failure", "pages_read", "items_kept") == [
        (fetch_id, *expected) for fetch_id, (_, _, expected) in enumerate(cases)
    ]


def test_filters_only_pages_that_cross_the_cursor(spark):
    play_times_by_fetch = {
        1: [120, 100.000001, 100, 90],
        2: [120, 90, 100],
        3: [100, 120, None],
    }
    pages = [
        page(n, [item(ts, ts) for ts in play_times])
        for n, play_times in play_times_by_fetch.items()
    ]
    scan = Scan(
        *tables(spark, [make_fetch(n, since=100) for n in play_times_by_fetch], pages)
    )
    assert values(scan.items, "fetch_id", "local_id") == [
        *[(1, "100.000001"), (1, "120")],
        *[(2, "100"), (2, "120"), (2, "90")],
        (3, "120"),
    ]


def get_requested_offsets(client) -> list[int]:
    return [int(request["query"]["StartIndex"]) for request in client.requests("GET")]


def test_prunes_page_partitions_between_old_and_new_fetch(workspace):
    fetch_ids = [
        block * FETCHES_PER_BLOCK + n for block in range(-1, 9) for n in range(3)
    ]
    for id_batch in (fetch_ids[:15], fetch_ids[15:]):
        pages_df = make_df(
            workspace.spark, "item_pages", [page(n, [item()]) for n in id_batch]
        )
        land_pages(pages_df, workspace.data_dir)
    inputs = (
        workspace.land(fetches=[make_fetch(fetch_ids[0]), make_fetch(fetch_ids[-1])])
        .store()
        .inputs
    )
    results_df = evaluate_fetches(inputs.read("fetches"), inputs.pages())
    metrics = [
        node.metrics().get("numPartitions")
        for node, _ in iter_plan_operators(results_df)
    ]
    partition_metrics = [option.get() for option in metrics if option.isDefined()]
    assert [
        metric.value()
        for metric in partition_metrics
        if metric.name().get().endswith("read")
    ] == [2]
    assert values(results_df, "fetch_id", "items_kept") == [
        (fetch_ids[0], 1),
        (fetch_ids[-1], 1),
    ]
    released_df = PageAssemblyStream(workspace.store()).drain().released()
    assert values(released_df, "fetch_id") == [fetch_ids[0], fetch_ids[-1]]


def test_skips_unpartitioned_files_between_old_and_new_fetch(workspace):
    for start_id in range(0, 500, 50):
        workspace.land(item_pages=[page(n, []) for n in range(start_id, start_id + 50)])
    inputs = workspace.land(fetches=[make_fetch(3), make_fetch(497)]).store().inputs
    prefiltered_df = prefilter_by_ids(
        inputs.pages(), inputs.read("fetches"), "fetch_id"
    )
    assert count_rows_read(workspace.spark, prefiltered_df.collect) == 100
