"""Tests for the state that batch jobs persist and the requests they send to servers."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from instep.client import dry_run
from instep.model import ITEM_TYPES
from instep.plans import delivery as deliver
from instep.plans import ingest
from instep.sinks.buckets import write_bucketed
from tests.servers import ConcurrencyCheckingClient, FakeServers
from tests.support import (
    at,
    copy,
    delivery,
    make_fetch,
    make_df,
    item,
    cluster_like_settings,
    iter_plan_operators,
    page,
    report,
    request,
    server,
    settings,
    stopped_before,
    values,
)


def library(workspace, *columns):
    return values(workspace.store().library.read(), *columns)


def make_cursor(server_name: str, last_sync: int) -> dict:
    return {
        "household_id": 1,
        "server": server_name,
        "item_type": "Movie",
        "last_sync": last_sync,
    }


def test_ingest_fetches_is_atomic_and_idempotent(workspace):
    workspace.land(
        stored_copies=[copy("a", 200), copy("a", local_id="removed"), copy("b", 7)],
        fetches=[
            make_fetch(1, "a"),
            make_fetch(2, "b"),
            make_fetch(3, "a", item_type="Episode"),
        ],
        item_pages=[
            page(1, [item(played=150), item(played=100, ProviderIds={})]),
            page(2, [item(local_id) for local_id in range(25)], total=26),
            page(3, [item(played=9)]),
        ],
    )
    with stopped_before("library"):
        ingest.ingest_fetches(workspace.store())
    assert library(workspace, "watched_date") == [0, 7, 200]
    for _ in range(2):
        ingest.ingest_fetches(workspace.store())
        assert library(workspace, "watched_date", "imdb_id") == [
            (7, 42),
            (9, 42),
            (100, None),
        ]
    failed_df = workspace.store().keyed(ingest.FAILED_FETCHES).read()
    assert values(failed_df, "fetch_id", "failure") == [(2, "missing_page")]
    episode_partition = max(
        Path(workspace.state_dir).glob("library/*/item_type=Episode")
    )
    assert values(
        workspace.spark.read.parquet(str(episode_partition)), "watched_date"
    ) == [9]


def test_ingest_feed_is_idempotent(workspace):
    reports = [
        report(1, played=150),
        report(2, played=100),
        report(3, item_type="Audio"),
    ]
    reports.append(report(4, user_data={"last_played_date": "last night"}))
    workspace.land(stored_copies=[copy("a", 200), copy("b", 5)], item_feed=reports * 2)
    for _ in range(2):
        ingest.ingest_feed(workspace.store())
        assert library(workspace, "watched_date", "last_seen") == [(5, 0), (100, 2002)]
    rejected_df = workspace.store().keyed(ingest.REJECTED_REPORTS).read()
    assert values(rejected_df, "arrival_id", "reject_reason") == [
        (3, "item_type"),
        (4, "date"),
    ]


def test_empty_full_fetch_prunes_copies_last_seen_before_fetch_start(workspace):
    copies = [copy("a", local_id=str(ts), last_seen=ts) for ts in (999, 1000, 1001)]
    workspace.land(
        stored_copies=[*copies, copy("b"), copy("c", item_type="Episode")],
        fetches=[
            make_fetch(1, "a"),
            make_fetch(2, "b", since=5),
            make_fetch(3, "c", item_type="Episode"),
        ],
        item_pages=[page(1, []), page(2, []), page(3, [])],
    )
    assert values(ingest.prune_unlisted(workspace.store()), "server") == ["a", "c"]
    assert library(workspace, "server", "last_seen") == [
        ("a", 1000),
        ("a", 1001),
        ("b", 0),
    ]


def test_corrupt_page_with_valid_json_prefix_prunes_nothing(workspace):
    # Malformed bodies crafted to look like an empty page.
    bodies = [
        '{}],"x":[',
        '{"Items":[]}],"closed":true} junk',
        "{},{}]} junk",
        '{}],"values":[{},{}',
        '{"_seal":"0"},{"_seal":"0"}]}',
    ]
    workspace.land(
        stored_copies=[copy(str(n)) for n in range(len(bodies))],
        fetches=[make_fetch(n, str(n)) for n in range(len(bodies))],
        item_pages=[page(n, [], body=body) for n, body in enumerate(bodies)],
    )
    assert ingest.ingest_fetches(workspace.store()).count() == len(bodies)
    failed_df = workspace.store().keyed(ingest.FAILED_FETCHES).read()
    assert values(failed_df, "failure") == ["corrupt_page"] * len(bodies)


def test_purges_retired_servers_from_library_and_cursors(workspace):
    workspace.land(
        media_servers=[server("a"), server("b")],
        stored_copies=[copy("a"), copy("b", 100), copy("B", 200)],
        sync_cursors=[make_cursor("a", 5), make_cursor("B", 6)],
    )
    updates_df = ingest.purge_retired_servers(workspace.store())
    assert values(updates_df, "server", "retired_server", "watched_date") == [
        ("a", "B", 100),
        ("b", "B", None),
    ]
    assert library(workspace, "server") == ["a", "b"]
    assert values(workspace.store().cursors.read(), "server") == ["a"]


@pytest.fixture
def backlog(workspace):
    """Return a workspace with 20 movies played only on the "source" server."""
    server_names = ["good", "patchy", "stranger", "unlisted"]
    return workspace.land(
        media_servers=[
            *map(server, ["source", *server_names[:2]]),
            server("stranger", user_name="lee"),
        ],
        stored_copies=[
            copy(name, 200 + n if name == "source" else 0, local_id=f"m{n}", imdb_id=n)
            for name in ("source", *server_names)
            for n in range(20)
        ],
        sync_cursors=[make_cursor("good", 900), make_cursor("patchy", 900)],
    )


def test_push_continues_after_failures_and_sends_each_update_once(backlog, tmp_path):
    client = FakeServers(tmp_path, broken=("kim-on-patchy/Items/m3/",))
    with stopped_before("cursors"):
        deliver.push_pending(backlog.store(), client, at(5000))
    with pytest.raises(RuntimeError, match="push was interrupted"):
        ingest.purge_retired_servers(backlog.store())
    with pytest.raises(RuntimeError, match="push was interrupted"):
        deliver.mark_unplayed_as_played(backlog.store(), client)
    outcomes_df = deliver.push_pending(backlog.store(), client, at(5000))
    assert values(
        outcomes_df.groupBy("server", "outcome").count(), "server", "outcome", "count"
    ) == [
        *[("good", "sent", 20), ("patchy", "failed", 1), ("patchy", "sent", 19)],
        ("stranger", "no_user", 20),
    ]
    assert values(backlog.store().audit.read(), "audit_id") == list(range(1, 40))
    movie_cursors_df = backlog.store().cursors.read().where("item_type = 'Movie'")
    assert values(movie_cursors_df, "server", "last_sync") == [
        *[("good", 199), ("patchy", 900)],
        ("source", 5000),
    ]
    sent_requests = client.requests("POST")
    assert len(sent_requests) == 40
    assert len({(request["server"], request["task"]) for request in sent_requests}) == 2


def test_requests_are_parallel_across_servers_and_sequential_per_server(
    backlog, tmp_path
):
    outcomes_df = deliver.mark_unplayed_as_played(
        backlog.store(), ConcurrencyCheckingClient(tmp_path)
    )
    assert values(outcomes_df, "status_code") == [200] * 40


def test_jobs_read_state_written_by_upstream_jobs(workspace):
    workspace.land(
        media_servers=[server("a"), server("b")],
        fetches=[make_fetch(1, "a")],
        item_pages=[page(1, [item()])],
        item_feed=[report(1, "b", played=300)],
    )
    ingest.ingest_fetches(workspace.store())
    ingest.ingest_feed(workspace.store())
    outcomes_df = deliver.push_pending(workspace.store(), dry_run, at(5000))
    assert values(outcomes_df, "server", "watched_date") == [("a", 300)]


def test_cursors_rewind_after_writes_hold_after_failures_and_advance_when_idle(
    workspace,
):
    server_names = ["idle", "written", "failed", "ancient"]
    workspace.land(
        media_servers=map(server, server_names),
        sync_cursors=[make_cursor(name, 900) for name in server_names],
        deliveries=[
            *[delivery(n, server="written", watched_date=100 * n) for n in (2, 3)],
            *[delivery(4, server="failed"), delivery(5, None, server="failed")],
            delivery(6, server="ancient", watched_date=1),
        ],
    )
    deliver.book_cursors(workspace.store())
    movie_cursors_df = workspace.store().cursors.read().where("item_type = 'Movie'")
    assert dict(values(movie_cursors_df, "server", "last_sync")) == {
        "idle": 3000,
        "written": 199,
        "failed": 900,
        "ancient": 900,
    }


def test_successful_writes_are_audited_once_without_rewriting_the_log(workspace):
    workspace.land(
        deliveries=[delivery(1), delivery(1), delivery(2, 500), delivery(3, None)]
    )
    assert values(
        deliver.book_audit_rows(workspace.store()), "delivery_id", "audit_id"
    ) == [(1, 1)]
    original_files = {
        path: path.read_bytes() for path in Path(workspace.state_dir).rglob("*.parquet")
    }
    assert deliver.book_audit_rows(workspace.store()).isEmpty()
    workspace.land(deliveries=[delivery(4)])
    assert values(
        deliver.book_audit_rows(workspace.store()), "delivery_id", "audit_id"
    ) == [(4, 2)]
    assert all(path.read_bytes() == content for path, content in original_files.items())


@pytest.mark.parametrize(
    "job", [ingest.ingest_feed, ingest.ingest_fetches, ingest.prune_unlisted]
)
def test_incremental_merge_shuffles_only_changed_rows(workspace, monkeypatch, job):
    item_fields = {
        n: {"local_id": str(n), "item_type": ITEM_TYPES[n % 2]} for n in range(400)
    }
    workspace.land(
        stored_copies=[
            copy(name, **fields) for name in "ab" for fields in item_fields.values()
        ],
        item_feed=[report(1, "c", played=5)],
        fetches=[make_fetch(1, "b")],
        item_pages=[page(1, [item(0, played=9)])],
    )
    ingest.ingest_feed(workspace.store())
    operators = []

    def write_and_capture_plan(df, *args, **kwargs):
        write_bucketed(df, *args, **kwargs)
        operators.extend(iter_plan_operators(df))

    monkeypatch.setattr("instep.sinks.state.write_bucketed", write_and_capture_plan)
    with settings(workspace.spark, cluster_like_settings(partitions=7)):
        job(workspace.store())
    (scan_ancestors,) = [
        ancestors
        for node, ancestors in operators
        if node.nodeName().startswith("Scan")
        and "watched_progress" in node.schema().toDDL()
    ]
    assert "SortMergeJoin" in scan_ancestors and not any(
        "Exchange" in name for name in scan_ancestors
    )
    latest_snapshot = max(Path(workspace.state_dir).glob("library/*"))
    row_counts = [
        pq.read_metadata(file).num_rows for file in latest_snapshot.glob("*/*.parquet")
    ]
    assert (
        len(row_counts) == 4 * len(ITEM_TYPES) and max(row_counts) < sum(row_counts) / 4
    )
    assert sum(row_counts) == (801 if job is ingest.ingest_feed else 801 - 199)
    assert workspace.spark.catalog.listTables() == []
    household_df = workspace.store().library.read(
        of=make_df(workspace.spark, "fetches", [make_fetch(1)])
    )
    assert household_df.count() == sum(row_counts)
