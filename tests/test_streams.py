"""Tests that streams match their reference SQL across batches, restarts and mid-batch failures."""

from pathlib import Path
from random import Random

import pytest

from instep.client import dry_run
from instep.streaming.library import PendingUpdatesStream
from instep.streaming.monitoring import FailedWritesStream, RequestMetricsStream
from instep.streaming.outbox import OutboxDeliveryStream, TriggeredSyncStream
from instep.streaming.sync import SyncStream
from tests.servers import FakeServers
from tests.support import (
    assert_matches_sql,
    at,
    call,
    copy,
    make_fetch,
    item,
    page,
    report,
    request,
    count_rows_read,
    server,
    stopped_before,
    values,
)


def split_into_three_batches(
    rows: list[dict], num_duplicates: int = 20
) -> list[list[dict]]:
    """Split rows into three batches, appending duplicates of the first rows to the last batch."""
    size = len(rows) // 3
    return [
        rows[:size],
        rows[size : 2 * size],
        rows[2 * size :] + rows[:num_duplicates],
    ]


def make_ordered_call_batches(awkward) -> list[list[dict]]:
    return split_into_three_batches(
        sorted(awkward["webhook_calls"], key=lambda row: (row["ts"], row["call_id"]))
    )


@pytest.fixture
def feed(workspace, awkward):
    """Runs a job over three batches. The second is stopped before a table, and then repeated."""

    def run_batches(make_job, stop_before_table: str, **batches: list[list[dict]]):
        def land_batch(index: int) -> None:
            workspace.land(
                **{
                    table: table_batches[index]
                    for table, table_batches in batches.items()
                }
            )

        workspace.land(
            **{table: rows for table, rows in awkward.items() if table not in batches}
        )
        land_batch(0)
        make_job(workspace.store()).drain()
        land_batch(1)
        with stopped_before(stop_before_table):
            make_job(workspace.store()).drain()
        land_batch(2)
        return make_job(workspace.store()).drain(files_per_batch=1)

    return run_batches


def test_sync_matches_sql(workspace, awkward, feed):
    fetch_batches = [
        [fetch for fetch in awkward["fetches"] if fetch["cycle_no"] in cycle_numbers]
        for cycle_numbers in ([0], [1, 2], [3, 7])
    ]
    job = feed(
        lambda store: SyncStream(store, dry_run), "cursors", fetches=fetch_batches
    )
    assert_matches_sql(job.scope_totals(), workspace.data_dir, "stream_sync")
    assert job.store.audit.read().count() == sum(
        values(job.scope_totals(), "updates_sent")
    )


def test_triggered_sync_and_throttling_match_sql(workspace, awkward, feed):
    job = feed(
        TriggeredSyncStream, "outbox", webhook_calls=make_ordered_call_batches(awkward)
    )
    assert_matches_sql(
        job.latest_updates(), workspace.data_dir, "stream_triggered_sync"
    )
    decisions_df = job.decisions.read()
    throttle_df = decisions_df.select("call_id", "household_id", "ts", "accepted")
    assert_matches_sql(throttle_df, workspace.data_dir, "stream_throttle_triggers")
    assert set(values(decisions_df, "client_ip")) == {"", "10.0.0.1", "10.0.0.3", "::1"}


def test_library_and_pending_updates_match_sql(workspace, awkward, feed):
    job = feed(
        PendingUpdatesStream,
        "pending_updates",
        item_feed=split_into_three_batches(awkward["item_feed"]),
    )
    library_df = job.library.table.read().drop("received_at")
    assert_matches_sql(library_df, workspace.data_dir, "stream_upsert_items")
    assert_matches_sql(job.pending.read(), workspace.data_dir, "stream_pending_updates")
    rejected_ids = values(job.rejected.read(), "arrival_id")
    assert len(rejected_ids) == len(set(rejected_ids)) > 0


def test_request_metrics_match_sql(workspace, awkward, feed):
    job = feed(
        RequestMetricsStream,
        "hourly_requests",
        request_log=split_into_three_batches(awkward["request_log"]),
    )
    assert_matches_sql(job.hourly.read(), workspace.data_dir, "stream_request_metrics")


def test_late_request_is_counted_in_its_event_time_window(workspace):
    for request_id, hour in enumerate([0, 1000, 1001, 0]):
        workspace.land(request_log=[request(request_id, hour * 3600 + 1)])
    hourly_df = (
        RequestMetricsStream(workspace.store()).drain(files_per_batch=1).hourly.read()
    )
    assert [count for _, count in values(hourly_df, "hour_start", "requests")] == [
        2,
        1,
        1,
    ]


def test_failed_writes_match_sql(workspace, awkward, feed):
    job = feed(
        FailedWritesStream,
        "failing_copies",
        deliveries=split_into_three_batches(awkward["deliveries"]),
    )
    assert_matches_sql(job.failing.read(), workspace.data_dir, "stream_failed_writes")


def test_outbox_delivery_matches_sql(workspace, awkward, feed, tmp_path):
    client = FakeServers(tmp_path)
    call_batches = make_ordered_call_batches(awkward)
    job = feed(
        lambda store: OutboxDeliveryStream(store, client),
        "audit_log",
        webhook_calls=call_batches,
    )
    assert_matches_sql(
        job.last_deliveries(), workspace.data_dir, "stream_deliver_outbox"
    )
    outcomes = values(job.outcomes.read(), "outcome")
    assert len(client.requests("POST")) == len(outcomes) - outcomes.count("no_user")
    assert job.store.audit.read().count() == outcomes.count("sent")


def test_update_is_resent_only_after_failure_or_new_copy_report(workspace, tmp_path):
    workspace.land(
        media_servers=[
            server("quiet"),
            server("refusing", write_status=500),
            server("reporting"),
        ],
        stored_copies=[
            copy("source", 100),
            *map(copy, ("quiet", "refusing", "reporting")),
        ],
        item_feed=[report(1, "reporting")],
        webhook_calls=[call(1, 1000)],
    ).land(webhook_calls=[call(2, 3000)])
    client = FakeServers(tmp_path)
    job = OutboxDeliveryStream(workspace.store(), client).drain(files_per_batch=1)
    target_servers = sorted(request["server"] for request in client.requests("POST"))
    assert target_servers == ["quiet", "refusing", "refusing", "reporting", "reporting"]
    assert values(job.last_deliveries(), "server", "call_id", "outcome") == [
        *[("quiet", 2, "sent"), ("refusing", 2, "failed")],
        ("reporting", 2, "sent"),
    ]
    assert values(job.failures(), "call_id") == [1, 2]
    assert job.waiting.read().isEmpty()


@pytest.mark.parametrize(
    "make_job",
    [
        PendingUpdatesStream,
        TriggeredSyncStream,
        lambda store: SyncStream(store, dry_run),
    ],
    ids=["pending", "triggered", "sync"],
)
def test_batch_for_one_percent_of_households_reads_under_ten_percent_of_library(
    workspace, make_job
):
    def land_batch(first_id: int, household_ids: list[int]) -> None:
        events = [
            (n, {"household_id": household_id})
            for n, household_id in enumerate(household_ids, first_id)
        ]
        workspace.land(
            item_feed=[report(n, played=500, **fields) for n, fields in events],
            webhook_calls=[call(n, 9000 + first_id, **fields) for n, fields in events],
            fetches=[
                make_fetch(n, since=1, cycle_no=first_id, **fields)
                for n, fields in events
            ],
            item_pages=[page(n, [item(played=500)]) for n, _ in events],
        )

    library = [
        copy(server_name, household_id=n, local_id=str(title_id), imdb_id=41 + title_id)
        for n in range(4000)
        for server_name in "abcde"
        for title_id in range(1, 5)
    ]
    workspace.land(stored_copies=library, media_servers=[])
    job, rng = make_job(workspace.store()), Random(1)
    for first_id, num_households in ((0, 1), (100, 400)):
        land_batch(first_id, rng.sample(range(4000), num_households))
        job.drain()
    assert list(Path(workspace.state_dir).glob("*library_changes/*"))
    land_batch(1000, rng.sample(range(4000), 40))
    assert 0 < count_rows_read(workspace.spark, job.drain) < len(library) / 10
