"""Tests for the live sync daemon using fake servers and a fake clock."""

from threading import Semaphore
from unittest.mock import patch

from instep.streaming.daemon import SyncDaemon
from tests.servers import FakeServers
from tests.support import (
    at,
    call,
    item,
    count_rows_read,
    server,
    stopped_before,
    values,
)


class DaemonHarness:
    """Runs the daemon for two households: one on a five-minute timer, one with invalid config."""

    def __init__(self, workspace, servers_dir):
        self.workspace = workspace.land(
            households=[
                {"household_id": 1, "started_at": at(0)},
                {"household_id": 2, "sync_interval_mins": 1, "started_at": at(0)},
            ],
            media_servers=[server("a"), server("b"), server("a", household_id=2)],
            webhook_calls=[],
        )
        self.servers = FakeServers(
            servers_dir, {"a": [item("x", played=500)], "b": [item("y")]}
        )
        self.now, self.seen = 0, 0
        self.restart()

    def restart(self, **options):
        store = self.workspace.store()
        self.daemon = SyncDaemon(
            store, self.servers, clock=lambda: at(self.now), **options
        )

    def run_at(self, epoch_seconds: int) -> set[str]:
        """Run one batch at the given time and return the types of GET request it sent."""
        self.now = epoch_seconds
        self.daemon.drain()
        requests = self.servers.requests("GET")
        new_requests, self.seen = requests[self.seen :], len(requests)
        assert all(request["household_id"] == 1 for request in new_requests)
        return {
            {None: "users", "25": "delta", "500": "full"}[r["query"].get("Limit")]
            for r in new_requests
        }

    def played_on_b(self) -> str:
        return self.servers.listing("b")[0]["UserData"]["LastPlayedDate"]


def test_syncs_on_timer_webhook_and_restart(workspace, tmp_path):
    harness = DaemonHarness(workspace, tmp_path)
    assert harness.run_at(1000) == {"users", "full"}
    assert harness.played_on_b() == "1970-01-01T00:08:20Z"

    harness.servers.movies["a"] = [item("x", played=1080)]
    workspace.land(webhook_calls=[call(1, 1090)])
    assert harness.run_at(1100) == {"delta"}
    assert harness.played_on_b() == "1970-01-01T00:18:00Z"

    workspace.land(webhook_calls=[call(2, 1110)])
    assert harness.run_at(1299) == set()
    assert harness.run_at(1300) == {"delta"}

    harness.restart()
    harness.servers.movies["a"] = []
    assert harness.run_at(1310) == {"users", "full"}
    assert values(harness.daemon.store.library.read(), "server", "watched_date") == [
        ("b", 1080)
    ]
    assert values(harness.daemon.store.audit.read(), "change_date") == [1000, 1100]
    assert len(harness.servers.requests("POST")) == 2
    assert values(harness.daemon.cycles.read(), "started_at", "cycle_no", "cause") == [
        (at(1000), 0, "start"),
        (at(1100), 1, "trigger"),
        (at(1300), 2, "timer"),
        (at(1310), 0, "start"),
    ]


def test_daemon_keeps_running_batches_without_webhook_calls(workspace, tmp_path):
    workspace.land(households=[], media_servers=[], webhook_calls=[])
    clock_calls = Semaphore(0)

    def clock():
        clock_calls.release()
        return at(0)

    query = SyncDaemon(workspace.store(), FakeServers(tmp_path), clock=clock).start(
        every="1 second"
    )
    try:
        assert all(clock_calls.acquire(timeout=120) for _ in range(3))
    finally:
        query.stop()


def test_interrupted_cycle_resumes_from_stored_pages(workspace, tmp_path):
    harness = DaemonHarness(workspace, tmp_path)
    with stopped_before("sync_outcomes"):
        harness.run_at(1000)
    harness.restart()
    harness.servers.down = ("a",)
    harness.run_at(2000)
    assert harness.played_on_b() == "1970-01-01T00:08:20Z"
    assert values(harness.daemon.store.library.read(), "watched_date") == [500, 500]
    assert values(harness.daemon.sync.reports.read(), "errors") == [[], ["fetch_error"]]


def test_idle_batches_skip_timer_reads_and_persisted_timers_survive_restart(
    workspace, tmp_path
):
    harness = DaemonHarness(workspace, tmp_path)
    harness.run_at(1000)
    harness.restart(keep_timers=True)
    assert harness.run_at(1100) == set()
    with patch.object(
        harness.daemon.timers, "read", wraps=harness.daemon.timers.read
    ) as read_spy:
        assert count_rows_read(workspace.spark, lambda: harness.run_at(1200)) <= 3
        assert not read_spy.called
        workspace.land(media_servers=[server("b", household_id=2)])
        assert harness.run_at(1250) == set() and read_spy.called
    assert harness.run_at(1300) == {"users", "delta"}
    assert values(harness.daemon.cycles.read(), "cycle_no", "cause") == [
        (0, "start"),
        (1, "timer"),
    ]
