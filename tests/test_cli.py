"""Tests for the command-line interface."""

import pytest

from instep.cli import JOBS, main
from tests.support import at, call, copy, make_fetch, item, page, server, values


def folder_args(workspace) -> list[str]:
    return ["--input", workspace.data_dir, "--state", workspace.state_dir]


@pytest.mark.parametrize("command", JOBS)
def test_every_job_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--state" in capsys.readouterr().out


def test_push_requires_explicit_client_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["push", "--input", "in", "--state", "out"])
    assert "--dry-run" in capsys.readouterr().err


def test_sync_exits_1_on_errors_and_rerun_is_noop(workspace, capsys):
    workspace.land(
        media_servers=[server("a"), server("b")],
        fetches=[make_fetch(1, "a"), make_fetch(2, "b")],
        item_pages=[page(1, [item()])],
    )
    command = [
        "sync-once",
        *folder_args(workspace),
        "--client",
        "instep.client:dry_run",
    ]
    assert main(command) == 1
    assert "missing_page" in capsys.readouterr().out
    assert main(command) == 0


@pytest.mark.parametrize(("write_status", "exit_code"), [(204, 0), (500, 1)])
def test_push_exits_1_on_write_failure(workspace, write_status, exit_code):
    servers = [server("a", write_status=write_status)]
    workspace.land(media_servers=servers, stored_copies=[copy("a"), copy("b", 5)])
    assert main(["push", *folder_args(workspace), "--dry-run"]) == exit_code


@pytest.mark.parametrize("command", ["live-once", "daemon", "stream-sync"])
def test_live_or_streaming_sync_exits_1_on_fetch_failure(workspace, command):
    workspace.land(
        households=[{"household_id": 1, "started_at": at(0)}],
        media_servers=[server("a")],
        fetches=[make_fetch(1)],
        webhook_calls=[],
    )
    assert main([command, *folder_args(workspace), "--dry-run"]) == 1


def test_rejects_changed_bucket_count_and_invalid_state_dir(workspace):
    command = ["publish-request-log", *folder_args(workspace)]
    assert main([*command, "--buckets", "4"]) == main(command) == 0
    with pytest.raises(ValueError, match="has 4 buckets"):
        main([*command, "--buckets", "8"])
    non_state_dir = workspace.land(request_log=[]).data_dir
    with pytest.raises(ValueError, match="neither empty nor a state folder"):
        main([*command, "--state", non_state_dir])


def test_stream_drains_input_and_tables_can_be_exported(workspace, tmp_path):
    assert (
        main(
            [
                "stream-throttle",
                *folder_args(workspace.land(webhook_calls=[call(1, 0)])),
            ]
        )
        == 0
    )
    for table in ("trigger_decisions", "cooldowns"):
        output = str(tmp_path / table)
        main(["table", table, "--state", workspace.state_dir, "--output", output])
        assert values(workspace.spark.read.parquet(output), "call_id") == [1]


def test_queries_can_be_listed_and_exported(workspace, tmp_path, capsys):
    main(["queries"])
    assert "plan_all_updates" in capsys.readouterr().out
    workspace.land(stored_copies=[copy("a"), copy("b", 5)])
    output = str(tmp_path / "plan")
    main(
        ["query", "plan_all_updates", "--input", workspace.data_dir, "--output", output]
    )
    assert values(workspace.spark.read.parquet(output), "server", "watched_date") == [
        ("a", 5)
    ]
