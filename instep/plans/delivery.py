"""Jobs that push updates from the stored library to servers and record past deliveries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_seconds, when

from instep.client import Client
from instep.files import scratch_scope
from instep.functions.web import is_success_status
from instep.model import COPY_KEY, SCOPE_KEY
from instep.operators.audit import unaudited_writes
from instep.operators.cursors import (
    moved_cursor,
    replay_cursors,
    scopes_of,
    write_totals,
)
from instep.operators.reconcile import plan_updates, find_stale_copies
from instep.operators.requests import mark_played_requests, user_data_requests
from instep.plans.dispatch import Dispatch
from instep.plans.store import Store
from instep.scaling.sequences import with_global_row_number
from instep.sinks.logs import Log, Table
from instep.sinks.servers import Pacing
from instep.sources.tables import COPY_FIELDS, PLAYBACK_FIELDS, SCOPE_FIELDS
from instep.sources.users import resolve_accounts

PUSH_OUTCOMES = Table(
    "push_outcomes",
    f"{COPY_FIELDS}, {PLAYBACK_FIELDS}, sent_at TIMESTAMP, outcome STRING, status_code INT",
)
MARK_OUTCOMES = Table(
    "mark_played_outcomes",
    f"{COPY_FIELDS}, url_path STRING, status_code INT, ok BOOLEAN",
)
CURSOR_MOVES = Table(
    "cursor_moves",
    f"{SCOPE_FIELDS}, old_last_sync BIGINT, last_sync BIGINT, set_by STRING",
)


def build_user_dispatch(
    store: Store,
    outcomes: Log,
    client: Client,
    pacing: Pacing,
    order: Sequence[str] = (),
) -> Dispatch:
    """Build a dispatch that records ``outcome`` as ``sent``, ``failed`` or ``no_user`` (skipped)."""
    is_user_missing = col("user_id").isNull()
    outcome = (
        when(is_user_missing, "no_user")
        .when(is_success_status(), "sent")
        .otherwise("failed")
    )
    result_columns = {"outcome": outcome}
    return Dispatch(
        store,
        outcomes,
        client,
        pacing,
        result_columns,
        order=order,
        skip=is_user_missing,
    )


def push_pending(
    store: Store, client: Client, run_time: datetime, pacing: Pacing = Pacing()
) -> DataFrame:
    """Send all pending updates to configured servers, audit them and update the cursors.

    Returns the stored outcomes: ``sent``, ``failed``, or ``no_user`` if the server's account is
    unknown and the request was skipped. Scopes without updates get ``run_time`` as their cursor.
    """
    servers = store.inputs.read("media_servers")
    now = lit(run_time)
    requests = user_data_requests(
        plan_updates(store.library.read()), resolve_accounts(servers)
    )
    dispatch = build_user_dispatch(store, store.log(PUSH_OUTCOMES), client, pacing)
    with store.step("push") as step:
        rounds = dispatch.run(
            step, requests.where("configured").withColumn("sent_at", now)
        )
        store.extend_step(rounds)
        outcomes = dispatch.outcomes.read(since=step)
        totals = outcomes.groupBy(*SCOPE_KEY).agg(*write_totals())
        cursor = moved_cursor(unix_seconds(now)).alias("last_sync")
        cursor_updates = (
            scopes_of(servers)
            .join(totals, SCOPE_KEY, "left")
            .select(*SCOPE_KEY, cursor)
            .dropna()
        )
        store.move_cursors(step, cursor_updates)
    return outcomes


def mark_unplayed_as_played(
    store: Store, client: Client, pacing: Pacing = Pacing()
) -> DataFrame:
    """Mark unplayed copies of titles played elsewhere as played, and return the stored outcomes."""
    accounts = resolve_accounts(store.inputs.read("media_servers"))
    unplayed = (
        find_stale_copies(store.library.read())
        .where(col("watched_date") == 0)
        .select(*COPY_KEY)
    )
    requests = mark_played_requests(unplayed, accounts).dropna(subset="user_id")
    outcomes = store.log(MARK_OUTCOMES)
    dispatch = Dispatch(
        store, outcomes, client, pacing, {"ok": is_success_status()}, audited=False
    )
    with store.step("mark-played") as step:
        store.extend_step(dispatch.run(step, requests))
    return outcomes.read(since=step)


def book_cursors(store: Store) -> DataFrame:
    """Update the cursors by replaying the delivery log's cycles, and return each scope's change."""
    deliveries = store.inputs.read("deliveries")
    servers = store.inputs.read("media_servers")
    with store.step("advance-cursors") as step:
        cursor_updates = replay_cursors(
            store.cursors.read(before=step), deliveries, servers
        )
        cursor_updates = store.log(CURSOR_MOVES).append(step, cursor_updates)
        store.cursors.replace(step, cursor_updates.where(col("last_sync") > 0))
    return cursor_updates


@scratch_scope()
def book_audit_rows(store: Store) -> DataFrame:
    """Backfill the audit log with missing successful deliveries and return them with their ids."""
    audit_log = store.whole_audit_log()
    missing_rows = unaudited_writes(store.inputs.read("deliveries"), audit_log)

    def assign_audit_ids() -> DataFrame:
        return with_global_row_number(
            missing_rows, "audit_id", ["delivery_id"], store.highest_audit_id()
        )

    with store.step("append-audit") as step:
        appended_rows = store.audit.append(
            step, assign_audit_ids, notes="delivery_id BIGINT"
        )
    return appended_rows.select("delivery_id", *audit_log.columns)
