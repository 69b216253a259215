"""Jobs that write a new library version. The old one stays readable until the write completes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.files import scratch_scope, compute_aggregates
from instep.operators.library import (
    Prune,
    fetched_changes,
    unlisted_copies,
    upsert_copies,
    without_copies,
)
from instep.operators.normalize import (
    get_latest_reports,
    normalize_reports,
    rejected_reports,
)
from instep.operators.retirement import (
    find_updates_from_retired_servers,
    filter_configured_servers,
)
from instep.plans.store import Store
from instep.session import run_concurrently
from instep.sinks.logs import Table
from instep.sources.paging import Scan, is_full_fetch, is_successful
from instep.sources.tables import COPY_FIELDS, SCOPE_FIELDS

FAILED_FETCHES = Table(
    "failed_fetches",
    f"fetch_id BIGINT, {SCOPE_FIELDS}, cycle_no INT, failure STRING, error_kind STRING",
    key=["fetch_id"],
)
REJECTED_REPORTS = Table(
    "rejected_reports",
    f"arrival_id BIGINT, {COPY_FIELDS}, received_at TIMESTAMP, reject_reason STRING",
    key=["arrival_id"],
)
PRUNED_COPIES = Table(
    "pruned_copies",
    f"""{COPY_FIELDS}, name STRING, watched_date BIGINT, last_seen BIGINT, fetch_id BIGINT,
    cut_off BIGINT""",
)
REDIRECTED_UPDATES = Table(
    "redirected_updates",
    f"""{COPY_FIELDS}, retired_server STRING, retired_watched_date BIGINT, source_server STRING,
    watched_date BIGINT""",
)


@scratch_scope()
def ingest_fetches(store: Store, prune: Prune = Prune.AFTER_FULL) -> DataFrame:
    """Apply all successful landed fetches, record the failed ones, and return the new library."""
    scan = Scan(store.inputs.read("fetches"), store.inputs.pages(), in_place=True)
    with store.step("refresh-library") as step:
        changes = fetched_changes(store.library.read(before=step), scan, prune)
        item_count = compute_aggregates(
            scan.results.select("items_kept"), items=F.sum("items_kept")
        )["items"]
        library, _ = run_concurrently(
            store.spark,
            lambda: store.library.rewrite(
                step, upsert_copies, changes, arrivals=item_count or 0
            ),
            lambda: store.keyed(FAILED_FETCHES).replace(
                step, scan.results.where(~is_successful())
            ),
        )
    return library


def ingest_feed(store: Store) -> DataFrame:
    """Upsert the item feed, record rejected rows, and return the library with ``merge_action``."""
    reports = normalize_reports(store.inputs.read("item_feed"))
    with store.step("merge-feed") as step:
        merge = partial(
            store.library.rewrite, step, upsert_copies, get_latest_reports(reports)
        )
        library, _ = run_concurrently(
            store.spark,
            lambda: merge("merge_action STRING", arrivals=reports.count()),
            lambda: store.keyed(REJECTED_REPORTS).replace(
                step, rejected_reports(reports)
            ),
        )
    return library


@scratch_scope()
def prune_unlisted(store: Store) -> DataFrame:
    """Delete and return the copies missing from their scope's latest full fetch."""
    scan = Scan(
        store.inputs.read("fetches").where(is_full_fetch()),
        store.inputs.pages(),
        brief=True,
    )
    with store.step("prune") as step:
        library = store.library.read(before=step)
        pruned_copies = store.log(PRUNED_COPIES).append(
            step, unlisted_copies(library, scan)
        )
        store.library.rewrite(step, without_copies, pruned_copies)
    return pruned_copies


@scratch_scope()
def purge_retired_servers(store: Store) -> DataFrame:
    """Delete the copies and cursors of servers that are no longer configured.

    Retired servers are never fetched or pruned, so their orphaned copies would otherwise remain
    sources indefinitely. Returns the updates sourced from them, with the replacement source and
    date, if any.
    """
    servers = store.inputs.read("media_servers")
    with store.step("retire-servers") as step:
        library = store.library.read(before=step)
        cursors = store.cursors.read(before=step)
        updates, _, _ = run_concurrently(
            store.spark,
            lambda: store.log(REDIRECTED_UPDATES).append(
                step, find_updates_from_retired_servers(library, servers)
            ),
            lambda: store.library.replace(
                step, filter_configured_servers(library, servers)
            ),
            lambda: store.cursors.replace(
                step, filter_configured_servers(cursors, servers)
            ),
        )
    return updates
