"""Ingestion queries: server settings, users, pages and fetch results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from instep.client import Client
from instep.functions.times import to_watched_date
from instep.model import COPY_KEY, SERVER_KEY
from instep.operators.cursors import scopes_of, with_cursor
from instep.operators.history import find_late_plays, diff_snapshots
from instep.operators.schedule import next_cycles, plan_fetches
from instep.operators.settings import broken_settings
from instep.queries import read
from instep.reports.fetches import (
    summarize_cycle_status,
    compute_freshness,
    get_latest_inventory,
)
from instep.sources.live import fetch_pages
from instep.sources.pages import PAGE_KEY, explode_page_items
from instep.sources.paging import Scan, is_full_fetch, evaluate_fetches
from instep.sources.tables import InputFolder
from instep.sources.users import resolve_accounts


def _read_fetches_and_pages(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> list[DataFrame]:
    """Read the fetches, optionally filtered by ``predicate``, and all pages."""
    inputs = InputFolder(spark, data_dir)
    fetches = inputs.read("fetches")
    return [fetches if predicate is None else fetches.where(predicate), inputs.pages()]


def _load_fetched_items(
    spark: SparkSession, data_dir: str, predicate: Column, client: Client | None
) -> DataFrame:
    """Load the retained items of matching fetches from landed pages, or via ``client`` if given."""
    fetches = read(spark, data_dir, "fetches").where(predicate)
    if client is None:
        pages = InputFolder(spark, data_dir).pages()
    else:
        accounts = resolve_accounts(read(spark, data_dir, "media_servers"))
        fetches, pages, _ = fetch_pages(fetches, accounts, client)
    watched_date = to_watched_date(col("played_at")).alias("watched_date")
    scan = Scan(fetches, pages, brief=True)
    return scan.items_of(scan.results, once=True).select(
        *PAGE_KEY, "item_no", *COPY_KEY, watched_date
    )


def validate_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start-up validation errors in household and server settings."""
    inputs = InputFolder(spark, data_dir)
    return broken_settings(inputs.read("households"), inputs.read("media_servers"))


def resolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each server's configured account to a user id or a failure reason."""
    accounts = resolve_accounts(read(spark, data_dir, "media_servers"))
    return accounts.select(*SERVER_KEY, "outcome", "user_id")


def lookup_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every configured scope with its cursor, which is null if it was never synced."""
    inputs = InputFolder(spark, data_dir)
    return with_cursor(
        scopes_of(inputs.read("media_servers")), inputs.read("sync_cursors")
    )


def choose_fetch_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode (full or delta), page size and cursor of each scope's next fetch."""
    inputs = InputFolder(spark, data_dir)
    cycles = next_cycles(inputs.read("households"), inputs.read("fetches"))
    return plan_fetches(
        cycles, inputs.read("media_servers"), inputs.read("sync_cursors")
    )


def scan_item_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all landed pages into items, with a marker row for each corrupt page."""
    return explode_page_items(InputFolder(spark, data_dir).pages())


def fetch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's outcome and its counts of pages read and items kept."""
    results = evaluate_fetches(*_read_fetches_and_pages(spark, data_dir))
    return results.select("fetch_id", "failure", "pages_read", "items_kept")


def scan_items_full(
    spark: SparkSession, data_dir: str, client: Client | None = None
) -> DataFrame:
    """Return the items of successful full fetches across all servers, tagged with their scope."""
    return _load_fetched_items(spark, data_dir, is_full_fetch(), client)


def scan_items_delta(
    spark: SparkSession, data_dir: str, client: Client | None = None
) -> DataFrame:
    """Return the items that successful delta fetches read before passing their cursor."""
    return _load_fetched_items(spark, data_dir, ~is_full_fetch(), client)


def cycle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetch errors per cycle and item type, and whether the type can be reconciled."""
    return summarize_cycle_status(
        evaluate_fetches(*_read_fetches_and_pages(spark, data_dir))
    )


def inventory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scope's item count as of its latest successful full fetch."""
    return get_latest_inventory(
        evaluate_fetches(*_read_fetches_and_pages(spark, data_dir, is_full_fetch()))
    )


def scope_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each configured scope was last fetched and whether it is failing repeatedly."""
    table_names = ("media_servers", "stored_copies", "sync_cursors")
    tables = [read(spark, data_dir, name) for name in table_names]
    return compute_freshness(
        evaluate_fetches(*_read_fetches_and_pages(spark, data_dir)), *tables
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items added, removed or changed between each scope's consecutive full fetches."""
    return diff_snapshots(
        Scan(*_read_fetches_and_pages(spark, data_dir, is_full_fetch()))
    )


def plays_missed_by_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays that were missed by a delta fetch and only ingested by the next full fetch."""
    return find_late_plays(Scan(*_read_fetches_and_pages(spark, data_dir), brief=True))
