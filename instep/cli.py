"""Command-line interface for running jobs and queries and inspecting state tables."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from instep import __version__, plans, queries, streaming
from instep.client import Client, HttpClient, FileApiKeyProvider, dry_run
from instep.functions.web import is_success_status
from instep.operators.library import Prune
from instep.plans import delivery, ingest, live, publish, sync
from instep.plans.store import Store
from instep.session import build_session
from instep.sinks.logs import Log, Table
from instep.sinks.servers import Pacing
from instep.sinks.state import KeyedTable
from instep.sources.listings import read_live_items
from instep.sources.live import look_up_accounts
from instep.sources.pages import land_pages
from instep.sources.tables import InputFolder
from instep.streaming.assembly import PageAssemblyStream
from instep.streaming.daemon import SyncDaemon
from instep.streaming.job import StreamJob
from instep.streaming.library import LibraryStream, PendingUpdatesStream
from instep.streaming.monitoring import FailedWritesStream, RequestMetricsStream
from instep.streaming.outbox import OutboxDeliveryStream, TriggeredSyncStream
from instep.streaming.scheduled import ScheduledDaemon
from instep.streaming.sync import SyncStream
from instep.streaming.triggers import BurstStream, ThrottleStream

# Every job takes a store; its remaining parameters determine its subcommand's options.
JOBS = {
    "sync-once": sync.run_first_cycles,
    "sync-cycles": sync.run_all_cycles,
    "refresh-library": ingest.ingest_fetches,
    "merge-feed": ingest.ingest_feed,
    "prune": ingest.prune_unlisted,
    "retire-servers": ingest.purge_retired_servers,
    "push": delivery.push_pending,
    "mark-played": delivery.mark_unplayed_as_played,
    "advance-cursors": delivery.book_cursors,
    "append-audit": delivery.book_audit_rows,
    "publish-metrics": publish.publish_metrics,
    "publish-request-log": publish.publish_request_log,
    "publish-history": publish.publish_history,
    "live-once": live.run_live_once,
    "daemon": SyncDaemon,
    "scheduled-daemon": ScheduledDaemon,
    "stream-sync": SyncStream,
    "stream-triggered-sync": TriggeredSyncStream,
    "stream-deliver": OutboxDeliveryStream,
    "stream-throttle": ThrottleStream,
    "stream-bursts": BurstStream,
    "stream-library": LibraryStream,
    "stream-pending": PendingUpdatesStream,
    "stream-pages": PageAssemblyStream,
    "stream-request-metrics": RequestMetricsStream,
    "stream-failed-writes": FailedWritesStream,
}

_PACING_OPTIONS = {
    "connections": "writes at once per server",
    "chunk_size": "writes to a server between two commits",
    "round_seconds": "how long the other servers wait for a slow one",
}


def _iter_public_members(package: ModuleType) -> Iterator[tuple[str, str, object]]:
    """Yield ``(module name, member name, value)`` for each public member of a package's modules."""
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        if not module.ispkg:
            members = vars(importlib.import_module(module.name)).items()
            yield from (
                (module.name, name, value) for name, value in members if name[0] != "_"
            )


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions defined in the ``instep.queries`` modules, keyed by name."""
    return {
        name: value
        for module_name, name, value in _iter_public_members(queries)
        if inspect.isfunction(value) and value.__module__ == module_name
    }


def read_state_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of a state table or published table in ``state_dir``."""
    for _, _, table in (*_iter_public_members(plans), *_iter_public_members(streaming)):
        if isinstance(table, Table) and table.name == name:
            return (KeyedTable if table.key else Log)(spark, state_dir, table).read()
    return publish.current_edition(spark, state_dir, name)


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _add_client_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--keys", help="talk HTTP, with API keys in KEYS/<household>/<server>"
    )
    group.add_argument("--client", help="use your own client, given as module:function")
    group.add_argument(
        "--dry-run", action="store_true", help="answer with recorded statuses"
    )


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> None:
    parser = subparsers.add_parser(
        name, help=_docstring_summary(job), description=_docstring_summary(job)
    )
    parser.add_argument("--input", required=True, help="the folder of input tables")
    parser.add_argument(
        "--state", required=True, help="the folder for the job's own tables"
    )
    parser.add_argument(
        "--buckets", type=int, help="household buckets of a new state folder"
    )
    parameters = inspect.signature(job).parameters
    if "client" in parameters:
        _add_client_options(parser)
        for option, help_text in _PACING_OPTIONS.items():
            flag = f"--{option.replace('_', '-')}"
            default = getattr(Pacing, option)
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
    if {"prune", "options"} & set(parameters):
        parser.add_argument(
            "--prune", type=Prune, choices=list(Prune), default=Prune.AFTER_FULL
        )
    if "keep_timers" in parameters:
        parser.add_argument(
            "--keep-timers", action="store_true", help="go on from stored ticks"
        )
    if inspect.isclass(job):
        parser.add_argument(
            "--every", help='keep running, with a batch every "30 seconds"'
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most new files in a batch"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="instep", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        _add_job_parser(subparsers, name, job)
    subparsers.add_parser("queries", help="List the queries.")
    query = subparsers.add_parser(
        "query", help="Run a query, and show its first rows or save it."
    )
    query.add_argument("name", choices=available_queries(), metavar="name")
    query.add_argument("--input", required=True, help="the folder of input tables")
    table = subparsers.add_parser(
        "table", help="Show the first rows of a job's table, or save it."
    )
    table.add_argument("name", help="the table's folder name in the state folder")
    table.add_argument("--state", required=True, help="the job's state folder")
    items = subparsers.add_parser(
        "items", help="Show what live servers hold now, or save it."
    )
    items.add_argument("--input", required=True, help="the folder with media_servers")
    items.add_argument(
        "--household", type=int, nargs="+", required=True, help="whose servers"
    )
    items.add_argument(
        "--where", default="true", help="a condition, such as server = 'attic'"
    )
    items.add_argument("--since", type=int, help="only plays since this epoch second")
    _add_client_options(items)
    landing = subparsers.add_parser(
        "land-pages", help="Add pages to an input folder, by fetch."
    )
    landing.add_argument(
        "--pages", required=True, help="a folder with the new item_pages"
    )
    landing.add_argument("--input", required=True, help="the folder of input tables")
    for subparser in (query, table, items):
        subparser.add_argument("--output", help="a new folder for all rows, as Parquet")
    return parser


def _client(args: argparse.Namespace) -> Client:
    if args.keys:
        return HttpClient(FileApiKeyProvider(args.keys))
    return pkgutil.resolve_name(args.client) if args.client else dry_run


def _pacing_from_args(args: argparse.Namespace) -> Pacing:
    return Pacing(**{name: getattr(args, name) for name in _PACING_OPTIONS})


def _get_failures(result: object) -> DataFrame | None:
    """Return a finished job's failed households, scopes or writes, or None if not tracked."""
    if hasattr(type(result), "failures"):
        return result.failures()
    if isinstance(result, DataFrame) and "status_code" in result.columns:
        return result.where(~is_success_status())
    return None


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    job = JOBS[args.command]
    inputs = InputFolder(spark, args.input)
    arg_factories = {
        "store": lambda: Store(inputs, args.state, args.buckets),
        "client": lambda: _client(args),
        "options": lambda: sync.SyncOptions(args.prune, pacing=_pacing_from_args(args)),
        "prune": lambda: args.prune,
        "pacing": lambda: _pacing_from_args(args),
        "keep_timers": lambda: args.keep_timers,
        "clock": lambda: partial(datetime.now, UTC),
        "run_time": lambda: datetime.now(UTC),
    }
    param_names = arg_factories.keys() & inspect.signature(job).parameters.keys()
    result = job(**{name: arg_factories[name]() for name in param_names})
    if isinstance(result, StreamJob):
        result.start(args.every, args.files_per_batch).awaitTermination()
    failures = _get_failures(result)
    if failures is None or failures.isEmpty():
        return 0
    print(
        f"{failures.count()} failures, all recorded in the state folder. The first are:"
    )
    failures.show(truncate=40)
    return 1


def _fetch_live_items(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    servers = InputFolder(spark, args.input).read("media_servers")
    client = _client(args)
    selected_servers = servers.where(servers["household_id"].isin(args.household))
    accounts, _ = look_up_accounts(selected_servers, client)
    return read_live_items(accounts, client, args.since).where(args.where)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a job failed to sync a scope or send a write."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in available_queries().items():
            print(f"{name:27} {_docstring_summary(query)}")
        return 0
    spark = build_session()
    if args.command in JOBS:
        return _run_job(spark, args)
    if args.command == "land-pages":
        land_pages(InputFolder(spark, args.pages).read("item_pages"), args.input)
        return 0
    if args.command == "items":
        df = _fetch_live_items(spark, args)
    elif args.command == "table":
        df = read_state_table(spark, args.state, args.name)
    else:
        df = available_queries()[args.name](spark, args.input)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)
    return 0
