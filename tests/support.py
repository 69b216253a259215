"""Helpers for building small tables and comparing results."""

import itertools
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from instep.plans.store import Store
from instep.queries import sql
from instep.sinks.logs import Part, StepFolders
from instep.sources.tables import SCHEMAS, InputFolder

_file_numbers = itertools.count(1)


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def written(seconds: float) -> str:
    """Format epoch seconds as a media server timestamp string."""
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%f0Z")


_DEFAULT_SCOPE = {"household_id": 1, "server": "a", "item_type": "Movie"}
_DEFAULT_PLAYBACK = {
    "watched_date": 0,
    "watched_progress": 0.0,
    "watched_position_ticks": 0,
    "is_favorite": False,
}


def copy(server: str, watched_date: int = 0, **values) -> dict:
    """Build a ``stored_copies`` row for the default movie, with ``values`` as overrides."""
    names = {
        "local_id": "1",
        "name": "Night Ferry",
        "series_name": "",
        "season_name": "",
    }
    metadata = {"imdb_id": 42, "runtime": 5000, "last_seen": 0}
    fields = {"server": server, "watched_date": watched_date}
    return _DEFAULT_SCOPE | _DEFAULT_PLAYBACK | names | metadata | fields | values


def server(name: str, **values) -> dict:
    """Build a ``media_servers`` row for a server that has a valid user and accepts writes."""
    users = json.dumps([{"Name": "kim", "Id": f"kim-on-{name}"}])
    config = {"url": f"https://{name}.example", "user_name": "kim", "users_json": users}
    return {"household_id": 1, "server": name, "write_status": 204} | config | values


def make_fetch(fetch_id: int, server: str = "a", **values) -> dict:
    """Build a ``fetches`` row for a full fetch in cycle 0, started at epoch second 1000."""
    fields = {"fetch_id": fetch_id, "server": server, "cycle_no": 0}
    return _DEFAULT_SCOPE | fields | {"page_size": 25, "started_at": at(1000)} | values


def item(local_id: object = "1", played: float | None = None, **values) -> dict:
    """Build an item payload as returned by the media server API."""
    user_data = {} if played is None else {"LastPlayedDate": written(played)}
    metadata = {
        "Name": "Night Ferry",
        "RunTimeTicks": 5000,
        "ProviderIds": {"Imdb": "tt0000042"},
    }
    return {"Id": str(local_id), "UserData": user_data} | metadata | values


def page(
    fetch_id: int, items: list, start_index: int = 0, total: int | None = None, **values
) -> dict:
    """Build an ``item_pages`` row; omitting ``total`` makes it the last page."""
    total = start_index + len(items) if total is None else total
    body = json.dumps(
        {"Items": items, "TotalRecordCount": total, "StartIndex": start_index}
    )
    fields = {"fetch_id": fetch_id, "start_index": start_index, "landed_at": at(1001)}
    return fields | {"body": body} | values


def report(
    arrival_id: int, server: str = "a", played: float | None = None, **values
) -> dict:
    """Build an ``item_feed`` row received at epoch second ``2000 + arrival_id``."""
    fields = {
        "arrival_id": arrival_id,
        "server": server,
        "received_at": at(2000 + arrival_id),
    }
    metadata = {"local_id": "1", "name": "Night Ferry", "runtime": 5000}
    user_data = {"last_played_date": None if played is None else written(played)}
    return (
        _DEFAULT_SCOPE
        | fields
        | metadata
        | {"provider_ids": {"imdb": "42"}, "user_data": user_data}
        | values
    )


def call(call_id: int, second: float, **values) -> dict:
    """Build a ``webhook_calls`` row for a POST request."""
    fields = {"call_id": call_id, "household_id": 1, "ts": at(second)}
    return fields | {"event_source": "webhook", "http_method": "POST"} | values


def delivery(delivery_id: int, status_code: int | None = 200, **values) -> dict:
    """Build a ``deliveries`` row for a write sent at epoch second ``3000 + delivery_id``."""
    timestamps = {"cycle_started_at": at(3000), "sent_at": at(3000 + delivery_id)}
    fields = {"delivery_id": delivery_id, "local_id": "1", "status_code": status_code}
    return (
        _DEFAULT_SCOPE
        | _DEFAULT_PLAYBACK
        | timestamps
        | fields
        | {"watched_date": 100}
        | values
    )


def request(request_id: int, second: float, **values) -> dict:
    """Build a ``request_log`` row for a successful request."""
    fields = {
        "request_id": request_id,
        "household_id": 1,
        "server": "a",
        "ts": at(second),
    }
    response = {"status_code": 200, "duration_s": 0.5}
    return (
        fields
        | {"http_method": "GET", "url": "https://a.example/Users"}
        | response
        | values
    )


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema; missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


class Workspace:
    """Sibling input and state directories, with support for landing input files incrementally."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.data_dir = str(root / "input")
        self.state_dir = str(root / "state")

    def land(self, **tables: Iterable[dict]) -> "Workspace":
        """Append one Parquet file to each table, with strictly increasing modification times."""
        for table, rows in tables.items():
            file_number = next(_file_numbers)
            path = Path(
                self.data_dir, f"{table}.parquet", f"part-{file_number:06d}.parquet"
            )
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(_to_arrow_table(table, rows), path)
            os.utime(path, (1_700_000_000 + file_number,) * 2)
        return self

    def store(self) -> Store:
        """Open a new Store instance, as a job does on startup."""
        return Store(InputFolder(self.spark, self.data_dir), self.state_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    rows = _sorted_rows(df.select(*columns).toArrow())
    return rows if len(columns) > 1 else [value for (value,) in rows]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in an input directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
            else:
                connection.register(table, _to_arrow_table(table, []))
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            a == b
            or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b))
            for a, b in zip(actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the DataFrame matches the named SQL statement's result and is not empty."""
    expected = run_sql(data_dir, sql.build_statement(name))
    assert expected.num_rows, "an empty result shows nothing"
    assert_same_rows(df.toArrow(), expected)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def cluster_like_settings(partitions: int) -> dict[str, object]:
    """Return Spark settings that partition and shuffle small tables as if they were large."""
    return {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopped_before(table: str) -> Iterator[None]:
    """Inject and expect a crash when a job starts writing ``table``, leaving partial output."""
    original_write = StepFolders.write

    def write_or_crash(folders: StepFolders, step: int, *args) -> Part:
        if Path(folders.folder).name in (table, f"{table}_changes"):
            partial_dir = Path(folders.folder, f"{step:09d}-partial")
            partial_dir.mkdir(parents=True, exist_ok=True)
            (partial_dir / "part-0.parquet").write_text(
                "made-up remains of an interrupted write"
            )
            raise SimulatedCrash(f"stopped before {table}")
        return original_write(folders, step, *args)

    write_patch = patch.object(StepFolders, "write", write_or_crash)
    with write_patch, pytest.raises(Exception, match="stopped before"):
        yield


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    return sum_stage_metric(spark, action, "inputRecords")


def sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    """Run an action and sum a metric, such as ``shuffleWriteBytes``, across its stages."""
    context = spark.sparkContext._jsc.sc()

    def get_metric_by_stage() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, [])
        stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        return {stage.stageId(): getattr(stage, metric)() for stage in stages}

    baseline = get_metric_by_stage()
    action()
    return sum(
        value
        for stage_id, value in get_metric_by_stage().items()
        if stage_id not in baseline
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    baseline = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - baseline


def iter_plan_operators(df: DataFrame) -> Iterator[tuple]:
    """Run a query and yield each operator in its final physical plan with its ancestors' names."""

    def walk(node, ancestors: tuple[str, ...]) -> Iterator[tuple]:
        yield node, ancestors
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif name.endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = map(node.children().apply, range(node.children().size()))
        for child in children:
            yield from walk(child, (*ancestors, name))

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan(), ())
