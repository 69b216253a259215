"""A Spark data source that exposes live server listings as a table, with filter pushdown.

Filters on household, server and item type are pushed down to limit which listings are requested.
This suits ad hoc queries over a few households. To sync all households, use ``fetch_pages``, which
persists the responses and never collects the server list to the driver.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, when
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    Not,
    StringStartsWith,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from instep.client import REQUESTS_PER_TASK, Client
from instep.model import ITEM_TYPES, SCOPE_KEY, SERVER_KEY
from instep.operators.schedule import DELTA_PAGE_SIZE, FULL_PAGE_SIZE
from instep.sources.live import ANSWER, answers_to
from instep.sources.pages import decode_pages, item_fields
from instep.sources.paging import extract_accepted_items

# Maximum servers per table, since Spark plans a data source's partitions on the driver.
MAX_SERVERS = 10_000


def _to_scope_predicate(condition: Filter) -> Callable[[dict], bool] | None:
    """Convert a Spark filter to a predicate on a scope, or return None if it is unsupported."""
    if isinstance(condition, Not):
        predicate = _to_scope_predicate(condition.child)
        return predicate and (lambda scope: not predicate(scope))
    column = ".".join(condition.attribute)
    match condition:
        case EqualTo(value=value) if column in SCOPE_KEY:
            return lambda scope: scope[column] == value
        case In(value=values) if column in SCOPE_KEY and None not in values:
            return lambda scope: scope[column] in values
        case StringStartsWith(value=prefix) if column in SCOPE_KEY:
            return lambda scope: scope[column].startswith(prefix)
    return None


class ListingReader(DataSourceReader):
    """Reads raw pages for the given page ranges; each task paginates several concurrently."""

    def __init__(self, page_ranges: list[dict], client: Client):
        self._stretches = page_ranges
        self._client = client

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if predicate := _to_scope_predicate(condition):
                self._stretches = list(filter(predicate, self._stretches))
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        offsets = sorted({page_range["start"] for page_range in self._stretches})
        stripes = (
            [r for r in self._stretches if r["start"] == offset] for offset in offsets
        )
        batches = [
            batch for stripe in stripes for batch in batched(stripe, REQUESTS_PER_TASK)
        ]
        return [InputPartition(batch) for batch in batches or [()]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return answers_to(partition.value, self._client)


def _stretches(accounts: DataFrame, since: int | None, stride: int) -> list[dict]:
    resolved_accounts = accounts.dropna(subset="user_id").select(
        *SERVER_KEY, "url", "user_id"
    )
    if len(servers := resolved_accounts.take(MAX_SERVERS + 1)) > MAX_SERVERS:
        raise ValueError(f"choose at most {MAX_SERVERS} servers, or use fetch_pages")
    size = FULL_PAGE_SIZE if since is None else DELTA_PAGE_SIZE
    options = {
        "fetch_id": None,
        "since": since,
        "page_size": size,
        "end": None,
        "stride": stride,
    }
    return [
        {**server.asDict(), **options, "item_type": item_type, "start": stripe * size}
        for server in servers
        for item_type in ITEM_TYPES
        for stripe in range(stride)
    ]


def read_live_items(
    accounts: DataFrame,
    client: Client,
    since: int | None = None,
    tasks_per_scope: int = 1,
) -> DataFrame:
    """Read the current items from each server with a known user.

    ``since`` (epoch seconds) limits the result to items played since then.

    Every Spark action queries the servers again. A failed request or corrupt page ends its listing
    with one row that has a ``failure`` and no item. A full listing's pages are assigned round-robin
    to ``tasks_per_scope`` tasks; a delta is read by a single task, and only up to its cutoff.

    Requires ``spark.sql.python.filterPushdown.enabled``, which ``build_session`` sets.
    """
    if tasks_per_scope < 1:
        raise ValueError("tasks_per_scope must be at least 1")
    page_ranges = _stretches(accounts, since, tasks_per_scope if since is None else 1)
    source_name = f"instep_listings_{uuid.uuid4().hex}"

    class Listings(DataSource):
        """Captures the client and page ranges in a closure, since options must be strings."""

        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return from_arrow_schema(ANSWER)

        def reader(self, schema: StructType) -> DataSourceReader:
            return ListingReader(page_ranges, client)

    accounts.sparkSession.dataSource.register(Listings)
    # Always add a filter: an unfiltered query would reuse the previous query's planned partitions.
    responses = (
        accounts.sparkSession.read.format(source_name).load().where(isnotnull("server"))
    )
    request_columns = {"since": lit(since).cast("long"), "landed_at": col("asked_at")}
    failure = coalesce("error_kind", when(col("corrupt"), "corrupt_page"))
    fallbacks = {
        "items": array(lit(None)),
        "play_times": array(lit(None)),
        "since": None,
    }
    masked_columns = {
        name: when(failure.isNull(), col(name)).otherwise(value)
        for name, value in fallbacks.items()
    }
    pages = decode_pages(
        responses.withColumns(request_columns), *SCOPE_KEY, "since", "error_kind"
    )
    flagged_pages = pages.withColumns({"failure": failure, **masked_columns})
    return extract_accepted_items(flagged_pages, [*SCOPE_KEY, "failure"], item_fields())
