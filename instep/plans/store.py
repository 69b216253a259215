"""State tables shared by all batch jobs, so that one job can build on another's output."""

import secrets
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count_if, lit, try_divide
from pyspark.sql.pandas.types import to_arrow_schema

from instep.files import create_marker, list_dir, schema_of, compute_aggregates
from instep.model import COPY_KEY, HOUSEHOLD_KEY, SCOPE_KEY
from instep.sinks.logs import Log, IndexedLog, Table
from instep.sinks.state import (
    BUCKET_BYTES,
    DEFAULT_BUCKETS,
    DEFAULT_PAGE_ROWS,
    MAX_PAGE_ROWS,
    MIN_PAGE_ROWS,
    KeyedTable,
    BucketLayout,
)
from instep.sources.tables import SCHEMAS, InputFolder

LIBRARY = Table(
    "library",
    SCHEMAS["stored_copies"],
    COPY_KEY,
    partition_by=["item_type"],
    bucket_by="household_id",
)
CURSORS = Table("cursors", SCHEMAS["sync_cursors"], SCOPE_KEY)
AUDIT_LOG = Table("audit_log", SCHEMAS["audit_log"])
REQUEST_LOG = Table("request_log", SCHEMAS["request_log"])
OPERATION_LOG = Table("operation_log", SCHEMAS["operation_log"])


def approx_copies_per_household(is_copy: Column) -> Column:
    """Return an aggregate estimating the mean copies per household, or null with no households."""
    return try_divide(count_if(is_copy), approx_count_distinct("household_id", 0.1))


class Store:
    """Manages the library, cursor and log tables in a state directory.

    Until first written, the library and cursors fall back to the input tables ``stored_copies``
    and ``sync_cursors``, or are empty if those are missing. The input directory is never modified.

    Households are distributed across ``buckets``, and a micro-batch reads only the affected ones.
    The first job to use the directory sets the bucket count permanently, by default from the
    library's size. The same applies to the rows per page, the smallest read unit of a bucket.
    """

    def __init__(self, inputs: InputFolder, state_dir: str, buckets: int | None = None):
        self.inputs = inputs
        self.state_dir = state_dir
        self.spark = inputs.spark
        self._buckets = int(self.fixed("buckets") or self._fix_buckets(buckets))
        if buckets not in (None, self._buckets):
            raise ValueError(f"{state_dir} has {self._buckets} buckets")
        self._measured: list[tuple] | None = None
        self._sizing = Lock()
        self.audit = self.numbered_log(AUDIT_LOG, "audit_id")
        self.requests = self.log(REQUEST_LOG)
        self.operations = self.log(OPERATION_LOG)
        step, job, status = (
            self._last_marker(f"{state_dir}/steps") or "-1..done"
        ).split(".")
        self._last_step = self._reserved_to = int(step)
        self.interrupted_job = None if status == "done" else job

    @cached_property
    def library(self) -> KeyedTable:
        """The keyed table of all copies."""
        return self.keyed(LIBRARY, self.inputs.read_or_empty("stored_copies"))

    @cached_property
    def cursors(self) -> KeyedTable:
        """The keyed table of sync cursors, one per scope."""
        return self.keyed(CURSORS, self.inputs.read_or_empty("sync_cursors"))

    def _fix_buckets(self, buckets: int | None) -> str:
        if list_dir(self.spark, self.state_dir):
            raise ValueError(
                f"{self.state_dir} is neither empty nor a state folder with buckets"
            )
        size_bytes = self.inputs.size_of("stored_copies")
        default_buckets = (
            max(size_bytes // BUCKET_BYTES, 1) if size_bytes else DEFAULT_BUCKETS
        )
        return self.fix("buckets", str(buckets or default_buckets))

    def page_rows(self, avg_copies: float | None = None) -> int:
        """Return the rows per library page, set on first use from the mean copies per household.

        If ``avg_copies`` is omitted, it is estimated from ``stored_copies``.
        """
        with self._sizing:
            if not self.fixed("page_rows"):
                if avg_copies is None:
                    stored = self.inputs.read_or_empty("stored_copies").select(
                        *HOUSEHOLD_KEY
                    )
                    avg_copies = compute_aggregates(
                        stored, copies=approx_copies_per_household(lit(True))
                    )["copies"]
                num_rows = min(
                    max(round(avg_copies or DEFAULT_PAGE_ROWS), MIN_PAGE_ROWS),
                    MAX_PAGE_ROWS,
                )
                self.fix("page_rows", str(num_rows))
            return int(self.fixed("page_rows"))

    def fixed(self, setting: str) -> str | None:
        """Return the persisted value of a state directory setting, or None if it is unset."""
        return min(
            list_dir(self.spark, f"{self.state_dir}/settings/{setting}"), default=None
        )

    def fix(self, setting: str, value: str) -> str:
        """Persist a write-once setting if it is unset, and return its effective value."""
        if existing := self.fixed(setting):
            return existing
        create_marker(self.spark, f"{self.state_dir}/settings/{setting}/{value}")
        return value

    def log(self, table: Table) -> Log:
        """Open a job-specific append-only table."""
        return Log(self.spark, self.state_dir, table, self.timed)

    def numbered_log(self, table: Table, id_column: str) -> IndexedLog:
        """Open a job-specific append-only table that supports id lookups."""
        return IndexedLog(self.spark, self.state_dir, table, id_column, self.timed)

    def keyed(self, table: Table, initial: DataFrame | None = None) -> KeyedTable:
        """Open a job-specific keyed table."""
        layout = (
            BucketLayout(self._buckets)
            if initial is None
            else BucketLayout(self._buckets, self.page_rows)
        )
        return KeyedTable(
            self.spark, self.state_dir, table, initial, layout=layout, timer=self.timed
        )

    def whole_audit_log(self) -> DataFrame:
        """Return the union of the input audit log and this store's audit log."""
        return self.inputs.read_or_empty("audit_log").unionByName(self.audit.read())

    def whole_request_log(self) -> DataFrame:
        """Return the union of the input request log and this store's request log."""
        return self.inputs.read_or_empty("request_log").unionByName(
            self.requests.read()
        )

    def whole_operation_log(self) -> DataFrame:
        """Return the union of the input operation log and this store's operation log."""
        return self.inputs.read_or_empty("operation_log").unionByName(
            self.operations.read()
        )

    def highest_audit_id(self) -> int:
        """Return the maximum id in ``whole_audit_log``, or 0 if it is empty."""
        return max(self._highest_input_audit_id, self.audit.highest_id())

    @cached_property
    def _highest_input_audit_id(self) -> int:
        ids = self.inputs.read_or_empty("audit_log").select("audit_id")
        return compute_aggregates(ids, highest=F.max("audit_id"))["highest"] or 0

    def move_cursors(self, step: int, updates: DataFrame) -> None:
        """Upsert ``last_sync`` for the given scopes. The first write creates a full snapshot."""
        if self.cursors.has_snapshot(before=step):
            self.cursors.merge(step, updates)
        else:
            unchanged = self.cursors.read(before=step).join(
                updates, SCOPE_KEY, "left_anti"
            )
            self.cursors.replace(
                step, unchanged.unionByName(updates.select(*unchanged.columns))
            )

    @property
    def next_step(self) -> int:
        """The step number that ``step`` will yield next."""
        return self._last_step + (self.interrupted_job is None)

    @contextmanager
    def step(self, job: str) -> Iterator[int]:
        """Start a new step or resume an interrupted one, and yield its number for the job's writes.

        The job must read the tables as they were before that step. The tables may be inconsistent
        with each other until the step completes, so all other jobs are rejected.
        """
        if self.interrupted_job not in (None, job):
            raise RuntimeError(
                f"the job {self.interrupted_job} was interrupted; rerun it first"
            )
        if self.interrupted_job is None:
            self._mark(self._last_step + 1, job, "begun")
            self._last_step, self.interrupted_job = self._last_step + 1, job
        self._reserved_to = self._last_step
        yield self._last_step
        self._mark(self._reserved_to, job, "done")
        self._last_step, self.interrupted_job = self._reserved_to, None

    def extend_step(self, num_steps: int) -> None:
        """Reserve ``num_steps`` step numbers in total to cover the current step's log appends."""
        self._reserved_to = self._last_step + max(num_steps, 1) - 1

    def _mark(self, step: int, job: str, status: str) -> None:
        """Write an empty marker file, sharded by millions and thousands to keep listings short."""
        marker_dir = (
            f"{self.state_dir}/steps/m{step // 10**6:03d}/t{step // 1000 % 1000:03d}"
        )
        create_marker(self.spark, f"{marker_dir}/{step:09d}.{job}.{status}")

    def _last_marker(self, path: str) -> str | None:
        names = reversed(list_dir(self.spark, path))
        markers = (
            name if "." in name else self._last_marker(f"{path}/{name}")
            for name in names
        )
        return next(filter(None, markers), None)

    @contextmanager
    def measuring(self) -> Iterator[None]:
        """Buffer ``timed`` records and flush them to ``operations`` on exit, even on failure.

        Each operation spans all households, so its ``household_id`` is null.
        """
        if self._measured is not None:
            yield
            return
        self._measured = []
        try:
            yield
        finally:
            timings, self._measured = self._measured, None
            if timings:
                schema = to_arrow_schema(schema_of(OPERATION_LOG.schema))
                df = self.spark.createDataFrame(
                    pa.table(list(zip(*timings)), schema=schema)
                )
                self.operations.append(self.operations.next_step, df.coalesce(1))

    @contextmanager
    def timed(self, operation: str) -> Iterator[None]:
        """Record a block's duration and whether it succeeded. Every table write is timed."""
        now = datetime.now(UTC)
        start = time.perf_counter()
        ok = False
        try:
            yield
            ok = True
        finally:
            if self._measured is not None:
                seconds = time.perf_counter() - start
                self._measured.append(
                    (~secrets.randbits(63), None, now, operation, seconds, ok)
                )
