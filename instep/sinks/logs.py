"""Append-only Parquet tables that persist job state between runs in a state directory.

Jobs run in numbered *steps*. Each step writes each table once, to a new directory
``<table>/<step>-<random>``, which is committed only when Spark writes its ``_SUCCESS`` marker.
Nothing is overwritten: an interrupted job leaves the earlier state readable, and a retried step
skips its committed writes. Only one job at a time may use a state directory.
"""

import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, lit, split
from pyspark.sql.types import StructType

from instep.files import (
    MaterializedResult,
    NewFolder,
    zstd_writer,
    exists,
    list_dir,
    empty_dataframe,
    observed,
    schema_of,
    compute_aggregates,
)

# A DataFrame, or a factory that is called only if the rows have not been written yet.
RowSource = DataFrame | Callable[[], DataFrame]

# Takes an operation name and returns a context manager that wraps the write.
Timer = Callable[[str], AbstractContextManager]

# The column that records which step wrote each log row.
STEP = "_step"

# Captures the last step and, for compacted directories, the first step and compaction level.
_FOLDER_NAME = re.compile(r"(\d+)(?:_from_(\d+)_(\d+))?-.*")


@dataclass(frozen=True)
class Table:
    """The name and layout of a table in a state directory.

    A keyed table may set ``bucket_by`` to a numeric key column to support point lookups.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None


class Part(NamedTuple):
    """A committed directory holding the rows of steps ``first`` through ``last``."""

    first: int
    last: int
    folds: int
    path: str


def list_committed_parts(spark: SparkSession, table_dir: str) -> list[Part]:
    """List a table's committed parts in step order, excluding those superseded by compaction."""
    matches = (_FOLDER_NAME.fullmatch(name) for name in list_dir(spark, table_dir))
    candidates = [
        Part(int(m[2] or m[1]), int(m[1]), int(m[3] or 0), f"{table_dir}/{m[0]}")
        for m in filter(None, matches)
    ]
    parts: list[Part] = []
    for part in sorted(candidates, key=lambda part: (part.first, -part.last)):
        is_superseded = bool(parts) and part.last <= parts[-1].last
        if not is_superseded and exists(spark, f"{part.path}/_SUCCESS"):
            parts.append(part)
    return parts


class StepFolders:
    """Manages a table's step directories, each of which is committed atomically."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table: Table,
        timer: Timer = nullcontext,
    ):
        self._spark = spark
        self._table = table
        self._timer = timer
        self._schema = schema_of(table.schema)
        self._made: dict[str, NewFolder] = {}
        self.folder = f"{state_dir}/{table.name}"
        self.parts = list_committed_parts(spark, self.folder)

    @property
    def next_step(self) -> int:
        """The step after the last committed one."""
        return self.parts[-1].last + 1 if self.parts else 0

    def part_of(self, step: int) -> Part | None:
        """Return the part containing ``step``, or None if it has not been written."""
        return next(
            (part for part in self.parts if part.first <= step <= part.last), None
        )

    def write(self, step: int, save: Callable[[str], object], label: str = "") -> Part:
        """Commit a new step by calling ``save`` with a directory path that includes ``label``."""
        if step < self.next_step:
            raise RuntimeError(f"{self.folder} is already past step {step}")
        self.parts.append(
            Part(step, step, 0, self._save("write", f"{step:09d}{label}", save))
        )
        return self.parts[-1]

    def discard(self, parts: Sequence[Part]) -> None:
        """Stop tracking ``parts``, and delete the ones that this instance wrote."""
        self.parts = [part for part in self.parts if part not in parts]
        for part in parts:
            if owned_folder := self._made.pop(part.path, None):
                owned_folder.remove()

    def discard_before(self, step: int) -> None:
        """Discard the parts that end before ``step``."""
        self.discard([part for part in self.parts if part.last < step])

    def _save(self, operation: str, name: str, save: Callable[[str], object]) -> str:
        folder = NewFolder(self._spark, self.folder, name)
        with self._timer(f"{operation}_{self._table.name}"):
            save(folder.path)
            if not exists(self._spark, f"{folder.path}/_SUCCESS"):
                raise RuntimeError(
                    "state tables need an output committer that writes _SUCCESS"
                )
        self._made[folder.path] = folder
        return folder.path

    def _schema_with(self, notes: str | None) -> StructType:
        extra_fields = schema_of(notes) if notes else []
        new_fields = [
            field for field in extra_fields if field.name not in self._schema.names
        ]
        return StructType([*self._schema, *new_fields])


def resolve_rows(rows: RowSource, schema: StructType) -> DataFrame:
    """Resolve a row source to a DataFrame that conforms to ``schema``."""
    return (
        (rows if isinstance(rows, DataFrame) else rows())
        .select(*schema.names)
        .to(schema)
    )


class Log(StepFolders):
    """An append-only table with tiered compaction.

    Old parts are compacted ``fan_in`` at a time, as are the resulting parts in turn. The part count
    and write amplification therefore grow only logarithmically with the number of steps.
    """

    fan_in = 16

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table: Table,
        timer: Timer = nullcontext,
    ):
        super().__init__(spark, state_dir, table, timer)
        self._folded: list[Part] = []

    def append(self, step: int, rows: RowSource, notes: str | None = None) -> DataFrame:
        """Write a step's rows unless already committed, and return the stored rows for that step.

        ``notes`` is the schema of extra columns to store and return, which ``read`` ignores.
        """
        return self.append_measured(step, rows, notes).rows

    def append_measured(
        self, step: int, rows: RowSource, notes: str | None = None, **aggregates: Column
    ) -> MaterializedResult:
        """Like ``append``, but also compute aggregates over the step's rows during the write."""
        schema = self._schema_with(notes)
        if self.part_of(step):
            stored = self._read(step, step + 1, schema).drop(STEP)
            return MaterializedResult(stored, compute_aggregates(stored, **aggregates))
        self._fold()
        metrics = self._add(
            step, resolve_rows(rows, schema).withColumn(STEP, lit(step)), aggregates
        )
        return MaterializedResult(
            self._read(step, step + 1, schema).drop(STEP), metrics
        )

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the rows of steps in the range [``since``, ``before``), by default all steps."""
        before = self.next_step if before is None else before
        return self._read(since, before, self._schema).drop(STEP)

    def _add(self, step: int, rows: DataFrame, aggregates: dict[str, Column]) -> dict:
        def write_step(observed_rows: DataFrame) -> None:
            self.write(step, self._writer(observed_rows).parquet)

        return observed(self._arranged(rows), write_step, **aggregates)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return zstd_writer(rows)

    def _between(self, since: int, before: int) -> list[Part]:
        return [
            part for part in self.parts if since <= part.last and part.first < before
        ]

    def _read(self, since: int, before: int, schema: StructType) -> DataFrame:
        parts = self._between(since, before)
        rows = self._read_parts(parts, schema)
        if parts and (parts[0].first < since or parts[-1].last >= before):
            return rows.where(col(STEP).between(since, before - 1))
        return rows

    def _read_parts(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        schema = StructType([*schema]).add(STEP, "integer")
        if not parts:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*[part.path for part in parts])

    def _next_to_fold(self) -> list[Part]:
        tiers = (
            list(parts) for _, parts in groupby(self.parts, lambda part: part.folds)
        )
        return next(
            (parts[: self.fan_in] for parts in tiers if len(parts) >= 2 * self.fan_in),
            [],
        )

    def _fold(self) -> None:
        if self._next_to_fold():
            # Superseded parts are kept until the next compaction, as queries may still read them.
            self.discard(self._folded)
            self._folded = []
        while inputs := self._next_to_fold():
            first = inputs[0].first
            last = inputs[-1].last
            level = inputs[0].folds + 1
            rows = self._arranged(
                self._read_parts(inputs, self._schema).hint("rebalance")
            )
            name = f"{last:09d}_from_{first}_{level}"
            path = self._save("fold", name, self._writer(rows).parquet)
            self.parts = sorted(
                {*self.parts, Part(first, last, level, path)} - {*inputs}
            )
            self._folded += inputs


class IndexedLog(Log):
    """A log whose rows have mostly increasing numeric ids.

    Each part's min and max id are recorded on write, so a long-running job can skip irrelevant
    parts instead of scanning its full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table: Table,
        id_column: str,
        timer: Timer = nullcontext,
    ):
        super().__init__(spark, state_dir, table, timer)
        self._id = id_column
        self._ranges: dict[Part, tuple[int, int] | None] = {}

    def highest_id(self) -> int:
        """Return the maximum id in the log, or 0 if there is none."""
        return max((max_id for _, max_id in self._id_ranges().values()), default=0)

    def unseen(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose id is not in the log, now or as of the start of step ``before``."""
        before = self.next_step if before is None else before
        ranges = {
            part: bounds
            for part, bounds in self._id_ranges().items()
            if part.first < before
        }
        if not ranges:
            return rows
        min_id, max_id = compute_aggregates(rows.select(self._id), ids=self._ends())[
            "ids"
        ]
        if min_id is None:
            return rows
        parts = [
            part
            for part, (low, high) in ranges.items()
            if low <= max_id and min_id <= high
        ]
        in_range = col(self._id).between(min_id, max_id) & (col(STEP) < before)
        existing = self._read_parts(parts, self._schema).where(in_range)
        return rows.join(existing, self._id, "left_anti")

    def _ends(self) -> Column:
        return array(F.min(self._id), F.max(self._id))

    def _add(self, step: int, rows: DataFrame, aggregates: dict[str, Column]) -> dict:
        metrics = super()._add(step, rows, {**aggregates, "_ids": self._ends()})
        low, high = metrics.pop("_ids")
        self._ranges[self.parts[-1]] = None if low is None else (low, high)
        return metrics

    def _id_ranges(self) -> dict[Part, tuple[int, int]]:
        if unindexed := [part for part in self.parts if part not in self._ranges]:
            folder = element_at(split("_metadata.file_path", "/"), -2)
            by_folder = self._read_parts(unindexed, self._schema).groupBy(folder)
            id_stats = by_folder.agg(F.min(self._id), F.max(self._id)).collect()
            ranges = {
                f"{self.folder}/{name}": (low, high) for name, low, high in id_stats
            }
            self._ranges = {
                part: self._ranges.get(part) or ranges.get(part.path)
                for part in self.parts
            }
        return {part: bounds for part in self.parts if (bounds := self._ranges[part])}
