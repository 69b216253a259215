"""Keyed state tables that minimize reading, shuffling and rewriting unchanged rows.

A snapshot's layout is optimized for the kind of job that wrote it, and any job can read both:

- The *lookup layout* clusters rows by id, in Parquet pages sized to hold about one id's rows. A
  micro-batch's ids then prune buckets by directory, row groups by Bloom filter, and pages by the
  page index.
- The *merge layout* uses Spark bucketing on the full key, which also spreads a large household
  across buckets. The next merge joins the snapshot without shuffling it.
"""

import math
import re
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from instep.files import (
    materialize_measured,
    empty_dataframe,
    scratch_scope,
    size_of,
    compute_aggregates,
)
from instep.scaling.grouping import (
    get_latest_per_key,
    union_by_name,
    semi_join,
    anti_join,
)
from instep.scaling.selection import MAX_TERMS, any_of, collect_filter_ids
from instep.sinks.buckets import read_bucketed, write_bucketed
from instep.sinks.logs import (
    STEP,
    Log,
    Part,
    RowSource,
    StepFolders,
    Table,
    Timer,
    resolve_rows,
)

DEFAULT_BUCKETS = 16

# Target bytes per bucket for large tables.
BUCKET_BYTES = 128 << 20

# Target rows plus changes per merge bucket, since a single task sorts each bucket. File size is a
# poor proxy: a row takes several times more space in memory than on disk.
MERGE_ROWS = 250_000

# Minimum, default and maximum rows per Parquet page in the lookup layout.
MIN_PAGE_ROWS = 16
DEFAULT_PAGE_ROWS = 256
MAX_PAGE_ROWS = 20_000

# Pages per row group. Ids in a change set are sparse within a page's min/max range, so data can be
# skipped only by the Bloom filter of a small row group.
_SNAPSHOT_GROUP_PAGES = 256
_CHANGE_GROUP_PAGES = 4

# Maximum write tasks per lookup bucket, and minimum tasks per merge.
_MIN_TASKS = 4

# A snapshot is rewritten only once the changes reach this fraction of its size.
_SNAPSHOT_CHANGE_RATIO = 0.25

# Lookups that need more scans than this first check their selectivity against the snapshot size.
_SCAN_COUNT_THRESHOLD = 2

_MERGE_BUCKETS_PATTERN = re.compile(r"-buckets(\d+)-\w+$")


@dataclass(frozen=True)
class BucketLayout:
    """Physical layout of a table that is looked up by id. ``buckets`` must match across runs."""

    buckets: int = DEFAULT_BUCKETS
    page_rows: Callable[[], int] = lambda: DEFAULT_PAGE_ROWS

    def bucket(self, id_column: str, multiplier: int = 1) -> Column:
        """Hash an id into one of ``buckets * multiplier`` buckets."""
        return pmod(xxhash64(id_column), lit(self.buckets * multiplier)).cast("int")

    def writer(
        self, rows: DataFrame, id_column: str, pages_per_group: int
    ) -> DataFrameWriter:
        """Return a writer for rows sorted by id, using small pages and a Bloom filter on the id."""
        page_rows = self.page_rows()
        options = {
            "parquet.page.row.count.limit": page_rows,
            "parquet.block.row.count.limit": page_rows * pages_per_group,
            f"parquet.bloom.filter.enabled#{id_column}": True,
            f"parquet.bloom.filter.expected.ndv#{id_column}": MIN_PAGE_ROWS
            * pages_per_group,
            # Each filter is probed for hundreds of ids, so it needs a low false positive rate.
            # Parquet omits Bloom filters for dictionary-encoded columns.
            f"parquet.bloom.filter.fpp#{id_column}": 1e-5,
            f"parquet.enable.dictionary#{id_column}": False,
        }
        return rows.write.options(**options)


class _Lookup(NamedTuple):
    """A single scan: the buckets to read (None for all) and the row filter to apply."""

    buckets: list[int] | None
    narrowed: Callable[[DataFrame], DataFrame]


def _merge_buckets(part: Part | None) -> int | None:
    """Return a snapshot's bucket count if it uses the merge layout, otherwise None."""
    match = part and _MERGE_BUCKETS_PATTERN.search(part.path)
    return int(match[1]) if match else None


class _Snapshots(StepFolders):
    """Full snapshots of a table."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table: Table,
        timer: Timer,
        layout: BucketLayout,
    ):
        super().__init__(spark, state_dir, table, timer)
        self._layout = layout
        self._opened: dict[Part, DataFrame] = {}
        self._counted: dict[Part, int] = {}
        # Spark can't bucket by a partition column, so the files store a copy under an alias.
        self._twins = {name: f"key_{name}" for name in table.partition_by}
        self._file_key = [self._twins.get(name, name) for name in table.key]

    def last_before(self, step: int) -> Part | None:
        return next((part for part in reversed(self.parts) if part.last < step), None)

    def add(
        self, step: int, rows: RowSource, notes: str | None, merge_buckets: int | None
    ) -> DataFrame:
        schema = self._schema_with(notes)
        if not (part := self.part_of(step)):
            rows = resolve_rows(rows, schema)
            if merge_buckets:
                part = self._write_for_merges(step, rows, merge_buckets)
            else:
                part = self.write(step, self._writer(rows).parquet)
        return self._open(part, schema).select(*schema.names)

    def read(self, part: Part, buckets: list[int] | None) -> DataFrame:
        if part not in self._opened:
            # List the files once per snapshot rather than once per batch.
            self._opened = {part: self._open(part, self._schema)}
        rows = self._opened[part]
        if buckets is not None and not _merge_buckets(part):
            rows = rows.where(col("bucket").isin(buckets))
        return rows.select(*self._schema.names)

    def is_most_of(self, part: Part, rows: int) -> bool:
        if part not in self._counted:
            self._counted = {part: self.read(part, None).count()}
        return 2 * rows > self._counted[part]

    def read_for_merge(self, part: Part) -> DataFrame:
        fields = (
            StructField(self._twins.get(f.name, f.name), f.dataType)
            for f in self._schema
        )
        file_schema = StructType([*fields])
        buckets = _merge_buckets(part)
        rows = read_bucketed(
            self._spark, part.path, file_schema, self._file_key, buckets
        )
        return rows.toDF(*self._schema.names)

    def _write_for_merges(self, step: int, rows: DataFrame, buckets: int) -> Part:
        rows = rows.withColumns(
            {alias: col(name) for name, alias in self._twins.items()}
        )
        layout = {
            "key": self._file_key,
            "buckets": buckets,
            "partition_by": list(self._twins),
        }
        return self.write(
            step, partial(write_bucketed, rows, **layout), f"-buckets{buckets}"
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        partition_columns = list(self._table.partition_by)
        id_column = self._table.bucket_by
        if not id_column:
            return rows.write.partitionBy(*partition_columns)
        rebalanced = rows.withColumn(
            "_part", self._layout.bucket(id_column, _MIN_TASKS)
        )
        rebalanced = rebalanced.hint("rebalance", *partition_columns, "_part").drop(
            "_part"
        )
        bucketed = rebalanced.withColumn("bucket", self._layout.bucket(id_column))
        sorted_rows = bucketed.sortWithinPartitions(
            *partition_columns, "bucket", id_column
        )
        writer = self._layout.writer(sorted_rows, id_column, _SNAPSHOT_GROUP_PAGES)
        return writer.partitionBy(*partition_columns, "bucket")

    def _open(self, part: Part, schema: StructType) -> DataFrame:
        if self._table.bucket_by:
            schema = StructType([*schema]).add("bucket", "integer")
        rows = self._spark.read.schema(schema).parquet(part.path)
        # Spark reads empty strings in partition columns back as null.
        restored_columns = {
            name: coalesce(name, lit("")) for name in self._table.partition_by
        }
        return rows.withColumns(restored_columns)


class _ChangeSets(Log):
    """A change log of each step's upserts and tombstones (flagged with ``_deleted``)."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table: Table,
        timer: Timer,
        layout: BucketLayout,
    ):
        overrides = {
            "name": f"{table.name}_changes",
            "schema": f"{table.schema}, _deleted BOOLEAN",
        }
        super().__init__(spark, state_dir, replace(table, **overrides), timer)
        self._layout = layout

    def after(self, snapshot: Part | None, before: int) -> list[Part]:
        return self._between(snapshot.last + 1 if snapshot else 0, before)

    def read_after(self, snapshot: Part | None, before: int) -> DataFrame:
        return self._read(snapshot.last + 1 if snapshot else 0, before, self._schema)

    def conformed(self, changes: DataFrame) -> DataFrame:
        return resolve_rows(changes, self._schema)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        column = self._table.bucket_by
        return (
            rows.hint("rebalance", column).sortWithinPartitions(column)
            if column
            else rows
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        column = self._table.bucket_by
        return (
            self._layout.writer(rows, column, _CHANGE_GROUP_PAGES)
            if column
            else rows.write
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later change sets.

    A merge writes only the changed rows. Change sets are compacted into a new snapshot once there
    are more than ``max_change_sets`` *and* they reach a quarter of the snapshot's size, so rewrite
    cost scales with change volume rather than table size. Reads return ``initial`` until the first
    write.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table: Table,
        initial: DataFrame | None = None,
        *,
        max_change_sets: int = 12,
        layout: BucketLayout = BucketLayout(),
        timer: Timer = nullcontext,
    ):
        self._spark = spark
        self._table = table
        self._key = list(table.key)
        self._initial = initial
        self._max_change_sets = max_change_sets
        self._layout = layout
        self._snapshots = _Snapshots(spark, state_dir, table, timer, layout)
        self._changes = _ChangeSets(spark, state_dir, table, timer, layout)
        self._size_of = cache(partial(size_of, spark))

    @property
    def next_step(self) -> int:
        """The step after the last committed one."""
        return max(self._snapshots.next_step, self._changes.next_step)

    def has_snapshot(self, before: int) -> bool:
        """Return whether a snapshot existed at the start of step ``before``."""
        return self._snapshots.last_before(before) is not None

    def is_most(self, rows: int, before: int) -> bool:
        """Return whether ``rows`` exceeds half the prior snapshot's row count, or none exists."""
        snapshot = self._snapshots.last_before(before)
        return snapshot is None or self._snapshots.is_most_of(snapshot, rows)

    def read(self, before: int | None = None, of: DataFrame | None = None) -> DataFrame:
        """Read the current table, or the table as of the start of step ``before``.

        If given, ``of`` is a materialized DataFrame containing the ``bucket_by`` column. Only rows
        matching its ids are returned, and most other data is skipped.
        """
        before = self.next_step if before is None else before
        if not (snapshot := self._snapshots.last_before(before)):
            if self._initial is None:
                return empty_dataframe(self._spark, self._table.schema)
            return self._initial if of is None else self._joined(of, self._initial)
        lookups = self._lookups(of, snapshot)
        rows = union_by_name(
            row_filter(self._snapshots.read(snapshot, buckets))
            for buckets, row_filter in lookups
        )
        if not (change_sets := self._changes.after(snapshot, before)):
            return rows
        change_log = self._changes.read_after(snapshot, before)
        changes = union_by_name(lookup.narrowed(change_log) for lookup in lookups)
        if of is not None:
            # Lookups return few rows, so shuffling them all once is cheaper than a second scan.
            latest = get_latest_per_key(
                union_by_name([rows, changes]), self._key, [STEP]
            )
            return latest.where(~col("_deleted").eqNullSafe(True)).select(*rows.columns)
        is_single_step = change_sets[0].first == change_sets[-1].last
        net_changes = (
            changes
            if is_single_step
            else get_latest_per_key(changes, self._key, [STEP])
        )
        return self._changed(rows, net_changes)

    def _changed(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = rows.join(changes, self._key, "left_anti")
        return union_by_name([unchanged, changes.where(~col("_deleted"))]).select(
            *rows.columns
        )

    def _joined(self, of: DataFrame, rows: DataFrame) -> DataFrame:
        return semi_join(rows, of, [self._table.bucket_by]).select(*rows.columns)

    def _lookups(self, of: DataFrame | None, snapshot: Part) -> list[_Lookup]:
        """Plan scans for the ids in ``of``: pushdown filters for a few ids, else a semi join."""
        if of is None:
            return [_Lookup(None, lambda rows: rows)]
        id_column = self._table.bucket_by
        bucketed_ids = of.select(
            self._layout.bucket(id_column).alias("bucket"), id_column
        )
        if (ids := collect_filter_ids(bucketed_ids.distinct())) is None:
            stats = compute_aggregates(bucketed_ids, buckets=collect_set("bucket"))
            return [_Lookup(stats["buckets"], partial(self._joined, of))]
        # Each id reads at least one page, so filtering on many ids may not skip any data.
        many_scans = len(ids) > _SCAN_COUNT_THRESHOLD * MAX_TERMS
        if many_scans and self._snapshots.is_most_of(
            snapshot, len(ids) * self._layout.page_rows()
        ):
            return [
                _Lookup([*{bucket for bucket, _ in ids}], partial(self._joined, of))
            ]

        def build_lookup(batch: Sequence[tuple]) -> _Lookup:
            predicate = any_of(id_column, [value for _, value in batch])
            return _Lookup(
                [*{bucket for bucket, _ in batch}], lambda rows: rows.where(predicate)
            )

        return [build_lookup(batch) for batch in batched(ids, MAX_TERMS)] or [
            build_lookup(())
        ]

    def replace(
        self, step: int, rows: RowSource, notes: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows, as ``Log.append``."""
        return self._add_snapshot(step, rows, notes, merge_buckets=None)

    def replace_of(self, step: int, of: DataFrame, rows: DataFrame) -> DataFrame:
        """Write a new snapshot in which ``rows`` replace all rows for the ids in ``of``."""
        unchanged = anti_join(self.read(before=step), of, [self._table.bucket_by])
        return self.replace(step, union_by_name([unchanged, rows]))

    def rewrite(
        self,
        step: int,
        join: Callable[[DataFrame, DataFrame], DataFrame],
        changes: DataFrame,
        notes: str | None = None,
        arrivals: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with its ``join`` on the full key to ``changes``, one row per key.

        The result uses the merge layout, so later rewrites shuffle only the changes, until the
        table and its changes need more than twice as many buckets. Sizing the buckets counts the
        changes, unless the caller passes ``arrivals``, an upper bound on the number of upserts.
        """
        snapshot = self._snapshots.last_before(step)
        rows = self.read(before=step)
        row_count = rows.count() + (changes.count() if arrivals is None else arrivals)
        buckets = _merge_buckets(snapshot) or 0
        target_buckets = math.ceil(row_count / MERGE_ROWS)
        if (
            buckets
            and target_buckets <= 2 * buckets
            and not self._changes.after(snapshot, step)
        ):
            rows = self._snapshots.read_for_merge(snapshot)
        else:
            buckets = max(target_buckets, _MIN_TASKS)
            rows = rows.repartition(buckets, *self._key)
        joined = join(rows, changes.repartition(buckets, *self._key).hint("merge"))
        return self._add_snapshot(step, joined, notes, buckets)

    def _add_snapshot(
        self, step: int, rows: RowSource, notes: str | None, merge_buckets: int | None
    ) -> DataFrame:
        previous = self._snapshots.last_before(step)
        stored = self._snapshots.add(step, rows, notes, merge_buckets)
        if previous:
            # Retain the previous generation for active readers and for retries of this step.
            self._snapshots.discard_before(previous.last)
            self._changes.discard_before(previous.last)
            self._size_of.cache_clear()
        return stored

    def merge(
        self, step: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply ``upserts`` (one row per key) and ``deletes``; upserts take precedence.

        An empty merge is a no-op. Only the latest step may be retried.
        """
        if step < self.next_step - 1:
            raise RuntimeError(f"{self._snapshots.folder} is already past step {step}")
        if self._snapshots.part_of(step):
            return
        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            deleted_keys = deletes.select(*self._key).join(
                upserts, self._key, "left_anti"
            )
            changes = union_by_name(
                [changes, deleted_keys.withColumn("_deleted", lit(True))]
            )
        if not self.has_snapshot(before=step):
            self._begin(step, self._changes.conformed(changes))
        elif not self._changes.append_measured(step, changes, count=count("*")).values[
            "count"
        ]:
            self._changes.discard(self._changes.parts[-1:])
        elif self._is_due_for_snapshot(step):
            self.replace(step, self.read(before=step + 1))

    @scratch_scope()
    def _begin(self, step: int, changes: DataFrame) -> None:
        changes, metrics = materialize_measured(changes, count=count("*"))
        if metrics["count"]:
            self.replace(step, self._changed(self.read(before=step), changes))

    def _is_due_for_snapshot(self, step: int) -> bool:
        snapshot = self._snapshots.last_before(step)
        change_sets = self._changes.after(snapshot, step + 1)
        if len(change_sets) <= self._max_change_sets:
            return False
        return self._bytes(change_sets) >= _SNAPSHOT_CHANGE_RATIO * self._bytes(
            [snapshot]
        )

    def _bytes(self, parts: Sequence[Part]) -> int:
        return sum(self._size_of(part.path) for part in parts)
