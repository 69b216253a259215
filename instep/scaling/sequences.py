"""Ordered window functions for groups that are too large for one task.

A standard window processes an entire group in one task. Here the table is range-partitioned by
(key, order) into evenly sized *slices*, and windows run within each slice. At most one group spans
each boundary, so the state carried between slices is at most two rows per slice, regardless of
table size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from instep.files import materialize, materialize_measured

SLICE = "_slice"


@dataclass(frozen=True)
class Sequences:
    """One ordered sequence of rows per key, range-partitioned into slices.

    ``rows`` has a ``SLICE`` column with a partition id less than ``slices``. ``stored`` is ``rows``
    without the columns added since ``of`` or ``where``; expressions passed to the ``with_`` methods
    must reference only its columns. ``cut_keys`` contains the last key of each slice.
    """

    rows: DataFrame
    stored: DataFrame
    cut_keys: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    slices: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Range-partition and deduplicate rows. Requires non-null keys and no ties in ``order``."""
        partitioned_df = rows.repartitionByRange(*key, *order).withColumn(
            SLICE, spark_partition_id()
        )
        # Range bounds are sampled, so materialize the slices before anything depends on them.
        stored, stats = materialize_measured(
            partitioned_df.distinct(), last_slice=F.max(SLICE)
        )
        boundary_keys = (
            stored.groupBy(SLICE).agg(F.max(struct(*key)).alias("key")).select("key.*")
        )
        return cls(
            stored, stored, boundary_keys, key, order, (stats["last_slice"] or 0) + 1
        )

    @classmethod
    def whole(cls, rows: DataFrame, order: Sequence[str]) -> "Sequences":
        """Build a single global sequence from all distinct rows."""
        return cls.of(rows.withColumn("_whole", lit(0)), ["_whole"], order)

    def where(self, condition: Column) -> "Sequences":
        """Filter each sequence to the rows that satisfy ``condition``."""
        filtered_df = self.rows.where(condition)
        stored = filtered_df if self.slices == 1 else materialize(filtered_df)
        return replace(self, rows=stored, stored=stored)

    def at_cuts(self) -> DataFrame:
        """Return the stored rows for keys that end a slice and so may span a slice boundary."""
        return self.stored.join(broadcast(self.cut_keys), list(self.key), "left_semi")

    def with_running_sum(self, name: str, value: Column) -> "Sequences":
        """Add the running sum of a non-null ``value``, including the current row."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sum = F.sum(value).over(running_window) + coalesce("_carried", lit(0))
        return self._with(name, running_sum, self._carry(F.sum, value, asc(SLICE)))

    def with_row_number(self, name: str) -> "Sequences":
        """Add a 1-based row number within each sequence."""
        return self.with_running_sum(name, lit(1))

    def with_previous(self, name: str, value: Column) -> "Sequences":
        """Add the previous row's ``value`` (lag), or null for the first row of a sequence."""
        sortable_value = struct(*self.order, value.alias("_value"))
        previous_row = coalesce(
            lag(sortable_value).over(self._within_slice()), "_carried"
        )
        return self._with(
            name, previous_row["_value"], self._carry(F.max, sortable_value, asc(SLICE))
        )

    def with_next(self, name: str, value: Column) -> "Sequences":
        """Add the next row's ``value`` (lead), or null for the last row of a sequence."""
        sortable_value = struct(*self.order, value.alias("_value"))
        next_row = coalesce(lead(sortable_value).over(self._within_slice()), "_carried")
        return self._with(
            name, next_row["_value"], self._carry(F.min, sortable_value, desc(SLICE))
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, SLICE).orderBy(*self.order)

    def _with(
        self, name: str, column: Column, rows_with_carry: DataFrame
    ) -> "Sequences":
        return replace(
            self, rows=rows_with_carry.withColumn(name, column).drop("_carried")
        )

    def _carry(
        self, agg_func: Callable[..., Column], value: Column, slice_order: Column
    ) -> DataFrame:
        """Add ``_carried``: ``agg_func`` of the key's values in prior slices by ``slice_order``."""
        if self.slices == 1:
            return self.rows.withColumn("_carried", lit(None))
        preceding_window = (
            Window.partitionBy(*self.key)
            .orderBy(slice_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            self.at_cuts()
            .groupBy(*self.key, SLICE)
            .agg(agg_func(value).alias("_carried"))
            .withColumn("_carried", agg_func("_carried").over(preceding_window))
        )
        return self.rows.join(broadcast(carry_df), [*self.key, SLICE], "left")


def with_global_row_number(
    rows: DataFrame, name: str, order: Sequence[str], after: int
) -> DataFrame:
    """Deduplicate rows and number them consecutively by ``order``, starting at ``after`` + 1."""
    numbered_df = Sequences.whole(rows, order).with_row_number(name).rows
    return numbered_df.select(*rows.columns, (col(name) + after).alias(name))
