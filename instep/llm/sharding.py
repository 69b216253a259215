"""Partition rows into sorted, equal-sized shards using histogram sort.

Split points aren't estimated from a sample. Each round computes the exact cumulative size at a set
of probes, and the next refines only the intervals where a split point is outside tolerance. Rounds
scan a narrow table of keys and sizes; the full rows are shuffled once. See Kale and Krishnan, "A
Comparison Based Parallel Sorting Algorithm" (1993).
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from instep.files import scratch_scope
from instep.llm.frames import (
    array_literal,
    shuffle_partitions,
    unique_column_name,
    stored,
)

# Number of subintervals an interval is split into when it is refined.
FAN_OUT = 128

# A row's position is the pair (key, id), encoded as one 128-bit integer when choosing probes.
_POSITION = "STRUCT<key BIGINT, id BIGINT>"
_INT64_MIN = -(2**63)


class _SplitPoint(NamedTuple):
    """A position, with the cumulative size and count of the rows before it."""

    position: int
    size: int
    rows: int


class _ProbeInterval(NamedTuple):
    """The range of rows between two adjacent probes; ``largest`` is the maximum row size."""

    start: _SplitPoint
    end: _SplitPoint
    largest: int

    def has_one_key(self) -> bool:
        return self.start.position >> 64 == (self.end.position - 1) >> 64

    def probes(self) -> set[int]:
        """Return evenly spaced probes, aligned to key boundaries unless there is only one key."""
        start = self.start.position
        width = self.end.position - self.start.position
        unit = 1 if self.has_one_key() else 2**64
        aligned = (
            -(-(start + width * step // FAN_OUT) // unit) * unit
            for step in range(FAN_OUT)
        )
        last_key = (start + width - 1) // unit * unit
        return {start, start + width, *(min(probe, last_key) for probe in aligned)}


def _encode_position(key: int, row_id: int) -> int:
    return ((key - _INT64_MIN) << 64) + row_id - _INT64_MIN


def _bisect_probes(position: Column, probes: Sequence[int]) -> Column:
    """Count the sorted probes at or below ``position`` using binary search."""
    pairs = (divmod(probe, 2**64) for probe in probes if probe < 2**128)
    probe_array = array_literal(
        [{"key": a + _INT64_MIN, "id": b + _INT64_MIN} for a, b in pairs], _POSITION
    )
    steps = [2**power for power in reversed(range(len(probes).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return when(
            try_element_at(probe_array, next_index) <= position, next_index
        ).otherwise(index)

    return aggregate(array_literal(steps, "INT"), lit(0), advance)


def _histogram(sizes: DataFrame, probes: Sequence[int]) -> list[_ProbeInterval]:
    """Return non-empty intervals, narrowed to their rows so a hot key is next split by id."""
    bound_aggs = [
        agg(f"position.{field}") for agg in (F.min, F.max) for field in ("key", "id")
    ]
    stats = sizes.groupBy(_bisect_probes(F.col("position"), probes).alias("cell")).agg(
        F.sum("size"), count("*"), F.max("size"), *bound_aggs
    )
    edges = [0, *probes, 2**128]
    intervals, end = [], _SplitPoint(0, 0, 0)
    for index, size, n_rows, max_size, min_key, min_id, max_key, max_id in sorted(
        stats.collect()
    ):
        start = end._replace(
            position=max(edges[index], _encode_position(min_key, min_id))
        )
        end_position = min(edges[index + 1], _encode_position(max_key, max_id) + 1)
        end = _SplitPoint(end_position, start.size + size, start.rows + n_rows)
        intervals.append(_ProbeInterval(start, end, max_size))
    return intervals


def _find_split_points(
    sizes: DataFrame, n_shards: int, tolerance: float, max_group_fraction: float
) -> list[_SplitPoint]:
    """Find the shard boundaries. Each round uses at most ``FAN_OUT`` + 2 probes per boundary."""
    intervals = _histogram(
        sizes, [2**128 * step // FAN_OUT for step in range(1, FAN_OUT)]
    )
    if not intervals:
        return []
    total = intervals[-1].end.size
    max_group_size = max(
        max_group_fraction * total / n_shards,
        *(interval.largest for interval in intervals),
    )
    splits: dict[int, _SplitPoint] = {}
    intra_key_splits = set()
    while True:
        probes = set()
        for shard in set(range(1, n_shards)) - set(splits):
            target = total * shard // n_shards
            interval = intervals[
                bisect_right(intervals, target, key=lambda x: x.start.size) - 1
            ]
            error, nearest = min(
                (abs(split.size - target), split)
                for split in (interval.start, interval.end)
            )
            if (
                interval.has_one_key()
                and interval.end.size - interval.start.size > max_group_size
            ):
                intra_key_splits.add(shard)
            is_single_position = interval.end.position - interval.start.position == 1
            is_indivisible = is_single_position or (
                interval.has_one_key() and shard not in intra_key_splits
            )
            if is_indivisible or error <= tolerance * total / n_shards:
                splits[shard] = nearest
            else:
                probes |= interval.probes()
        if not probes:
            return sorted(splits.values())
        intervals = _histogram(sizes, sorted(probes))


def _slice_starts(sizes: DataFrame) -> dict[int, int]:
    """Map the first position of each range partition to the number of rows before it."""
    partitioned = sizes.repartitionByRange(
        shuffle_partitions(sizes.sparkSession), "position"
    )
    by_partition = partitioned.withColumn("slice", spark_partition_id()).groupBy(
        "slice"
    )
    stats = sorted(
        by_partition.agg(F.min("position"), count("*")).drop("slice").collect()
    )
    row_offsets = accumulate((n_rows for _, n_rows in stats), initial=0)
    return dict(zip((_encode_position(*start) for start, _ in stats), row_offsets))


def shard_by_size(
    rows: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    *,
    tolerance: float = 0.001,
    max_group_fraction: float = 0.02,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sort rows by an integer ``key``, then id, and split them into shards of near-equal ``size``.

    Adds ``shard`` and ``slot`` (the row's index within its shard), both 0-based. Each boundary
    deviates from its target by at most ``tolerance`` times the shard size, or is as close as whole
    rows and keys allow. Rows with the same key stay together unless their total size exceeds both
    ``max_group_fraction`` of a shard and the largest row, in which case they can be split by id.
    A shard may span several tasks, depending on the session's shuffle partition count.

    Null keys and ids sort first, and null or negative sizes count as 0. Rows with the same key and
    id get consecutive slots in one shard. With few or very large rows, some shards may be empty.
    """
    if n_shards < 1 or not 0 <= tolerance < 0.5:
        raise ValueError("shards must be at least 1, and tolerance from 0 to below 0.5")
    sort_keys = [
        coalesce(col.cast("long"), lit(_INT64_MIN)) for col in (key, F.col(id_column))
    ]
    position_column = unique_column_name(rows, "position")
    partition_column = unique_column_name(rows, "part")
    rows = rows.withColumn(position_column, struct(*sort_keys).cast(_POSITION))

    with scratch_scope():
        row_size = greatest(size.cast("long"), lit(0)).alias("size")
        sizes = stored(rows.select(F.col(position_column).alias("position"), row_size))
        splits = [
            _SplitPoint(0, 0, 0),
            *_find_split_points(sizes, n_shards, tolerance, max_group_fraction),
        ]
        row_offsets = _slice_starts(sizes) | {
            split.position: split.rows for split in splits
        }

    starts = sorted(row_offsets)
    shard_ids = [
        bisect_right(splits, start, key=lambda split: split.position) - 1
        for start in starts
    ]
    slot_offsets = [
        row_offsets[start] - splits[shard].rows
        for start, shard in zip(starts, shard_ids)
    ]
    row_index = (
        row_number().over(Window.partitionBy(partition_column).orderBy(position_column))
        - 1
    )
    shard_columns = {
        "shard": array_literal(shard_ids, "INT")[F.col(partition_column)],
        "slot": array_literal(slot_offsets, "BIGINT")[F.col(partition_column)]
        + row_index,
    }
    with_partition_id = rows.withColumn(
        partition_column, _bisect_probes(F.col(position_column), starts[1:])
    )
    repartitioned = with_partition_id.repartitionById(len(starts), partition_column)
    return repartitioned.withColumns(shard_columns).drop(
        position_column, partition_column
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shard_by_size`` as Parquet, partitioned by shard.

    No further shuffle is needed. Reading a shard's files in name order yields rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
