"""Audit filter overlap: the rows each filter removes in every ordering, and its Shapley value.

The set of filters applied so far is a *state* in the subset lattice, and applying one more is an
*edge*. The rows an edge removes do not depend on the path to its state, so n * 2^(n-1) counts cover
all n! orderings of n filters. The number of orderings through an edge is the number of paths to its
source times the number of paths from its target. Weighting the edges by that number gives each
filter's Shapley value.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    when,
)

from instep.llm.frames import array_literal, unique_column_name
from instep.scaling.grouping import skew_join

# Above these limits, the edge and step tables are too large to send to every task.
MAX_FILTERS, MAX_FILTERS_IN_ORDERS = 12, 7

_COUNTS = ["kept", "removed", "redundant", "unique_fails"]


class Edge(NamedTuple):
    """An edge applying filter ``bit`` after ``state``; ``orders`` counts the orderings using it."""

    state: int
    bit: int
    orders: int


def lattice_edges(num_filters: int) -> list[Edge]:
    """Return all edges, weighted by path counts from the empty set and to the full filter set."""
    states = range(2**num_filters)
    edges = [
        (state, 1 << n)
        for state in states
        for n in range(num_filters)
        if not state >> n & 1
    ]
    paths_to = [0] * len(states)
    paths_from = [0] * len(states)
    paths_to[0] = paths_from[-1] = 1
    for state, bit in edges:
        paths_to[state | bit] += paths_to[state]
    for state, bit in reversed(edges):
        paths_from[state] += paths_from[state | bit]
    return [
        Edge(state, bit, paths_to[state] * paths_from[state | bit])
        for state, bit in edges
    ]


def _count_failure_patterns(
    df: DataFrame,
    fail_conditions: Sequence[Column],
    group_key: Column,
    loss_metrics: Mapping[str, Column],
) -> DataFrame:
    """Count rows by group and bitmask of failed filters, pre-aggregating before the shuffle."""
    failure_mask = sum(
        when(fails, 1 << n).otherwise(0) for n, fails in enumerate(fail_conditions)
    )
    flagged_df = df.select(
        coalesce(group_key.cast("string"), lit("")).alias("part"),
        failure_mask.alias("_failed"),
        *[condition.alias(name) for name, condition in loss_metrics.items()],
    )
    counts = [
        count("*").alias("_rows"),
        *[count_if(name).alias(name) for name in loss_metrics],
    ]
    return flagged_df.groupBy("part", "_failed").agg(*counts)


def compute_edge_removals(
    df: DataFrame,
    filters: Mapping[str, Column],
    group_key: Column,
    loss_metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute row counts for each group, ``filter`` and ``state`` of previously applied filters.

    ``filters`` maps each filter name to its failure condition; the n-th filter is bit n of a state.
    ``group_key`` is returned in the ``part`` column. The counts are ``kept``, ``removed``,
    ``redundant`` (failing, but already removed), ``unique_fails`` (failing only this filter) and,
    for each of the ``loss_metrics``, the removed rows that match its condition. ``shapley`` is the
    filter's ``removed`` count summed over all orderings.

    The input is scanned once. Null conditions are treated as false, and a null group key as an
    empty string. Duplicate rows are counted separately. Empty input produces no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"there must be from 1 to {MAX_FILTERS} filters")
    loss_metrics, name_by_bit = loss_metrics or {}, {
        1 << n: name for n, name in enumerate(filters)
    }
    edges = [
        {"filter": name_by_bit[edge.bit], **edge._asdict()}
        for edge in lattice_edges(len(filters))
    ]
    failure_mask = col("_failed")
    passes_prior = failure_mask.bitwiseAND(col("state")) == 0
    fails = failure_mask.bitwiseAND(col("bit")) != 0
    conditions = [
        passes_prior & ~fails,
        passes_prior & fails,
        ~passes_prior & fails,
        failure_mask == col("bit"),
    ]

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    shapley = F.sum(col("removed") * col("orders")).over(
        Window.partitionBy("part", "filter")
    )
    edges_array = array_literal(
        edges, "STRUCT<filter STRING, state INT, bit INT, orders BIGINT>"
    )
    return (
        _count_failure_patterns(df, list(filters.values()), group_key, loss_metrics)
        .select("*", inline(edges_array))
        .groupBy("part", "filter", "state", "orders")
        .agg(
            *[
                sum_if(condition, "_rows").alias(name)
                for name, condition in zip(_COUNTS, conditions)
            ],
            *[sum_if(passes_prior & fails, name).alias(name) for name in loss_metrics],
        )
        .withColumn("shapley", shapley)
    )


def compute_filter_contributions(edges_df: DataFrame) -> DataFrame:
    """Return how many rows each filter removes when applied first, last and on average.

    ``edges_df`` is the output of ``compute_edge_removals``. The averages are Shapley values, so
    within a group they sum to the total number of rows removed.
    """
    return edges_df.groupBy("part", "filter").agg(
        min_by("removed", "state").alias("if_first"),
        max_by("removed", "state").alias("if_last"),
        (F.max("shapley") / F.sum("orders")).alias("on_average"),
    )


def expand_filter_orders(
    edges_df: DataFrame, filters: Sequence[str], separator: str = ","
) -> DataFrame:
    """Expand edge counts to one row per group, ``filter_order`` and 1-based ``step``.

    ``filters`` must list the filter names in the order passed to ``compute_edge_removals``.
    """
    if len(filters) > MAX_FILTERS_IN_ORDERS:
        raise ValueError(
            f"the orders of over {MAX_FILTERS_IN_ORDERS} filters are too many to list"
        )
    bit_by_name = {name: 1 << n for n, name in enumerate(filters)}
    steps = [
        {
            "filter_order": separator.join(order),
            "step": step,
            "filter": name,
            "state": state,
        }
        for order in permutations(filters)
        for step, (name, state) in enumerate(
            zip(order, accumulate(map(bit_by_name.get, order), initial=0)), start=1
        )
    ]
    step_schema = "STRUCT<filter_order STRING, step INT, filter STRING, state INT>"
    steps_df = edges_df.sparkSession.range(0, 1, 1, 1).select(
        inline(array_literal(steps, step_schema))
    )
    count_columns = [
        name
        for name in edges_df.columns
        if name not in ("part", "filter", "state", "orders")
    ]
    joined_df = edges_df.join(broadcast(steps_df), ["filter", "state"])
    return joined_df.select("part", "filter_order", "step", *count_columns, "filter")


def with_duplicate_flag(
    df: DataFrame, content_column: str, flag_column: str, id_column: str
) -> DataFrame:
    """Flag rows whose ``content_column``, which may be a digest, matches a row with a smaller id.

    The input is scanned twice. Rows with a null id or content are never flagged and never cause
    another row to be flagged.
    """
    min_id_column = unique_column_name(df, "lowest_id")
    id_range_df = df.groupBy(content_column).agg(
        F.min(id_column).alias(min_id_column), F.max(id_column)
    )
    duplicates_df = (
        id_range_df.where(id_range_df[min_id_column] < id_range_df[2])
        .select(content_column, min_id_column)
        .hint("merge")
    )
    is_duplicate = coalesce(col(id_column) > col(min_id_column), lit(False))
    return (
        skew_join(df, duplicates_df, [content_column], "left")
        .withColumn(flag_column, is_duplicate)
        .drop(min_id_column)
    )
