"""Validate entire tables against the store's constraints before loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from instep.model import COPY_KEY, ITEM_TYPES, SCOPE_KEY
from instep.scaling.grouping import union_by_name


def _count_violations(
    table_name: str, df: DataFrame, table_rules: dict[str, Column]
) -> DataFrame:
    """Count violating rows per copy key and rule in a single aggregation."""
    rules = {"item_type": ~col("item_type").isin(ITEM_TYPES), **table_rules}
    counts = {rule: count_if(is_violated) for rule, is_violated in rules.items()}
    counts["repeated_key"] = when(count("*") > 1, count("*"))
    counts_by_rule = map_from_arrays(lit(list(counts)), array(*counts.values()))
    return (
        df.groupBy(*SCOPE_KEY, coalesce("local_id", lit("")).alias("local_id"))
        .agg(counts_by_rule.alias("per_rule"))
        .select(
            lit(table_name).alias("table_name"),
            *COPY_KEY,
            explode("per_rule").alias("broken_rule", "row_count"),
        )
        .where(col("row_count") > 0)
    )


def _not_null_rules(*columns: str) -> dict[str, Column]:
    return {f"null_{name}": col(name).isNull() for name in columns}


def find_violations(
    library: DataFrame, cursors: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return one row per table, copy key and ``broken_rule``. Valid tables produce no rows."""
    is_invalid_last_sync = col("last_sync").isNull() | (col("last_sync") <= 0)
    keyed_cursors = cursors.withColumn("local_id", lit(""))
    return union_by_name(
        [
            _count_violations(
                "stored_copies", library, _not_null_rules("local_id", "name", "runtime")
            ),
            _count_violations(
                "sync_cursors", keyed_cursors, {"last_sync": is_invalid_last_sync}
            ),
            _count_violations(
                "item_feed",
                feed,
                _not_null_rules("local_id", "name", "runtime", "user_data"),
            ),
        ]
    )
