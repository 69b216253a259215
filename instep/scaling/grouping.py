"""Join and aggregation helpers that preserve parallelism under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from instep.files import materialize

# The salt column used to split hot keys, and the approximate maximum rows per salt bucket.
LANE, ROWS_PER_LANE = "_lane", 250_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row by ``order`` per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in key]
    latest_row = max_by(struct(*value_cols), struct(*order))
    return df.groupBy(*key).agg(latest_row.alias("_last")).select(*key, "_last.*")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if the join does not share its
    partitioning with an upstream or downstream aggregation. Adding the key's hash to the join key
    ensures this, and gives the sort a leading column with few ties.
    """
    key_hash = xxhash64(*key)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *key], how)
        .drop("_key_hash")
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: str,
    key_sizes: DataFrame,
) -> DataFrame:
    """Left join a skewed DataFrame to a lookup table, salting hot keys.

    Unlike in ``skew_join``, the shuffle can be reused to group by ``key``, ``LANE`` and ``salt_by``.

    The ``size`` column of ``key_sizes`` must sum to each key's approximate row count. Rows with a
    hot key are hashed into salt buckets, and the matching lookup rows are replicated to every
    bucket. Only the hot keys are broadcast.
    """
    required_salts = ceil(F.sum("size") / ROWS_PER_LANE).alias("_lanes")
    hot_keys = broadcast(
        key_sizes.groupBy(*key).agg(required_salts).where(col("_lanes") > 1)
    )
    num_salts = coalesce("_lanes", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys, list(key), "left")
            .withColumn(LANE, salt)
            .drop("_lanes")
        )

    salted_df = add_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*key, LANE], "left")


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other_df``. Either side may be skewed."""
    return skew_join(df, other_df.select(*key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``other_df``. Either side may be skewed."""
    return skew_join(df, other_df.select(*key).distinct(), key, "left_anti")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], pairs_per_part: int = 100_000
) -> DataFrame:
    """Inner join two DataFrames where the same key may be hot on both sides.

    AQE detects skew from a task's input size, so it cannot anticipate join fan-out. Instead, each
    key's output is split into a grid of cells with about ``pairs_per_part`` row pairs each: each
    side is salted along one axis and replicated along the other. Both sides are read twice.
    """
    tagged_keys = (
        df.select(*key, lit(i).alias("_side")) for i, df in enumerate([left, right])
    )
    left_count, right_count = (
        count_if(col("_side") == side).cast("double") for side in (0, 1)
    )
    num_cells = left_count * right_count / pairs_per_part
    num_left_salts = ceil(
        least(num_cells, sqrt(num_cells * left_count / greatest(right_count, lit(1))))
    )
    num_right_salts = ceil(num_cells / greatest(num_left_salts, lit(1)))
    grid_sizes = (
        union_by_name(tagged_keys)
        .groupBy(*key)
        .agg(num_left_salts.alias("_down"), num_right_salts.alias("_across"))
    )
    grid_sizes = materialize(grid_sizes.where(col("_down") * col("_across") > 1))
    if grid_sizes.isEmpty():
        return left.join(right, list(key))
    salted_key = [*key, "_down", "_across"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), coalesce(salt_col, lit(1)))
        replica_ids = explode(sequence(lit(0), coalesce(replica_col, lit(1)) - 1))
        salted_df = skew_join(df, grid_sizes, key, "left").withColumn(salt_col, salt)
        return salted_df.withColumn(replica_col, replica_ids).repartition(
            num_partitions, *salted_key
        )

    joined_df = salt_and_replicate(left, "_down", "_across").join(
        salt_and_replicate(right, "_across", "_down"), salted_key
    )
    return joined_df.drop("_down", "_across")


def has_multiple_values(column: Column | str) -> Column:
    """Return an aggregate that is true if a group has more than one distinct non-null value."""
    return ~F.min(column).eqNullSafe(F.max(column))
