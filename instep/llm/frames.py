"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, isnull, lit

from instep.files import create_scratch_dir, scratch_scope

WORD = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["row_id", "row_tag"]
ROW_KEY_FIELDS = "row_id BIGINT, row_tag INT"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key(id_column: str, *content_columns: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns that identify a row in narrow intermediate tables.

    The key is never null. A hash of ``content_columns`` distinguishes rows with the same id.
    """
    null_flags = [isnull(name) for name in (id_column, *content_columns)]
    return [
        coalesce(col(id_column).cast("long"), lit(0)).alias("row_id"),
        F.hash(*null_flags, *content_columns).alias("row_tag"),
    ]


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from JSON-serializable values without a JVM call per element."""
    return from_json(lit(json.dumps(values)), f"ARRAY<{element_type}>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def left_join_on_row_key(
    df: DataFrame, join_key: Sequence[Column], right_df: DataFrame
) -> DataFrame:
    """Left join ``right_df``, which must have at most one row per ``ROW_KEY``, onto ``df``.

    Unmatched rows get nulls. ``right_df`` is never broadcast: it grows with the corpus and
    compresses too well for its file size to be a reliable estimate.
    """
    key_columns = [unique_column_name(df, name) for name in ROW_KEY]
    value_columns = [name for name in right_df.columns if name not in ROW_KEY]
    keyed_df = df.withColumns(dict(zip(key_columns, join_key))).drop(*value_columns)
    right_df = right_df.withColumnsRenamed(dict(zip(ROW_KEY, key_columns))).hint(
        "merge"
    )
    return keyed_df.join(right_df, key_columns, "left").drop(*key_columns)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_column = unique_column_name(df, "record")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def transform_preserving_columns(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    input_columns: Sequence[str],
) -> DataFrame:
    """Apply ``transform`` to ``input_columns`` and return only the original columns of ``df``.

    All other columns are temporarily renamed so that ``transform`` cannot overwrite them.
    """
    aliases = [
        name if name in input_columns else f"_carried_{n}"
        for n, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and clean up its shuffle files."""
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``stored(build())``, but delete the intermediate scratch tables ``build`` creates."""
    return materialize_result_to_path(spark, build, f"{create_scratch_dir(spark)}/rows")


def materialize_result_to_path(
    spark: SparkSession, build: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Like ``materialize_result``, but write to ``path``, which must not already exist."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with scratch_scope():
            df = build()
            df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
