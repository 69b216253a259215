"""Read and write directories in Spark's bucketed layout, for shuffle-free joins on the bucket key.

Spark keeps bucketing metadata only in its catalog, so each directory is temporarily registered as
an external table while it is written or opened. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from instep.files import qualify_path


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"instep_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write rows in sorted buckets. Partition the input to match, to avoid many small files."""
    spark = rows.sparkSession
    writer = rows.write.format("parquet").bucketBy(buckets, *key).sortBy(*key)
    with _temp_catalog_table(spark) as name:
        writer.saveAsTable(
            name, partitionBy=list(partition_by), path=qualify_path(spark, path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read the data columns written by ``write_bucketed``; ``key`` and ``buckets`` must match."""
    key_columns = ", ".join(key)
    with _temp_catalog_table(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toNullable().toDDL()})
            USING parquet OPTIONS (recursiveFileLookup true)
            CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {buckets} BUCKETS
            LOCATION {{path}}""",
            path=qualify_path(spark, path),
        )
        return spark.table(name)
