"""Shared storage utilities: file system helpers and scratch tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_scope: ContextVar[list["NewFolder"] | None] = ContextVar("scratch_scope", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size_of(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def stamp_of(spark: SparkSession, path: str) -> int:
    """Return a fingerprint for detecting added, modified or deleted files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fingerprints = (
        (
            stamp_of(spark, entry.getPath().toString())
            if entry.isDirectory()
            else (
                entry.getPath().toString(),
                entry.getLen(),
                entry.getModificationTime(),
            )
        )
        for entry in fs.listStatus(hadoop_path)
    )
    return hash(frozenset(fingerprints))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.createNewFile(hadoop_path):
        raise FileExistsError(path)


class NewFolder:
    """A directory with a unique random name. The library never deletes any other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the Spark application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_dir = NewFolder(spark, Path(tempfile.gettempdir()).as_uri(), "instep")
    local_dir.remove_on_exit()
    sc.setCheckpointDir(local_dir.path)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """An empty folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends or, without one, the application.
    """
    scratch_dir = NewFolder(spark, _get_checkpoint_root(spark), "instep")
    scratch_dir.remove_on_exit()
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created in the block, so that long runs don't fill the disk."""
    scoped_dirs: list[NewFolder] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def zstd_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard. Snappy, the default, can't compress hexadecimal IDs."""
    return rows.write.option("compression", "zstd")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``spark`` session if given.

    This truncates the lineage, so executor loss causes no recomputation or repeated side effects,
    and downstream joins are planned from the table's actual size.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    zstd_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and its observed aggregate ``values``, keyed by name."""

    rows: DataFrame
    values: dict


def observed(
    rows: DataFrame, write: Callable[[DataFrame], object], **aggregates: Column
) -> dict:
    """Call ``write`` on ``rows`` and return the aggregates observed during that write."""
    if not aggregates:
        write(rows)
        return {}
    observation = Observation()
    write(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return observation.get


def materialize_measured(
    rows: DataFrame, only: str = "true", **aggregates: Column
) -> MaterializedResult:
    """Materialize the rows matching ``only``, aggregating over all input rows in the same job."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    metrics = observed(
        rows, lambda df: zstd_writer(df.where(only)).parquet(path), **aggregates
    )
    return MaterializedResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path), metrics
    )


def compute_aggregates(rows: DataFrame, **aggregates: Column) -> dict:
    """Compute global aggregates in a single job without a shuffle. All columns are read."""
    if not aggregates:
        return {}
    return observed(
        rows, lambda df: df.write.save(format="noop", mode="append"), **aggregates
    )


@cache
def schema_of(fields: str) -> StructType:
    """Parse a DDL string into a schema. The result is cached and shared, so don't mutate it."""
    return StructType.fromDDL(fields)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    fields = schema_of(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(lit(None).cast(fields).alias("row"))
        .select("row.*")
    )
