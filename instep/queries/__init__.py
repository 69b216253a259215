"""Functions that run each job or report on a session and input directory and return its result.

These are intended for exploration and ad-hoc analysis. Stateful jobs use a fresh scratch
directory, and jobs that write to servers use the ``dry_run`` sender, so no query has persistent
side effects. In production, use ``instep.plans`` and ``instep.streaming`` or the command line.

The ``sql`` package holds plain SQL reference implementations of most queries.
"""

from pyspark.sql import DataFrame, SparkSession

from instep.files import create_scratch_dir
from instep.plans.store import Store
from instep.sources.tables import InputFolder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from an input directory."""
    return InputFolder(spark, data_dir).read(table)


def create_temp_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store that is seeded from an input directory and discarded on application exit."""
    return Store(InputFolder(spark, data_dir), create_scratch_dir(spark))
