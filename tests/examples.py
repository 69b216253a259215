"""Run queries on small inputs for comparison with hand-computed results."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from instep.cli import available_queries
from tests.support import Workspace, values


class Example(NamedTuple):
    """A query's input tables and the sorted ``expected`` values of selected output columns."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list
    where: str = "true"


def make_cursor(server: str, last_sync: int, household_id: int = 1) -> dict:
    """Build a sync cursor row for a server's movies."""
    scope = {"household_id": household_id, "server": server, "item_type": "Movie"}
    return scope | {"last_sync": last_sync}


def run_examples(
    spark: SparkSession, root: Path, examples: dict[str, Example]
) -> dict[str, Future]:
    """Run each example and return the completed futures, keyed by query name.

    Small queries spend most of their time waiting, so they run concurrently.
    """
    queries = available_queries()

    def run_example(name: str, example: Example) -> list:
        data_dir = Workspace(spark, root / name).land(**example.tables).data_dir
        return values(
            queries[name](spark, data_dir).where(example.where),
            *example.columns.split()
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_example, name, example)
            for name, example in examples.items()
        }
