"""Helpers for building small test corpora. All texts here and in the tests are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row_id _row_id ROW_TAG position part record rows runs lines count copy id".split()
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, num_words: int) -> str:
    """Generate a text of random words with no repeated long n-grams."""
    rng = Random(str(seed))
    return " ".join("".join(rng.choices("abcdeilnoöst", k=6)) for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "Ünï çode 漢字 😀\x00 \x1c Ends"),
    (5, random_text("long", 40_000)),
    (6, "a" * 3000),
    (7, random_text("twice", 60)),
    (7, random_text("twice", 60)),
    (7, random_text("same id", 60)),
    (0, random_text("zero", 60)),
    (None, random_text("no id", 60)),
    (None, None),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows and add ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(result_df: DataFrame) -> list:
    """Collect rows, asserting that column names are unique and conflicting columns unchanged."""
    rows = result_df.collect()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
