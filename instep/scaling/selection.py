"""Filters for small, sparse id sets that support Parquet predicate pushdown and data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from instep.files import compute_aggregates
from instep.scaling.grouping import semi_join

# Maximum number of ids collected to the driver, and maximum number of terms in one predicate.
MAX_LISTED_IDS, MAX_TERMS = 4096, 256


def collect_filter_ids(ids: DataFrame) -> list[tuple] | None:
    """Collect non-null ids as sorted tuples, or return None if they exceed ``MAX_LISTED_IDS``."""
    id_rows = ids.dropna().limit(MAX_LISTED_IDS + 1).collect()
    return sorted(map(tuple, id_rows)) if len(id_rows) <= MAX_LISTED_IDS else None


def any_of(column: str, ids: Sequence[int]) -> Column:
    """Build a predicate matching an integer column against at most ``MAX_TERMS`` values.

    ``isin`` is pushed down to the Parquet page index only as a min/max range, whereas these
    equality predicates are each checked against every page.
    """
    return expr(" OR ".join(f"{column} = {value}L" for value in ids) or "false")


def in_id_ranges(column: str, ids: Sequence[int]) -> Column:
    """Build the tightest predicate that covers ``ids`` in at most ``MAX_TERMS`` integer ranges."""
    ids = sorted(ids)
    gaps = sorted(
        (ids[i - 1] - ids[i], i) for i in range(1, len(ids)) if ids[i] > ids[i - 1] + 1
    )
    splits = sorted(i for _, i in gaps[: MAX_TERMS - 1])
    ranges = [
        (ids[start], ids[end - 1])
        for start, end in zip([0, *splits], [*splits, len(ids)])
        if start < end
    ]
    predicates = (f"{column} >= {low}L AND {column} <= {high}L" for low, high in ranges)
    return expr(" OR ".join(predicates) or "false")


def prefilter_by_ids(
    rows: DataFrame, target_ids: DataFrame, id_column: str
) -> DataFrame:
    """Return a superset of the rows whose id is in ``target_ids``.

    The ids are pushed down to the scan as ranges, or as one min/max range if there are too many.
    """
    ids = target_ids.select(id_column)
    if (collected_ids := collect_filter_ids(ids)) is not None:
        return rows.where(
            in_id_ranges(id_column, [value for (value,) in collected_ids])
        )
    bounds = compute_aggregates(ids, low=F.min(id_column), high=F.max(id_column))
    return rows.where(col(id_column).between(bounds["low"], bounds["high"]))


def filter_by_ids(rows: DataFrame, target_ids: DataFrame, id_column: str) -> DataFrame:
    """Return exactly the rows whose id is in ``target_ids``."""
    return semi_join(
        prefilter_by_ids(rows, target_ids, id_column), target_ids, [id_column]
    )
