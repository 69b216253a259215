"""Connected components, computed in a number of iterations logarithmic in component diameter.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The ``within`` columns partition the links into separate graphs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, explode, when

from instep.files import materialize
from instep.scaling.grouping import skew_join


def _with_min_neighbor(links: DataFrame, within: Sequence[str], end: str) -> DataFrame:
    """Add ``lowest``: the minimum lower neighbor of each link's ``end`` node, or null if none."""
    min_neighbors = links.groupBy(*within, col("high").alias(end)).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(links, min_neighbors, [*within, end], "left")


def _shorten(links: DataFrame, within: Sequence[str]) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    These relink each node's higher neighbors, then its lower neighbors, to its minimum neighbor.
    """
    large_star_links = _with_min_neighbor(links, within, "low").select(
        *within, "high", coalesce("lowest", "low").alias("low")
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbor(large_star_links, within, "high")
        .select(*within, high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _ends(links: DataFrame) -> DataFrame:
    return links.withColumn("node", explode(array("high", "low")))


def _is_star_forest(links: DataFrame, within: Sequence[str]) -> bool:
    """Check for convergence: every node with a lower neighbor has exactly one link."""
    is_unconverged = bool_or(col("node") == col("high")) & (count("*") > 1)
    nodes = _ends(links).groupBy(*within, "node").agg(is_unconverged.alias("unsettled"))
    return nodes.where("unsettled").isEmpty()


def find_connected_components(links: DataFrame, within: Sequence[str]) -> DataFrame:
    """Map each linked ``node`` to ``root``, the minimum node in its component.

    Every link must satisfy ``high`` > ``low``.
    """
    links = materialize(links.distinct())
    while not _is_star_forest(links, within):
        links = materialize(_shorten(links, within))
    return _ends(links).select(*within, "node", col("low").alias("root")).distinct()
