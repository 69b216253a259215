"""Cluster titles that have different match keys but are transitively linked by provider ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)

from instep.functions.identity import provider_key
from instep.model import COPY_KEY, PROVIDERS, HOUSEHOLD_ITEM_TYPE_KEY, TITLE_KEY
from instep.operators.reconcile import with_match_key
from instep.scaling.components import find_connected_components
from instep.scaling.grouping import skew_join


def _build_title_edges(copies: DataFrame) -> DataFrame:
    """Link titles that share an id to the one with the lowest match key, avoiding pairwise edges."""
    provider_keys = array_compact(array(*map(provider_key, PROVIDERS)))
    ids = copies.select(*TITLE_KEY, explode(provider_keys).alias("id")).distinct()
    shared_ids = (
        ids.groupBy(*HOUSEHOLD_ITEM_TYPE_KEY, "id")
        .agg(F.min("match_key").alias("low"), count("*").alias("titles"))
        .where(col("titles") > 1)
    )
    return (
        skew_join(ids, shared_ids, [*HOUSEHOLD_ITEM_TYPE_KEY, "id"])
        .select(*HOUSEHOLD_ITEM_TYPE_KEY, col("match_key").alias("high"), "low")
        .where(col("high") != col("low"))
    )


def cluster_copies(library: DataFrame) -> DataFrame:
    """Return each copy with its cluster's root copy, copy count and match key count.

    The graph's nodes are titles, not copies. Most titles have no edges, so they are left out of
    the graph and form singleton clusters.
    """
    copies = with_match_key(library)
    titles = copies.groupBy(*TITLE_KEY).agg(
        F.min(struct("server", "local_id")).alias("first"), count("*").alias("copies")
    )
    components = find_connected_components(
        _build_title_edges(copies), HOUSEHOLD_ITEM_TYPE_KEY
    ).withColumnRenamed("node", "match_key")
    clusters = (
        titles.join(components, TITLE_KEY)
        .groupBy(*HOUSEHOLD_ITEM_TYPE_KEY, "root")
        .agg(
            F.min("first").alias("cluster_first"),
            F.sum("copies").alias("cluster_copies"),
            count("*").alias("cluster_keys"),
        )
    )
    root_copy = coalesce("cluster_first", "first")
    title_clusters = titles.join(
        skew_join(components, clusters, [*HOUSEHOLD_ITEM_TYPE_KEY, "root"]),
        TITLE_KEY,
        "left",
    ).select(
        *TITLE_KEY,
        root_copy["server"].alias("root_server"),
        root_copy["local_id"].alias("root_local_id"),
        coalesce("cluster_copies", "copies").alias("cluster_copies"),
        coalesce("cluster_keys", lit(1)).alias("cluster_keys"),
    )
    return skew_join(copies, title_clusters, TITLE_KEY).select(
        *COPY_KEY, "root_server", "root_local_id", "cluster_copies", "cluster_keys"
    )
