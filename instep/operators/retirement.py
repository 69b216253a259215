"""Handle retired servers, which are no longer configured but still have rows in the store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from instep.files import materialize
from instep.model import COPY_KEY, SERVER_KEY
from instep.operators.reconcile import plan_updates
from instep.scaling.grouping import skew_join
from instep.scaling.selection import filter_by_ids


def filter_configured_servers(df: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the rows that belong to a configured server."""
    return skew_join(df, servers, SERVER_KEY, "left_semi")


def find_updates_from_retired_servers(
    library: DataFrame, servers: DataFrame
) -> DataFrame:
    """Return updates from retired to configured servers, each with its replacement update, if any.

    Updates are only planned for households that have a retired server.
    """
    retired_servers = materialize(
        library.select(*SERVER_KEY).distinct().join(servers, SERVER_KEY, "left_anti")
    )
    affected_copies = filter_by_ids(library, retired_servers, "household_id")
    current_updates = plan_updates(affected_copies).select(
        *COPY_KEY,
        col("source_server").alias("retired_server"),
        col("watched_date").alias("retired_watched_date"),
    )
    retired_sources = retired_servers.withColumnRenamed("server", "retired_server")
    updates_from_retired = filter_configured_servers(
        skew_join(
            current_updates, retired_sources, retired_sources.columns, "left_semi"
        ),
        servers,
    )
    replacement_updates = plan_updates(
        filter_configured_servers(affected_copies, servers)
    )
    return updates_from_retired.join(
        replacement_updates.select(*COPY_KEY, "source_server", "watched_date"),
        COPY_KEY,
        "left",
    )
