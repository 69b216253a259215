"""Reports on play history and the updates pending for the next sync."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lower,
    row_number,
    when,
)

from instep.model import COPY_KEY, EPISODE, PLAYBACK_COLUMNS, SCOPE_KEY, SERVER_KEY
from instep.operators.cursors import scopes_of
from instep.operators.reconcile import is_played, find_stale_copies, with_sources
from instep.scaling.sequences import Sequences


def paginate_by_play_date(
    library: DataFrame, offset: int = 0, limit: int = 25, newest_first: bool = True
) -> DataFrame:
    """Return one page of each scope's copies, with ``play_rank`` by play date, then local id."""
    if offset < 0 or limit < 1:
        raise ValueError(
            "the offset must not be negative and the limit must be positive"
        )
    output_cols = ["name", *PLAYBACK_COLUMNS]
    sort_key = bitwise_not("watched_date") if newest_first else col("watched_date")
    copies = library.select(*COPY_KEY, *output_cols, sort_key.alias("place"))
    order_by = ["place", "local_id"]
    # Up to this rank Spark applies the limit before the shuffle; deeper pages are ranked in slices.
    threshold = int(
        library.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if offset + limit <= threshold:
        rank = row_number().over(Window.partitionBy(*SCOPE_KEY).orderBy(*order_by))
        ranked = copies.withColumn("play_rank", rank)
    else:
        ranked = (
            Sequences.of(copies, SCOPE_KEY, order_by).with_row_number("play_rank").rows
        )
    return ranked.where(col("play_rank").between(offset + 1, offset + limit)).select(
        *COPY_KEY, col("play_rank").cast("int"), *output_cols
    )


def count_pending_per_scope(library: DataFrame, servers: DataFrame) -> DataFrame:
    """Count the ``pending`` updates for every configured scope, including scopes with none."""
    counts = (
        find_stale_copies(library).groupBy(*SCOPE_KEY).agg(count("*").alias("pending"))
    )
    return (
        scopes_of(servers)
        .join(counts, SCOPE_KEY, "left")
        .select(*SERVER_KEY, lower("item_type").alias("type_label"), "pending")
        .fillna(0, "pending")
    )


def count_overwrites(library: DataFrame) -> DataFrame:
    """Count each scope's pending updates by what they would overwrite; categories may overlap.

    ``future_dated`` plays are later than their source's ``last_seen``, which indicates clock skew.
    """
    favorite = col("is_favorite")
    new_favorite = col("source.is_favorite")
    position = col("watched_position_ticks")
    new_position = col("source.watched_position_ticks")
    future_dated = col("source.watched_date") > col("source.last_seen")
    return (
        find_stale_copies(library, carry=["last_seen"])
        .groupBy(*SCOPE_KEY)
        .agg(
            count("*").alias("updates"),
            count_if(col("watched_date") == 0).alias("first_plays"),
            count_if(~favorite & new_favorite).alias("favorites_set"),
            count_if(favorite & ~new_favorite).alias("favorites_lost"),
            count_if((new_position > 0) & (new_position < position)).alias("rewinds"),
            count_if(new_position > 0).alias("unfinished"),
            count_if(future_dated).alias("future_dated"),
        )
    )


def summarize_series_progress(library: DataFrame) -> DataFrame:
    """Count the played episodes before and after a sync, per server and series."""
    is_pending = col("source").isNotNull()
    date_after_sync = coalesce("source.watched_date", "watched_date")
    return (
        with_sources(library.where(col("item_type") == EPISODE))
        .groupBy(*SERVER_KEY, "series_name")
        .agg(
            count("*").alias("episodes"),
            count_if(is_played()).alias("played"),
            count_if(is_pending).alias("pending"),
            count_if(date_after_sync > 0).alias("played_after"),
            F.max(when(date_after_sync > 0, date_after_sync)).alias(
                "last_played_after"
            ),
        )
    )
