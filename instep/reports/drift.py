"""Report on pairwise drift between the servers of a household.

The report has one row per server pair, but pairs are not generated per title. Each title is
reduced to a *ranking* (the ``standing`` column): the servers that have it, ranked by play date.
Titles are counted per ranking, and only the distinct rankings are exploded into pairs. A household
with a few servers has a few dozen rankings, regardless of how many titles it has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from instep.model import SCOPE_KEY, HOUSEHOLD_ITEM_TYPE_KEY, TITLE_KEY
from instep.operators.reconcile import with_match_key
from instep.scaling.grouping import skew_join

# Number of servers in a ranking that one task pairs with the remaining servers.
SERVERS_PER_TASK = 64


def _count_titles_by_ranking(server_titles: DataFrame) -> DataFrame:
    """Count titles per server ranking.

    Each collected array has one entry per server, and n servers produce n(n-1)/2 report rows, so
    array length is bounded by roughly the square root of the report's row count.
    """

    def rank_server(entry: Column) -> Column:
        rank = array_position("dates", entry["date"])
        return struct(entry["server"].alias("server"), rank.alias("rank"))

    # The explode stops the optimizer from inlining the sort into ``rank_server`` and repeating it.
    sorted_dates = explode(array(sort_array("holders.date")))
    return (
        server_titles.groupBy(*TITLE_KEY)
        .agg(sort_array(collect_list(struct("server", "date"))).alias("holders"))
        .where(F.size("holders") > 1)
        .withColumn("dates", sorted_dates)
        .groupBy(
            *HOUSEHOLD_ITEM_TYPE_KEY,
            transform("holders", rank_server).alias("standing"),
        )
        .agg(count("*").alias("titles"))
    )


def _explode_server_pairs(rankings: DataFrame) -> DataFrame:
    """Explode rankings into server pairs ``a`` and ``b``, splitting long rankings across tasks."""
    size, start = F.size("standing"), col("start")
    server_a = posexplode(F.slice("standing", start, SERVERS_PER_TASK)).alias(
        "place", "a"
    )
    server_b = explode(F.slice("standing", start + col("place") + 1, size)).alias("b")
    chunk_starts = explode(sequence(lit(1), size - 1, lit(SERVERS_PER_TASK)))
    num_partitions = rankings.sparkSession.sparkContext.defaultParallelism
    return (
        rankings.withColumn("start", chunk_starts)
        .repartition(num_partitions, *HOUSEHOLD_ITEM_TYPE_KEY, "standing", "start")
        .select("*", server_a)
        .select(*HOUSEHOLD_ITEM_TYPE_KEY, "titles", "a", server_b)
    )


def compute_pairwise_drift(library: DataFrame) -> DataFrame:
    """Count shared, missing and more recently played titles per item type and server pair.

    Only pairs with at least one title in common are included.
    """
    server_titles = (
        with_match_key(library)
        .groupBy(*TITLE_KEY, "server")
        .agg(greatest(F.max("watched_date"), lit(0)).alias("date"))
    )
    title_count = col("titles")
    rank_diff = col("a.rank") - col("b.rank")
    pairs = (
        _explode_server_pairs(_count_titles_by_ranking(server_titles))
        .groupBy(
            *HOUSEHOLD_ITEM_TYPE_KEY,
            col("a.server").alias("server_a"),
            col("b.server").alias("server_b"),
        )
        .agg(
            F.sum(title_count).alias("shared"),
            F.sum(when(rank_diff > 0, title_count).otherwise(0)).alias("a_ahead"),
            F.sum(when(rank_diff < 0, title_count).otherwise(0)).alias("b_ahead"),
        )
    )
    scope_totals = server_titles.groupBy(*SCOPE_KEY).agg(count("date").alias("held"))
    for side in "ab":
        side_totals = scope_totals.withColumnRenamed("server", f"server_{side}")
        pairs = (
            skew_join(pairs, side_totals, [*HOUSEHOLD_ITEM_TYPE_KEY, f"server_{side}"])
            .withColumn(f"only_{side}", col("held") - col("shared"))
            .drop("held")
        )
    return pairs.select(
        *HOUSEHOLD_ITEM_TYPE_KEY,
        "server_a",
        "server_b",
        "shared",
        "only_a",
        "only_b",
        "a_ahead",
        "b_ahead",
    )
