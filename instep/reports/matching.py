"""Reports on cross-server match quality, including missed matches and likely false positives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    when,
)

from instep.functions.identity import clean_provider_id, key_tier
from instep.model import PROVIDERS, SCOPE_KEY, SERVER_KEY, TITLE_KEY
from instep.operators.reconcile import is_played, with_match_key
from instep.scaling.grouping import get_latest_per_key, has_multiple_values


def compute_coverage_by_tier(library: DataFrame) -> DataFrame:
    """Count copies matched on another server and unmatched plays, per scope and key tier."""
    copies = with_match_key(library).withColumn("key_tier", key_tier())
    group_key = [*SCOPE_KEY, "key_tier"]
    unmatched_counts = (
        copies.groupBy(*TITLE_KEY, "key_tier")
        .agg(
            has_multiple_values("server").alias("shared"),
            F.min("server").alias("server"),
            count("*").alias("copies"),
            count_if(is_played()).alias("plays"),
        )
        .where(~col("shared"))
        .groupBy(*group_key)
        .agg(F.sum("copies").alias("unmatched"), F.sum("plays").alias("stranded_plays"))
    )
    matched_count = col("copies") - col("unmatched")
    return (
        copies.groupBy(*group_key)
        .agg(count("*").alias("copies"))
        .join(unmatched_counts, group_key, "left")
        .fillna(0, ["unmatched", "stranded_plays"])
        .select(
            *group_key,
            "copies",
            matched_count.alias("matched"),
            "stranded_plays",
            (matched_count / col("copies")).alias("matched_share"),
        )
    )


def summarize_provider_id_quality(feed: DataFrame) -> DataFrame:
    """Count feed records per server and provider by id quality: absent, lost, clean or altered."""
    raw_id = col("raw")
    grade = (
        when(raw_id.isNull() | (raw_id == ""), "absent")
        .when(clean_provider_id(raw_id).isNull(), "lost")
        .when(raw_id.rlike(r"\A(tt)?[0-9]+\z"), "clean")
        .otherwise("altered")
    )
    grades = ("absent", "lost", "clean", "altered")
    return (
        feed.select("arrival_id", *SERVER_KEY, "provider_ids.*")
        .distinct()
        .unpivot(SERVER_KEY, PROVIDERS, "provider", "raw")
        .withColumn("grade", grade)
        .groupBy(*SERVER_KEY, "provider")
        .agg(*[count_if(col("grade") == name).alias(name) for name in grades])
    )


def find_duplicate_titles(library: DataFrame) -> DataFrame:
    """Find titles duplicated on a server; ``behind`` counts copies without the latest play date."""
    server_title_key = [*SCOPE_KEY, "match_key"]
    return (
        with_match_key(library)
        .groupBy(*server_title_key, "watched_date")
        .agg(count("*").alias("at_date"), F.min("local_id").alias("local_id"))
        .groupBy(*server_title_key)
        .agg(
            F.sum("at_date").alias("copies"),
            max_by("local_id", "watched_date").alias("newest_local_id"),
            F.max("watched_date").alias("newest_watched_date"),
            F.min("watched_date").alias("oldest_watched_date"),
            (F.sum("at_date") - max_by("at_date", "watched_date")).alias("behind"),
        )
        .where(col("copies") > 1)
    )


def find_suspect_matches(library: DataFrame) -> DataFrame:
    """Find titles matched across servers whose copies may be different works.

    A title is flagged for conflicting secondary ids, runtimes that differ by more than 10%, or a
    name-based match key with an empty name.
    """
    runtime = when(col("runtime") > 0, col("runtime"))
    tolerance = call_function("div", F.min(runtime), lit(10))
    return (
        with_match_key(library)
        .groupBy(*TITLE_KEY)
        .agg(
            has_multiple_values("server").alias("shared"),
            count("*").alias("copies"),
            (has_multiple_values("tmdb_id") | has_multiple_values("tvdb_id")).alias(
                "id_conflict"
            ),
            (F.max(runtime) - F.min(runtime) > tolerance)
            .eqNullSafe(True)
            .alias("runtime_conflict"),
            ((key_tier() == "name") & bool_or(col("name") == "")).alias("blank_key"),
        )
        .where("shared AND (id_conflict OR runtime_conflict OR blank_key)")
        .drop("shared")
    )


def find_unsynced_differences(library: DataFrame) -> DataFrame:
    """Find titles whose latest copies differ across servers; copies with equal dates never sync."""
    flag_to_column = {
        "favorite_differs": "is_favorite",
        "position_differs": "watched_position_ticks",
        "progress_differs": "watched_progress",
    }
    diffs_per_date = (
        with_match_key(library)
        .groupBy(*TITLE_KEY, "watched_date")
        .agg(
            count_distinct("server").alias("servers"),
            *[
                has_multiple_values(column).alias(flag)
                for flag, column in flag_to_column.items()
            ],
        )
    )
    latest_diffs = get_latest_per_key(diffs_per_date, TITLE_KEY, ["watched_date"])
    return latest_diffs.where((col("servers") > 1) & greatest(*flag_to_column))
