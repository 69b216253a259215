"""Queries for cross-server title matching and match quality."""

from pyspark.sql import DataFrame, SparkSession

from instep.functions.identity import key_tier
from instep.model import COPY_KEY
from instep.operators.backfill import propose_imdb_ids
from instep.operators.clusters import cluster_copies
from instep.operators.near_names import find_similar_name_pairs
from instep.operators.reconcile import with_match_key
from instep.queries import read
from instep.reports import matching
from instep.reports.catalogue import estimate_distinct_works
from instep.reports.drift import compute_pairwise_drift


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each copy's match key and the tier it was derived from."""
    copies = with_match_key(read(spark, data_dir, "stored_copies"))
    return copies.select(*COPY_KEY, "match_key", key_tier().alias("key_tier"))


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the syncable copies per scope and key tier."""
    return matching.compute_coverage_by_tier(read(spark, data_dir, "stored_copies"))


def provider_id_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reported ids that cleaning keeps, modifies or drops, per server and provider."""
    return matching.summarize_provider_id_quality(read(spark, data_dir, "item_feed"))


def duplicate_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with multiple copies on the same server."""
    return matching.find_duplicate_titles(read(spark, data_dir, "stored_copies"))


def suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible false matches, where a sync might overwrite the wrong work."""
    return matching.find_suspect_matches(read(spark, data_dir, "stored_copies"))


def unsynced_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find favourites and resume positions that differ between servers and will never sync."""
    return matching.find_unsynced_differences(read(spark, data_dir, "stored_copies"))


def server_pair_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each server pair in a household: shared and missing titles, and which is ahead."""
    return compute_pairwise_drift(read(spark, data_dir, "stored_copies"))


def backfill_provider_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose IMDb ids for copies that lack one, by voting across all households."""
    return propose_imdb_ids(read(spark, data_dir, "stored_copies"))


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each copy to a cluster of copies connected by any shared id."""
    return cluster_copies(read(spark, data_dir, "stored_copies"))


def near_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy matches on other servers for copies that only have a name key."""
    return find_similar_name_pairs(read(spark, data_dir, "stored_copies"))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct works stored and played across all households."""
    return estimate_distinct_works(read(spark, data_dir, "stored_copies"))
