"""Fuzzy matching for copies without ids whose name keys differ slightly in spelling or runtime.

Names are only compared within a *block* (household, type and series) and across the same or
adjacent runtime buckets (*cells*). Equivalent copies are first deduplicated into one *variant*, so
a title with many copies is compared once. Variant pairs are expanded to copy pairs at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha1,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from instep.files import materialize
from instep.functions.identity import key_tier
from instep.functions.text import lower_ascii, trigrams
from instep.model import COPY_KEY, HOUSEHOLD_ITEM_TYPE_KEY
from instep.operators.reconcile import with_match_key
from instep.scaling.grouping import many_to_many_join, semi_join
from instep.scaling.similarity import with_other_prefix, find_candidate_pairs, jaccard

MIN_SIMILARITY = 0.6
MAX_RUNTIME_GAP_TICKS = 100_000_000

_BLOCKING_KEY = [*HOUSEHOLD_ITEM_TYPE_KEY, "series_name"]


def _fingerprint(*columns: str) -> Column:
    """Hash columns that may contain long text into a compact surrogate key."""
    return unhex(sha1(to_json(struct(*columns))))


def _neighbor_cells() -> Column:
    return sequence(col("cell") - 1, col("cell") + 1)


def _filter_candidate_copies(library: DataFrame, max_gap: int) -> DataFrame:
    """Return copies in the same block as a name-keyed copy and in the same or an adjacent cell."""
    copies = (
        with_match_key(library.where(length("name") >= 3))
        .withColumn("name_key", when(key_tier() == "name", col("match_key")))
        .withColumn("cell", call_function("div", col("runtime"), lit(max_gap)))
    )
    probe_cells = copies.dropna(subset="name_key").withColumn(
        "cell", explode(_neighbor_cells())
    )
    return (
        semi_join(copies, probe_cells, [*_BLOCKING_KEY, "cell"])
        .withColumn("folded", lower_ascii("name"))
        .select(
            *_BLOCKING_KEY,
            "cell",
            "folded",
            "runtime",
            "name_key",
            "server",
            "local_id",
        )
        .withColumn("id", _fingerprint(*_BLOCKING_KEY, "cell", "folded"))
        .withColumn("variant", _fingerprint("id", "runtime", "name_key"))
    )


def _find_similar_variants(
    variants: DataFrame, threshold: float, max_gap: int
) -> DataFrame:
    """Return pairs of variants with similar names and runtimes.

    The search runs on each cell's distinct names, since runtimes can give one name many variants.
    """
    names = materialize(
        variants.groupBy("id", *_BLOCKING_KEY, "cell", "folded")
        .agg((count("name_key") > 0).alias("seeks"))
        .withColumn("elements", trigrams("folded"))
    )
    cells = when(col("seeks"), _neighbor_cells()).otherwise(array("cell"))
    bucket_entries = names.withColumn("at", explode(cells)).select(
        "id",
        size("elements").alias("size"),
        xxhash64(*_BLOCKING_KEY, "at").alias("bucket"),
        "seeks",
        (col("at") == col("cell")).alias("offers"),
    )
    trigram_sets = names.select("id", "elements")
    similar_names = (
        find_candidate_pairs(bucket_entries, trigram_sets, threshold)
        .join(trigram_sets, "id")
        .join(with_other_prefix(trigram_sets), "other_id")
        .select(
            "id", "other_id", jaccard("elements", "other_elements").alias("similarity")
        )
        .where(col("similarity") >= threshold)
    )
    variant_attributes = variants.select(
        *_BLOCKING_KEY, "id", "variant", "runtime", "name_key"
    )
    return (
        similar_names.join(variant_attributes.dropna(subset="name_key"), "id")
        .join(
            with_other_prefix(variant_attributes, shared=_BLOCKING_KEY),
            [*_BLOCKING_KEY, "other_id"],
        )
        .where(~col("name_key").eqNullSafe(col("other_name_key")))
        .where(F.abs(col("runtime") - col("other_runtime")) <= max_gap)
        .select("variant", "other_variant", "similarity")
    )


def find_similar_name_pairs(
    library: DataFrame,
    threshold: float = MIN_SIMILARITY,
    max_gap_ticks: int = MAX_RUNTIME_GAP_TICKS,
) -> DataFrame:
    """Pair each name-keyed copy with every similar copy of another title on another server.

    Both copies have the same household, type and series. ``similarity`` is the Jaccard index of
    their names' trigrams, ignoring ASCII case. Names shorter than three characters are excluded.
    """
    if not 0 < threshold <= 1 or max_gap_ticks < 1:
        raise ValueError("the threshold must be in (0, 1] and the runtime gap positive")
    copies = materialize(_filter_candidate_copies(library, max_gap_ticks))
    variants = copies.drop("server", "local_id").distinct()
    other_copies = with_other_prefix(copies.select("variant", "server", "local_id"))
    # Filter by server before expanding to copies, to avoid pairing all duplicates on one server.
    variant_servers = other_copies.drop("other_local_id").distinct()
    variant_matches = _find_similar_variants(variants, threshold, max_gap_ticks).join(
        variant_servers, "other_variant"
    )
    probe_copies = many_to_many_join(
        materialize(variant_matches), copies.select("variant", *COPY_KEY), ["variant"]
    )
    probe_copies = materialize(probe_copies.where(col("server") != col("other_server")))
    pairs = many_to_many_join(probe_copies, other_copies, variant_servers.columns)
    return pairs.select(*COPY_KEY, "other_server", "other_local_id", "similarity")
