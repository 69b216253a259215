"""Set similarity join that uses prefix filtering to avoid comparing all pairs.

Sort each set's elements by global frequency, rarest first. If two sets have a Jaccard similarity of
at least t, their k-th common element lies within the first (1 - t) * size + k elements of each; see
Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). An oversized bucket can therefore be
split on the candidates for the first common element, a sub-bucket that is still oversized on the
second, and so on. Splitting never drops a similar pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from instep.files import materialize
from instep.scaling.grouping import (
    skew_join,
    many_to_many_join,
    union_by_name,
    semi_join,
)

# Split a bucket if it has more than this many pairs per entry that the split would produce.
PAIRS_PER_ENTRY = 8

# Sets that still share an oversized bucket after this many splits are mostly true matches.
MAX_SPLITS = 3

# Tolerance that keeps floating-point rounding from making a filter stricter than the threshold.
_EPSILON = 1e-9


def jaccard(first: str, second: str) -> Column:
    """Return the Jaccard similarity of two array columns, each without duplicate elements."""
    overlap = F.size(array_intersect(first, second))
    return overlap / (F.size(first) + F.size(second) - overlap)


def with_other_prefix(rows: DataFrame, shared: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except ``shared`` with ``other_``, for the right side of a self-join."""
    return rows.toDF(
        *[name if name in shared else f"other_{name}" for name in rows.columns]
    )


def _sort_elements_by_frequency(sets: DataFrame) -> DataFrame:
    exploded = sets.select("id", explode("elements").alias("element"))
    counts = exploded.groupBy("element").agg(count("*").alias("uses"))
    ordered = sort_array(collect_list(struct("uses", "element")))["element"]
    return (
        skew_join(exploded, counts, ["element"])
        .groupBy("id")
        .agg(ordered.alias("elements"))
    )


def _split_large_buckets(
    entries: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Split oversized buckets on their prefix elements, up to ``MAX_SPLITS`` times.

    All entries in a resulting bucket share ``common`` elements. ``place`` is the position of the
    last shared element in each entry's own set.
    """
    size = col("size")
    position = col("place")
    overlap = col("common")
    max_unmatched = floor(size * (1 - threshold) + _EPSILON).cast("int")
    fan_out = least(size, max_unmatched + overlap + 1) - position
    pair_count = count_if("seeks").cast("double") * count_if("offers")
    is_oversized = (pair_count > PAIRS_PER_ENTRY * F.sum(fan_out)).alias("crowded")
    # Sets this small can meet the threshold without another common element.
    has_min_overlap = size * threshold <= overlap + _EPSILON

    entries = entries.withColumns({"place": lit(0), "common": lit(0)})
    results = []
    for depth in range(MAX_SPLITS):
        oversized = materialize(
            entries.groupBy("bucket").agg(is_oversized).where("crowded")
        )
        if oversized.isEmpty():
            break
        flagged = skew_join(entries, oversized, ["bucket"], "left")
        results.append(
            flagged.where(col("crowded").isNull() | has_min_overlap).drop("crowded")
        )
        to_split = flagged.where("crowded")
        if depth == 0:
            sets = materialize(
                _sort_elements_by_frequency(semi_join(sets, to_split, ["id"]))
            )
        prefix = posexplode(F.slice("elements", position + 1, fan_out)).alias(
            "skipped", "element"
        )
        sub_bucket_columns = {
            "bucket": xxhash64("bucket", "element"),
            "place": position + col("skipped") + 1,
            "common": overlap + 1,
        }
        expanded = (
            to_split.join(sets, "id")
            .select("*", prefix)
            .withColumns(sub_bucket_columns)
        )
        entries = materialize(expanded.select(*entries.columns))
    return union_by_name([*results, entries])


def find_candidate_pairs(
    entries: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct (``id``, ``other_id``) candidates covering every similar pair in a bucket.

    ``sets`` maps each ``id`` to its ``elements``. ``entries`` assigns an ``id`` and its ``size`` to
    a numeric ``bucket``, on the probe side (``seeks``), the index side (``offers``) or both.
    """
    max_overlap = col("common") + col("size") - col("place")
    entries = _split_large_buckets(entries, sets, threshold).withColumn(
        "reach", max_overlap
    )
    probe_side, index_side = (
        entries.where(role).select("bucket", "id", "size", "reach")
        for role in ("seeks", "offers")
    )
    min_overlap = (col("size") + col("other_size")) * (
        threshold / (1 + threshold)
    ) - _EPSILON
    return (
        many_to_many_join(
            probe_side, with_other_prefix(index_side, shared=["bucket"]), ["bucket"]
        )
        .where(least("reach", "other_reach") >= min_overlap)
        .select("id", "other_id")
        .distinct()
    )
