"""Near-duplicate detection with SimHash fingerprints and a meet-in-the-middle join.

Two fingerprints within a given Hamming distance share a bit-flip variant halfway between them.
Each fingerprint is therefore expanded into its variants within half the distance, and the variant
is used as the join key. Only fingerprints within that small radius can produce a given variant, so
the join has no hot keys regardless of the data. For SimHash, see Charikar, "Similarity Estimation
Techniques from Rounding Algorithms" (2002).
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from instep.llm.arrays import (
    byte_lengths,
    map_in_batches,
    join_utf8,
    lengths_to_offsets,
    parent_indices,
    ranges,
    split_words,
)
from instep.llm.frames import (
    ROW_KEY,
    left_join_on_row_key,
    row_key,
    shuffle_partitions,
    unique_column_name,
    stored,
    materialize_result,
)
from instep.scaling.components import find_connected_components
from instep.scaling.grouping import skew_join, union_by_name

SEED = 42

# Larger distances produce tens of thousands of variants per fingerprint.
MAX_DISTANCE = 4

_PORTION_BYTES = 1 << 20

# Approximate cap on variants per task, since the join's hash table can't spill to disk.
_VARIANTS_PER_TASK = 2_000_000

# Bits are counted four at a time in the 16-bit lanes of a uint64. This batch size avoids overflow.
_SHINGLES_PER_BATCH = 1 << 15
_LANES = np.uint64(0x0001000100010001)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts))
    data = join_utf8(words, " ")
    word_offsets = lengths_to_offsets(byte_lengths(words) + 1)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    text_indices = parent_indices(shingle_counts)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(text_indices), _SHINGLES_PER_BATCH):
        first, rows = (
            values[offset : offset + _SHINGLES_PER_BATCH]
            for values in (first_words, text_indices)
        )
        bounds = zip(
            word_offsets[first].tolist(),
            (word_offsets[first + widths[rows]] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(data[a:b], SEED) for a, b in bounds], np.uint64
        )
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for bit in range(16):
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
            bit_counts[rows[starts], bit::16] += lanes.view(np.uint16).reshape(-1, 4)
    bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(bits.view("<i8").ravel())


def _bit_flip_variants(fingerprints: DataFrame, max_flips: int) -> DataFrame:
    """Explode each fingerprint into one ``variant`` per ``mask`` of up to ``max_flips`` bits."""
    bits = [1 << bit for bit in range(63)] + [-(1 << 63)]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
    mask_array = from_json(lit(str(masks)), "ARRAY<BIGINT>")
    return fingerprints.withColumn("mask", explode(mask_array)).withColumn(
        "variant", col("fingerprint").bitwiseXOR(col("mask"))
    )


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int, passes: int = 4
) -> DataFrame:
    """Return ``fingerprint`` pairs (``high`` > ``low``) within Hamming distance ``max_distance``.

    An odd distance 2h + 1 has no midpoint, so one side flips h + 1 bits. One of the two
    fingerprints has at least h + 1 of the differing bits set, so flipping only set bits still finds
    every pair and prunes most of those variants.

    The variants are larger than the source texts, so the join is split by variant modulo
    ``passes``, and each pass releases its shuffle data before the next. The number of passes
    doesn't affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or passes < 1:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, and passes at least 1"
        )
    radius, extra_flip = divmod(max_distance, 2)
    distinct = stored(fingerprints.select("fingerprint").distinct())
    # The input expands several hundredfold, so size the partitions by variant count instead.
    variants_per_pass = (
        distinct.count()
        * sum(math.comb(64, flips) for flips in range(radius + 1))
        / passes
    )
    num_partitions = max(
        math.ceil(variants_per_pass / _VARIANTS_PER_TASK),
        shuffle_partitions(distinct.sparkSession),
    )
    distinct = distinct.repartition(num_partitions)
    fingerprint = col("fingerprint")
    other = col("other")
    mask = col("mask")
    build_side = _bit_flip_variants(distinct, radius).select(
        "variant", fingerprint.alias("other")
    )
    probe_side = _bit_flip_variants(distinct, radius + extra_flip).where(
        (bit_count(mask) <= radius) | (fingerprint.bitwiseAND(mask) == mask)
    )
    distance = bit_count(fingerprint.bitwiseXOR(other))
    has_extra_flip = bit_count(fingerprint.bitwiseXOR(col("variant"))) > radius
    is_candidate = when(has_extra_flip, distance == max_distance).otherwise(
        fingerprint > other
    )

    def find_pairs_in_pass(pass_index: int) -> DataFrame:
        in_pass = pmod("variant", lit(passes)) == pass_index
        return (
            probe_side.where(in_pass)
            .drop("mask")
            .repartition(num_partitions, "variant")
            .join(
                build_side.where(in_pass)
                .repartition(num_partitions, "variant")
                .hint("shuffle_hash"),
                "variant",
            )
            .where(is_candidate & (distance <= max_distance))
            .select(
                greatest(fingerprint, other).alias("high"),
                least(fingerprint, other).alias("low"),
            )
            .distinct()
        )

    return union_by_name(
        stored(find_pairs_in_pass(pass_index)) for pass_index in range(passes)
    ).distinct()


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the row count, fingerprint and connected component for each ``ROW_KEY``.

    ``is_first`` marks the representative of each component.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("BIGINT")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        compute = partial(_compute_fingerprints, shingle_words=shingle_words)
        return map_in_batches(compute, texts, _PORTION_BYTES)

    def build_components() -> DataFrame:
        fingerprinted = documents.select(
            *row_key(id_column, text_column),
            isnull(id_column).alias("unnamed"),
            fingerprint_udf(text_column).alias("fingerprint"),
        )
        members = stored(
            fingerprinted.groupBy(*fingerprinted.columns).agg(
                F.count("*").alias("rows")
            )
        )
        roots = find_connected_components(
            find_near_fingerprint_pairs(members, max_distance), within=[]
        )
        roots = roots.withColumnRenamed("node", "fingerprint")
        members_with_root = stored(
            skew_join(members, roots, ["fingerprint"], "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        sort_key = struct("unnamed", *ROW_KEY)
        representatives = members_with_root.groupBy("root").agg(
            F.min(sort_key).alias("first")
        )
        return skew_join(members_with_root, representatives, ["root"]).select(
            *ROW_KEY,
            "rows",
            "fingerprint",
            when(~col("first.unnamed"), col("first.row_id")).alias("component_id"),
            (sort_key == col("first")).alias("is_first"),
        )

    return materialize_result(documents.sparkSession, build_components)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each text's 64-bit ``fingerprint`` and ``component_id``, the lowest id in its group.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    ASCII-lowercased shingles; ties give 0. Two texts are connected if their fingerprints differ in
    at most ``max_distance`` bits, and groups are the connected components.

    A text shorter than a shingle counts as one shingle. A null or blank text has fingerprint 0 and
    is matched like any other. A group with only null ids has a null ``component_id``.
    """
    components = _assign_components(
        documents, shingle_words, max_distance, id_column, text_column
    )
    join_key = row_key(id_column, text_column)
    return left_join_on_row_key(
        documents, join_key, components.select(*ROW_KEY, "fingerprint", "component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each ``group_near_duplicates`` group, keeping one row with the lowest id."""
    components = _assign_components(
        documents, shingle_words, max_distance, id_column, text_column
    )
    count_column = unique_column_name(documents, "rows")
    representatives = components.where("is_first").select(
        *ROW_KEY, col("rows").alias(count_column)
    )
    deduplicated = left_join_on_row_key(
        documents, row_key(id_column, text_column), representatives
    ).dropna(subset=[count_column])
    # Only shuffle the texts a second time if some of the remaining rows share a row key.
    if not representatives.where(col(count_column) > 1).isEmpty():
        deduplicated = deduplicated.dropDuplicates([id_column, text_column])
    return deduplicated.drop(count_column)
