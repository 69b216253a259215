"""Cardinality estimates for the combined catalogue of all households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from instep.functions.identity import key_tier
from instep.operators.reconcile import is_played, with_match_key

# 2^14 registers per sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_distinct_works(library: DataFrame) -> DataFrame:
    """Count copies and estimate distinct and played works by type and tier, with ``all`` rollups.

    The library is scanned once; the rollups are unions of the per-group HyperLogLog sketches.
    """
    work_hash = xxhash64("item_type", "match_key")
    sketch_cols = {"works": work_hash, "played_works": when(is_played(), work_hash)}
    return (
        with_match_key(library)
        .groupBy("item_type", key_tier().alias("key_tier"))
        .agg(
            count("*").alias("copies"),
            *[
                hll_sketch_agg(col, SKETCH_BITS).alias(name)
                for name, col in sketch_cols.items()
            ],
        )
        .rollup("item_type", "key_tier")
        .agg(
            F.sum("copies").alias("copies"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ],
        )
        .fillna("all")
    )
