"""Predict a copy's IMDb id from its name and runtime, training on the copies that have one.

A copy's *features* are its normalized name, series, season and runtime. Several *match keys* are
derived from them, from strict to loose, and each key is mapped to one IMDb id by a majority vote of
the training copies. A new copy gets the id with the most support across its keys. The confidence is
the precision of its combination of agreeing key types, measured on training households held out of
a validation run (the rows flagged ``trial``).

Votes are integer counts and matching is an equi-join on the match key, so there are no pairwise
comparisons and the output is deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    lower,
    max_by,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from instep.files import materialize
from instep.functions.text import trigrams
from instep.model import COPY_KEY
from instep.scaling.grouping import get_latest_per_key, skew_join, union_by_name

# Copies of one title mostly differ by a few seconds, so runtimes are compared in 20-second buckets.
RUNTIME_CELL_TICKS = 200_000_000

# Number of MinHash values computed over a name's trigrams, used to match misspelt names.
NAME_SKETCHES = 2

_TITLE_FEATURES = ["item_type", "name", "series_name", "season_name", "runtime"]


def _normalize_title_features(copies: DataFrame) -> DataFrame:
    def normalize_text(text: Column | str) -> Column:
        return regexp_replace(lower(text), r"\(\d{4}\)|[^\p{L}\p{N}]+", "")

    season_number = regexp_extract("season_name", r"0*(\d+)", 1)
    season = coalesce(nullif(season_number, lit("")), normalize_text("season_name"))
    normalized_cols = {
        "name": normalize_text("name"),
        "series_name": normalize_text("series_name"),
        "season_name": season,
    }
    return copies.withColumns(normalized_cols)


def _explode_match_keys(features: DataFrame) -> DataFrame:
    """Explode to one row per match key (``clue``); ``kind`` is a bit flag, higher if stricter."""
    has_name = col("name") != ""
    has_runtime = col("runtime") > 0
    # Bucket twice, offset by half a bucket, so that close runtimes share at least one bucket.
    runtime_buckets = [
        struct(lit(shift), floor(col("runtime") / RUNTIME_CELL_TICKS + shift))
        for shift in (0.0, 0.5)
    ]

    def compute_minhash(seed: int) -> Column:
        hashes = transform(trigrams("name"), lambda gram: xxhash64(gram, lit(seed)))
        return array_min(hashes)

    def build_key(kind: int, condition: Column, *parts: Column | str) -> Column:
        key_hash = xxhash64(
            lit(kind), "item_type", "series_name", "season_name", *parts
        )
        return when(condition, struct(lit(kind).alias("kind"), key_hash.alias("clue")))

    minhash_cols = {
        f"sketch_{seed}": compute_minhash(seed) for seed in range(NAME_SKETCHES)
    }
    match_keys = [
        *[
            build_key(16, has_name & has_runtime, "name", bucket)
            for bucket in runtime_buckets
        ],
        build_key(8, has_name, "name"),
        *[
            build_key(4, has_name & has_runtime, name, bucket)
            for name in minhash_cols
            for bucket in runtime_buckets
        ],
        build_key(2, has_runtime, "runtime"),
        *[
            build_key(1, has_runtime & (col("series_name") != ""), bucket)
            for bucket in runtime_buckets
        ],
    ]
    exploded_keys = inline(array_compact(array(*match_keys)))
    return features.withColumns(minhash_cols).select(*features.columns, exploded_keys)


def _majority_vote(examples: DataFrame) -> DataFrame:
    """Return the most common IMDb id and its percent ``share`` per ``trial`` flag and match key."""
    trial_flags = when(col("left_out"), lit([False])).otherwise(lit([False, True]))
    return (
        _explode_match_keys(examples)
        .withColumn("trial", explode(trial_flags))
        .groupBy("trial", "clue", "imdb_id")
        .agg(F.sum("copies").alias("votes"))
        .groupBy("trial", "clue")
        .agg(
            max_by("imdb_id", struct("votes", "imdb_id")).alias("work"),
            floor(F.max("votes") * 100 / F.sum("votes")).alias("share"),
        )
    )


def _predict_best_match(features: DataFrame, key_votes: DataFrame) -> DataFrame:
    """Return the top IMDb id per feature row; ``evidence`` is a bitmask of the key types it won."""
    candidates = (
        skew_join(_explode_match_keys(features), key_votes, ["trial", "clue"])
        .groupBy("trial", *_TITLE_FEATURES, "work")
        .agg(
            F.sum(col("kind") * col("share")).alias("support"),
            bit_or(when(col("share") > 50, col("kind")).otherwise(0)).alias("evidence"),
        )
    )
    return get_latest_per_key(
        candidates, ["trial", *_TITLE_FEATURES], ["support", "work"]
    )


def predict_imdb_ids(
    training: DataFrame, copies: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return each copy with its ``predicted_imdb_id`` and ``confidence``, both null if unmatched.

    The ``imdb_id`` in ``copies`` is passed through and never used for prediction.
    """
    is_holdout = (pmod(xxhash64("household_id"), lit(4)) == 0).alias("left_out")
    examples = materialize(
        _normalize_title_features(training)
        .groupBy(*_TITLE_FEATURES, "imdb_id", is_holdout)
        .agg(count("*").alias("copies"))
    )
    validation = examples.where("left_out").withColumn("trial", lit(True))
    inference = _normalize_title_features(copies).withColumn("trial", lit(False))
    features = union_by_name(
        df.select("trial", *_TITLE_FEATURES) for df in (validation, inference)
    ).distinct()
    predictions = materialize(_predict_best_match(features, _majority_vote(examples)))

    num_correct = F.sum(when(col("work") == col("imdb_id"), col("copies")).otherwise(0))
    # At most 32 rows: one for each combination of the five match key types.
    calibration = (
        validation.join(predictions, ["trial", *_TITLE_FEATURES])
        .groupBy("evidence")
        .agg(((num_correct + 1) / (F.sum("copies") + 2)).alias("trust"))
    )
    matches = (
        predictions.join(broadcast(calibration), "evidence", "left")
        .withColumn("confidence", coalesce("trust", lit(0.5)))
        .where(col("confidence") >= min_confidence)
    )
    return inference.join(matches, ["trial", *_TITLE_FEATURES], "left").select(
        *COPY_KEY, "imdb_id", col("work").alias("predicted_imdb_id"), "confidence"
    )


def evaluate_matches(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute precision on copies with a known id, and recall on those whose id is in training."""
    join_keys = ["item_type", "imdb_id"]
    training_ids = training.select(*join_keys).distinct().withColumn("seen", lit(True))
    num_correct = count_if(col("predicted_imdb_id") == col("imdb_id"))
    return skew_join(
        predictions.dropna(subset="imdb_id"), training_ids, join_keys, "left"
    ).agg(
        count("*").alias("held_out"),
        try_divide(num_correct, count("predicted_imdb_id")).alias("precision"),
        try_divide(num_correct, count("seen")).alias("recall"),
    )
