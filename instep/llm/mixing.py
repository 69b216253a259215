"""Mix sources to target weights using balanced sampling (the cube method).

Every document in a source has the same expected number of copies. Independent sampling would miss
the source's target by several long documents. Instead, inclusion probabilities are updated jointly,
preserving the expected word and document counts, until all but two are 0 or 1. See Deville and
Tille, "Efficient Balanced Sampling: The Cube Method" (2004), and, for merging blocks, Chauvet,
"Stratified Balanced Sampling" (2009).
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    when,
    xxhash64,
)

from instep.llm.frames import (
    ROW_KEY,
    WORD,
    left_join_on_row_key,
    row_key,
    unique_column_name,
    stored,
    materialize_result,
)
from instep.scaling.grouping import skew_join, union_by_name

# Floating-point tolerance for treating a probability as 0 or 1.
_EPSILON = 1e-9


def _null_space_direction(
    rows: np.ndarray, sizes: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return a probability update direction that preserves the word and document totals.

    Expects at least three units, longest first. They form three groups: the longest unit, and the
    longer and shorter halves of the rest. The cross product of the group totals gives one
    coefficient per group, which is multiplied by the per-unit ``scales``.
    """
    groups = np.digitize(np.arange(len(rows)), [1, (len(rows) + 1) // 2])
    doc_totals = np.bincount(groups, scales * rows).tolist()
    word_totals = np.bincount(groups, scales * rows * (sizes - sizes[-1])).tolist()
    cross = [
        doc_totals[a] * word_totals[b] - doc_totals[b] * word_totals[a]
        for a, b in ((1, 2), (2, 0), (0, 1))
    ]
    return scales * np.take(
        cross if any(cross) else [doc_totals[1], -doc_totals[0], 0], groups
    )


def run_flight_phase(
    probs: np.ndarray, rows: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but two probabilities to 0 or 1, preserving their expectations and both totals.

    Each sampling unit consists of ``rows`` rows of equal size, and units must be sorted longest
    first. The other units offset each update to the longest, so it is resolved first and short
    units are left for the landing phase.
    """
    probs = np.array(probs, float)
    units = np.arange(len(probs))
    while len(units := units[np.abs(probs[units] - 0.5) < 0.5 - _EPSILON]) > 2:
        current = probs[units]
        scales = np.minimum(current, 1 - current) ** 0.5 * rng.uniform(
            0.1, 1, len(units)
        )
        direction = _null_space_direction(rows[units], sizes[units], scales)
        inverse_steps = np.concatenate(
            [direction / (1 - current), -direction / current]
        )
        max_step = 1 / inverse_steps.max()
        min_step = 1 / inverse_steps.min()
        probs[units] += direction * (
            max_step if rng.random() * (max_step - min_step) < -min_step else min_step
        )
    result = np.abs(probs.round())
    result[units] = probs[units]
    return result


def land(probs: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities, minimizing word count error, then row count error."""
    units = np.flatnonzero((probs > 0) & (probs < 1))

    def compute_errors(candidate: Sequence[float]) -> tuple[float, float]:
        row_deltas = (candidate - probs[units]) * rows[units]
        return abs(row_deltas @ sizes[units]), abs(row_deltas.sum())

    rounded = probs.copy()
    rounded[units] = min(product((0.0, 1.0), repeat=len(units)), key=compute_errors)
    return rounded


def _sample_block(units: pa.Table) -> pa.Table:
    units = units.sort_by([("size", "descending"), ("draw", "ascending")])
    probs, rows, sizes = (units[name].to_numpy() for name in ("chance", "rows", "size"))
    num_blocks = units["blocks"][0].as_py()
    rng = np.random.default_rng([units["draw"][0].as_py() % 2**64, num_blocks])
    probs = run_flight_phase(probs, rows, sizes, rng)
    if num_blocks == 1:
        probs = land(probs, rows, sizes)
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probs)
    )


def _balanced_sample(units: DataFrame, block_size: int, max_blocks: int) -> DataFrame:
    """Resolve every inclusion probability (``chance``) to 0 or 1.

    Each block leaves up to two units unresolved, which are merged into fewer blocks each round.
    """
    resolved_dfs, fan_in = [], block_size // 2
    is_unresolved = (col("chance") > 0) & (col("chance") < 1)
    while True:
        units = units.withColumn("block", pmod("draw", "blocks"))
        sampled = units.groupBy("source", "block").applyInArrow(
            _sample_block, units.schema
        )
        if max_blocks <= 1:
            return union_by_name([*resolved_dfs, sampled])
        sampled = stored(sampled)
        resolved_dfs.append(sampled.where(~is_unresolved))
        units = sampled.where(is_unresolved).withColumn(
            "blocks", ceil(col("blocks") / fan_in)
        )
        max_blocks = math.ceil(max_blocks / fan_in)


def _source_target_size(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Allocate the budget by source weight, redistributing any excess over a source's limit."""
    weight = col("weight")
    limit = col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = limit <= weight * words_per_weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(limit, weight * words_per_weight)
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _source_join_key(column: str) -> Column:
    """Build a null-safe join key from the source column."""
    return coalesce(concat(lit("="), col(column)), lit("")).alias("source")


def _sample_copy_counts(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: int,
    block_size: int,
    seed: int,
) -> DataFrame:
    units = stored(sizes.groupBy(*sizes.columns).agg(count("*").alias("rows")))
    totals = units.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(count("*") / block_size).alias("blocks"),
    )
    sources = stored(totals.join(weights, "source", "left").fillna(0.0, ["weight"]))
    total_words, max_blocks = sources.agg(F.sum("source_size"), F.max("blocks")).first()
    target = _source_target_size(sources, total_share * (total_words or 0), max_epochs)
    epochs = col("target") / greatest("source_size", lit(1))
    planned = skew_join(
        units, sources.withColumn("target", target), ["source"]
    ).withColumns(
        {"draw": xxhash64(*ROW_KEY, lit(seed)), "chance": epochs - floor(epochs)}
    )
    copies = (floor(epochs) + col("chance")).cast("int").alias("copies")
    sampled = _balanced_sample(planned, block_size, max_blocks or 1)
    return sampled.select(*ROW_KEY, "size", "source_size", "target", copies)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    *,
    seed: int = 0,
    block_size: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add a ``copies`` count to each document so that every source meets its target word count.

    ``weights`` contains the source column and ``weight``. A budget of ``total_share`` times the
    total word count is allocated by weight. No source exceeds ``max_epochs`` times its own size,
    and no document exceeds ``max_epochs`` copies. Also adds ``size`` in words, ``source_size`` and
    the source's ``target``, which is met to within half a document. The result depends only on the
    rows, ``seed`` and ``block_size``. Each task holds about ``block_size`` documents at a time.

    Null is treated as its own source. A source with a missing, null or negative weight, or with no
    words, gets no copies. Rows with the same id, text and source are sampled as one long document.
    """
    if total_share < 0 or max_epochs < 1 or block_size < 4:
        raise ValueError(
            "total_share, max_epochs and block_size must be at least 0, 1 and 4"
        )
    key = row_key(id_column, text_column, source_column)
    size = coalesce(regexp_count(text_column, lit(WORD)), lit(0)).cast("long")
    sizes = documents.select(*key, _source_join_key(source_column), size.alias("size"))
    weight = F.sum(greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0)))
    weights = weights.groupBy(_source_join_key(source_column)).agg(
        weight.alias("weight")
    )
    sample_copies = partial(
        _sample_copy_counts, sizes, weights, total_share, max_epochs, block_size, seed
    )
    return left_join_on_row_key(
        documents, key, materialize_result(documents.sparkSession, sample_copies)
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of the ``plan_mix`` output ``copies`` times."""
    temp_column = unique_column_name(mix_plan, "copy")
    return mix_plan.withColumn(
        temp_column, explode(array_repeat(lit(0), "copies"))
    ).drop(temp_column)
