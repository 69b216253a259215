"""Exact top-k inner product search over a block index that is built and stored once.

One shuffle range-partitions vectors by sign pattern into task-sized *segments*. Their blocks are
bucketed by segment, so they are never shuffled again. Queries are shuffled instead, in waves: first
to the segments with the highest score upper bounds, then only to those whose bound is at least
the k-th best score so far. Blocks within a segment are pruned the same way; see ``blocks``.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from instep.files import empty_dataframe, create_scratch_dir, compute_aggregates
from instep.llm.arrays import lengths_to_offsets
from instep.llm.blocks import (
    NO_SCORE,
    WAVE_GROWTH,
    BlockIndex,
    select_exact_dtype,
    score_upper_bounds,
    partition_vectors,
)
from instep.llm.frames import stored, materialize_result
from instep.scaling.grouping import union_by_name
from instep.sinks.buckets import read_bucketed, write_bucketed

_QUERIES_PER_BATCH = 2048

# Approximate number of vector components per task, for each side (candidates and queries).
_TILE_COMPONENTS = 1 << 22

# Queries are routed using the bounds of *regions*, or groups of consecutive segments. The bounds
# are sent to every task, so cap both the region count and the total number of components.
MAX_REGIONS, _REGION_COMPONENTS = 4096, 1 << 20

_BLOCK_SCHEMA = "ids ARRAY<BIGINT>, vectors ARRAY<BIGINT>, highest ARRAY<BIGINT>, lowest ARRAY<BIGINT>"
_HIT_SCHEMA = "query_id BIGINT, match_id BIGINT, score BIGINT"


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Scale and floor each component. Return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    is_present = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[is_present] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _prepare_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, their count and maximum length (at least 1)."""
    vector = col(vector_column).cast("array<long>").alias("vector")
    vectors = rows.select(col(id_column).cast("long").alias("id"), vector)
    valid = stored(vectors.where(col("id").isNotNull() & forall("vector", isnotnull)))
    per_id = valid.groupBy("id").agg(
        F.count("*").alias("n"), F.max(size("vector")).alias("w")
    )
    stats = compute_aggregates(
        per_id, ids=F.count("*"), given=F.sum("n"), width=F.max("w")
    )
    if stats["ids"] < (stats["given"] or 0):
        valid = stored(valid.groupBy("id").agg(F.max("vector").alias("vector")))
    return valid, stats["ids"], stats["width"] or 1


def _build_blocks(
    batches: Iterable[pa.RecordBatch], width: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        segment = pa.Table.from_batches(batches).sort_by("id")
        ids = segment["id"].to_numpy()
        vectors = _to_matrix(segment["vector"], width)
        blocks = [
            (ids[rows], vectors[rows])
            for rows in partition_vectors(vectors, block_size)
        ]
        rows = [
            (block_ids, block.ravel(), block.max(axis=0), block.min(axis=0))
            for block_ids, block in blocks
        ]
        yield pa.record_batch(
            [*map(pa.array, zip(*rows))], ["ids", "vectors", "highest", "lowest"]
        )


def _route_queries(
    batches: Iterable[pa.RecordBatch], ranges: np.ndarray, places: slice
) -> Iterator[pa.RecordBatch]:
    """Yield one row for each (query, region) pair to search.

    Regions are ranked per query by descending score upper bound, and ``places`` slices that
    ranking. Regions whose bound is below the query's ``floor`` are pruned.
    """
    for batch in batches:
        for offset in range(0, len(batch), _QUERIES_PER_BATCH // 4):
            chunk = batch.slice(offset, _QUERIES_PER_BATCH // 4)
            queries = _to_matrix(chunk["vector"], ranges.shape[-1])
            dtype = select_exact_dtype(queries, ranges)
            bounds = score_upper_bounds(*ranges.astype(dtype), queries.astype(dtype)).T
            regions = np.argsort(-bounds, axis=1, kind="stable")[:, places]
            eligible = (
                np.take_along_axis(bounds, regions, 1)
                >= chunk["floor"].to_numpy()[:, None]
            )
            yield chunk.take(np.nonzero(eligible)[0]).append_column(
                "region", regions[eligible]
            )


def _search_segment(
    queries: pa.Table, blocks: pa.Table, width: int, k: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and blocks.num_rows:
        block_ends = lengths_to_offsets(pc.list_value_length(blocks["ids"]).to_numpy())[
            1:-1
        ]
        candidate_ids, candidates = (
            pc.list_flatten(blocks[name]).to_numpy() for name in ("ids", "vectors")
        )
        query_vectors, candidates = _to_matrix(
            queries["vector"], width
        ), candidates.reshape(-1, width)
        block_arrays = (
            np.split(values, block_ends) for values in (candidate_ids, candidates)
        )
        index = BlockIndex(*block_arrays, select_exact_dtype(query_vectors, candidates))
        query_ids = queries["id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        for offset in range(0, len(query_ids), _QUERIES_PER_BATCH):
            chunk = slice(offset, offset + _QUERIES_PER_BATCH)
            scores, matches = index.search(
                query_ids[chunk], query_vectors[chunk], k, min_scores[chunk]
            )
            hits = np.stack(
                [np.repeat(query_ids[chunk], k), matches.ravel(), scores.ravel()]
            )
            results.append(
                hits[
                    :,
                    (
                        (scores != NO_SCORE) & (scores >= min_scores[chunk, None])
                    ).ravel(),
                ]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "match_id", "score"])


@dataclass(frozen=True)
class VectorIndex:
    """Bucketed vector ``blocks`` and per-region ``ranges`` of shape (max/min, region, dimension).

    Each region covers ``span`` segments. A task holds about ``tile_size`` vectors from each side.
    """

    blocks: DataFrame
    ranges: np.ndarray
    span: int
    tile_size: int

    @classmethod
    def of(
        cls,
        candidates: DataFrame,
        *,
        block_size: int = 128,
        tile_size: int | None = None,
        id_column: str = "vec_id",
        vector_column: str = "vector",
    ) -> "VectorIndex":
        """Index all candidates. The default tile size is 65,536 vectors at 64 dimensions."""
        if block_size < 1 or (tile_size is not None and tile_size < 1):
            raise ValueError("block_size and tile_size must be at least 1")
        spark = candidates.sparkSession
        vectors, count, width = _prepare_vectors(candidates, id_column, vector_column)
        tile_size = tile_size or math.ceil(_TILE_COMPONENTS / width)
        parallelism = min(spark.sparkContext.defaultParallelism, count // block_size)
        n_segments = max(math.ceil(count / tile_size), parallelism, 1)
        signs = transform(F.slice("vector", 1, 64), lambda value: value > 0)
        segment_blocks = (
            vectors.repartitionByRange(n_segments, signs, "id")
            .mapInArrow(
                partial(_build_blocks, width=width, block_size=block_size),
                _BLOCK_SCHEMA,
            )
            .withColumn("segment", spark_partition_id())
        )
        # Use twice as many buckets as segments, so few tasks search more than one segment.
        path = f"{create_scratch_dir(spark)}/blocks"
        bucket_spec = (["segment"], 2 * n_segments)
        write_bucketed(segment_blocks, path, *bucket_spec)
        blocks = read_bucketed(spark, path, segment_blocks.schema, *bucket_spec)
        # Range partitioning may produce fewer partitions than requested.
        n_segments = (
            compute_aggregates(blocks.select("segment"), last=F.max("segment"))["last"]
            or 0
        ) + 1
        span = math.ceil(
            n_segments / min(MAX_REGIONS, math.ceil(_REGION_COMPONENTS / width))
        )
        ranges = _region_ranges(blocks, span, (math.ceil(n_segments / span), width))
        return cls(blocks.select("segment", "ids", "vectors"), ranges, span, tile_size)

    def visits(
        self, queries: DataFrame, top_k: DataFrame, k: int, places: slice
    ) -> DataFrame:
        """Route one wave of queries to segments, with each one's k-th best score as ``floor``."""
        floor_columns = [col("query_id").alias("id"), col("score").alias("floor")]
        with_floor = queries.join(
            top_k.where(col("rank") == k).select(*floor_columns), "id", "left"
        )
        with_floor = with_floor.withColumn("floor", coalesce("floor", lit(NO_SCORE)))
        route = partial(_route_queries, ranges=self.ranges, places=places)
        routed = with_floor.mapInArrow(
            route, f"{with_floor.schema.toDDL()}, region BIGINT"
        )
        first_segment = (col("region") * self.span).cast("int")
        segment = explode(
            sequence(first_segment, first_segment + (self.span - 1))
        ).alias("segment")
        return routed.select(segment, *with_floor.columns)

    def hits(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Return each routed query's top-k matches per segment, without shuffling the blocks."""
        width = self.ranges.shape[-1]

        def search(queries: pa.Table, blocks: pa.Table) -> pa.Table:
            return _search_segment(queries, blocks, width, k)

        cogrouped = routed_queries.groupBy("segment").cogroup(
            self.blocks.groupBy("segment")
        )
        return cogrouped.applyInArrow(search, _HIT_SCHEMA)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "vector",
    ) -> DataFrame:
        """Search the index one tile of queries at a time; see ``top_inner_products`` for output."""
        if k < 1:
            raise ValueError("k must be at least 1")
        queries, count, _ = _prepare_vectors(queries, id_column, vector_column)
        queries = queries.withColumn(
            "vector", F.slice("vector", 1, self.ranges.shape[-1])
        )
        n_tiles = math.ceil(count / self.tile_size) or 1
        tiles = (
            queries.where(pmod(xxhash64("id"), lit(n_tiles)) == n)
            for n in range(n_tiles)
        )
        spark = queries.sparkSession
        return union_by_name(
            materialize_result(spark, partial(self._in_waves, tile, k))
            for tile in tiles
        )

    def _in_waves(self, queries: DataFrame, k: int) -> DataFrame:
        window = Window.partitionBy("query_id").orderBy(desc("score"), "match_id")
        columns = [
            "query_id",
            row_number().over(window).alias("rank"),
            "match_id",
            "score",
        ]
        top_k = empty_dataframe(queries.sparkSession, f"{_HIT_SCHEMA}, rank INT")
        region_ranks = slice(0, 1)
        while region_ranks.start < self.ranges.shape[1]:
            matches = union_by_name(
                [top_k, self.hits(self.visits(queries, top_k, k, region_ranks), k)]
            )
            top_k = stored(matches.select(*columns).where(col("rank") <= k))
            region_ranks = slice(region_ranks.stop, region_ranks.stop * WAVE_GROWTH)
        return top_k


def _region_ranges(blocks: DataFrame, span: int, shape: tuple[int, int]) -> np.ndarray:
    axis_bounds = posexplode(arrays_zip("highest", "lowest")).alias("axis", "ends")
    region_bounds = (
        blocks.select(floor(col("segment") / span).alias("region"), axis_bounds)
        .groupBy("region", "axis")
        .agg(F.max("ends.highest"), F.min("ends.lowest"))
    )
    region, axis, *values = (
        column.to_numpy() for column in region_bounds.toArrow().columns
    )
    ranges = np.zeros((2, *shape), np.int64)
    ranges[:, region, axis] = values
    return ranges


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_size: int = 128,
    tile_size: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Find each query's top ``k`` candidates by integer inner product, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``match_id`` and ``score``; ties go to the smaller id.
    Neither side is broadcast. To search the same candidates repeatedly, reuse a ``VectorIndex``.

    Rows with a null id, vector or component are ignored. Duplicate ids keep the vector that sorts
    last. Vectors may have any length: shorter ones are zero-padded, and longer ones reduce the
    default tile size. Scores saturate at the 64-bit integer limits.
    """
    columns = {"id_column": id_column, "vector_column": vector_column}
    index = VectorIndex.of(
        candidates, block_size=block_size, tile_size=tile_size, **columns
    )
    return index.search(queries, k, **columns)
