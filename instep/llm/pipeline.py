"""A resumable pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
but the last preserve their input columns, even if a name collides with one that an operator adds.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from instep.files import (
    NewFolder,
    create_marker,
    exists,
    list_dir,
    qualify_path,
    create_scratch_dir,
)
from instep.llm import queries
from instep.llm.frames import (
    WORD,
    transform_preserving_columns,
    materialize_result_to_path,
)
from instep.llm.line_templates import drop_template_lines
from instep.llm.mixing import explode_copies
from instep.llm.simhash import drop_near_duplicates

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and blank texts are scored like any other, long texts are scored across all their windows,
    and duplicate rows get the same score. Empty input produces empty output.
    """

    def filter_by_toxicity(df: DataFrame) -> DataFrame:
        return queries.with_toxicity(df, sf_dir).where(
            col("toxicity") < queries.TOXIC_FROM
        )

    return transform_preserving_columns(docs, filter_by_toxicity, ["doc_id", "text"])


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and recompute ``n_chars``.

    The first document is the one with the lowest id, treating null as 0. Duplicate rows count as
    one document. Documents that lose all their words are dropped, while those with null text or no
    words to begin with are unchanged. Long texts are processed in full. Empty input produces empty
    output.
    """

    def remove_recurring_lines(df: DataFrame) -> DataFrame:
        is_unchanged = size("dropped_lines") == 0
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        cleaned = drop_template_lines(df, keep_first=True).withColumn(
            "n_chars", n_chars
        )
        return cleaned.where(is_unchanged | col("text").rlike(WORD))

    return transform_preserving_columns(
        docs, remove_recurring_lines, ["doc_id", "text", "n_chars"]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates, choosing the lowest id (nulls last).

    Null and blank texts form one group, and long texts are fingerprinted in full. Empty input
    produces empty output.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source meets its target share of words.

    Each document appears 0 to 3 times and keeps its id. Null is treated as its own source, and null
    text has no words. Long texts are never split, and duplicate rows get the same number of copies.
    Empty input produces empty output.
    """

    def resample(df: DataFrame) -> DataFrame:
        return explode_copies(queries.with_mix_plan(df))

    return transform_preserving_columns(docs, resample, ["doc_id", "text", "source"])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return pieces with token ids and their checksum.

    Null or empty text yields only the end token, null ids are preserved, and long texts span as
    many sequences as needed. Empty input produces empty output.
    """
    return queries.pack_documents(docs).withColumn("ids_crc32", crc32("token_ids"))


def _claim_work_dir(spark: SparkSession, work_dir: str, data_dir: str) -> None:
    """Refuse a work folder that holds the stages of another corpus."""
    corpus_id = hashlib.sha256(qualify_path(spark, data_dir).encode()).hexdigest()
    if not (existing_ids := list_dir(spark, f"{work_dir}/corpus")):
        create_marker(spark, f"{work_dir}/corpus/{corpus_id}")
    elif existing_ids != [corpus_id]:
        raise ValueError(
            f"{work_dir} holds the stages of another corpus than {data_dir}"
        )


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    attempts = (f"{stage_dir}/{name}" for name in list_dir(spark, stage_dir))
    return next((path for path in attempts if exists(spark, f"{path}/_SUCCESS")), None)


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    work_dir: str | None = None,
) -> DataFrame:
    """Run named stages on the ``documents`` table in ``data_dir``, checkpointing each result.

    Each checkpoint is stored in a subdirectory of ``work_dir`` named after all stages up to that
    point. A rerun resumes from the last completed stage, so earlier checkpoints can be deleted.
    Without a ``work_dir``, results are scratch tables that last until the application exits.
    """
    work_dir = work_dir or create_scratch_dir(spark)
    _claim_work_dir(spark, work_dir, data_dir)

    def load_or_compute(stage_prefix: Sequence[tuple[str, Stage]]) -> DataFrame:
        if not stage_prefix:
            return queries.read(spark, data_dir, "documents")
        stage_dir = f"{work_dir}/{'.'.join(name for name, _ in stage_prefix)}"
        if path := _find_completed_attempt(spark, stage_dir):
            return spark.read.parquet(path)
        build = partial(
            stage_prefix[-1][1], spark, load_or_compute(stage_prefix[:-1]), data_dir
        )
        return materialize_result_to_path(
            spark, build, NewFolder(spark, stage_dir, "attempt").path
        )

    return load_or_compute(stages)
