"""Queries that run each corpus operator with production settings on a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``<table>.parquet``. Most queries return summaries that are cheap to store and compare; call the
operator directly for the full text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sha2,
    split,
    unhex,
    xxhash64,
)

from instep.llm.extraction import extract_main_text
from instep.llm.filter_audit import (
    compute_edge_removals,
    expand_filter_orders,
    with_duplicate_flag,
)
from instep.llm.frames import WORD, stored
from instep.llm.importance import resample_by_importance
from instep.llm.language_model import fit_byte_model, score_texts
from instep.llm.line_templates import drop_template_lines
from instep.llm.mixing import plan_mix
from instep.llm.packing import pack_sequences
from instep.llm.repetition import RepetitionLimits, evaluate_repetition
from instep.llm.search import quantize_vector, top_inner_products
from instep.llm.sharding import shard_by_size
from instep.llm.simhash import group_near_duplicates
from instep.llm.substrings import remove_repeated_passages
from instep.llm.toxicity import fit_toxicity, score_toxicity
from instep.llm.unigrams import count_words, score_words
from instep.scaling.grouping import skew_join
from instep.scaling.sequences import with_global_row_number

SHARDS = 24
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
TOXIC_FROM = 0.5

# DuckDB SQL equivalent of ``nearest_embeddings``, for vectors of equal length.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# Brute-force DuckDB SQL equivalent of ``filter_interactions``: every order on every document.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN (SELECT doc_id, quality, toxic FROM labels) USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), trials AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, steps
)
SELECT part, filter_order, step,
    count(*) FILTER (arrives AND NOT fails) AS kept,
    count(*) FILTER (arrives AND fails) AS removed,
    count(*) FILTER (fails AND NOT arrives) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (arrives AND fails AND quality = 1) AS good_lost,
    count(*) FILTER (arrives AND fails AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM trials
GROUP BY part, filter_order, step, letter
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document ids and texts, repartitioning if the input would leave cores idle."""
    texts = read(spark, data_dir, "documents").select("doc_id", "text")
    cores = spark.sparkContext.defaultParallelism
    return (
        texts
        if texts.rdd.getNumPartitions() >= cores
        else texts.repartition(cores, "doc_id")
    )


def is_held_out(one_in: int = 5) -> Column:
    """Return a predicate that is true for documents held out of training."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % one_in == 0


def with_toxicity(documents: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels in ``data_dir`` and score the documents."""
    labels = read(documents.sparkSession, data_dir, "labels").where(~is_held_out())
    return score_toxicity(documents, fit_toxicity(documents, labels))


def with_mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix. Source weights cycle through 1, 2, 3 in name order, nulls last."""
    sources = documents.select(isnull("source").alias("unnamed"), "source").distinct()
    numbered = with_global_row_number(
        sources, "number", ["unnamed", "source"], after=-1
    )
    weights = numbered.select("source", (col("number") % 3 + 1).alias("weight"))
    return plan_mix(documents, weights, total_share=1.0, max_epochs=3)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_sequences(documents, path, END_ID, SEQUENCE_TOKENS)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping equal texts adjacent."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + 8
    return shard_by_size(documents, SHARDS, xxhash64(text), size).select(
        "doc_id",
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the length and repetition filters."""
    metrics = evaluate_repetition(
        _read_texts(spark, data_dir), RepetitionLimits(min_words=5)
    )
    text = coalesce("text", lit(""))
    n_words = col("n_words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    base_failed = (n_words < 10) | (100 * col("covered_words") > 20 * n_words)
    return metrics.withColumn("lines", lines).select(
        "doc_id",
        "n_words",
        "word_chars",
        regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        col("covered_words").alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "n_repeats",
        "longest_repeat",
        "covered_fraction",
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and return per-document statistics."""
    size = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_passages(_read_texts(spark, data_dir), min_bytes=200).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    return drop_template_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "text",
        col("n_lines").cast("long"),
        F.size("dropped_lines").cast("long").alias("n_dropped"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    grouped = group_near_duplicates(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the mix, with its source's size and target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = with_mix_plan(read(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    return with_toxicity(_read_texts(spark, data_dir), data_dir).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = read(spark, data_dir, "embeddings").withColumn(
        "vector", quantize_vector("embedding", 256)
    )
    matches = top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)
    return matches.withColumnRenamed("match_id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, the page it was compared to and their shared line count."""
    return extract_main_text(read(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "paired_id",
        F.size("shared_lines").cast("long").alias("n_shared_lines"),
    )


def _with_filter_flags(documents: DataFrame) -> DataFrame:
    """Flag documents: too short (A), repetitive (B), uppercase (C), symbols (D), duplicate (E)."""
    text, words = col("text"), col("words")
    n_uppercase = regexp_count(text, lit("[A-Z]")).cast("long")
    flagged = (
        documents.select("doc_id", "source", coalesce("text", lit("")).alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(WORD), 0))
        .select(
            "doc_id",
            "source",
            unhex(sha2(text, 256)).alias("digest"),
            (F.size(words) < 200).alias("A"),
            (2 * F.size(array_distinct(words)) < F.size(words)).alias("B"),
            (50 * n_uppercase > length(text)).alias("C"),
            text.rlike("[#$%&*|]").alias("D"),
        )
    )
    return with_duplicate_flag(stored(flagged), "digest", "E", "doc_id")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per source at each step of every permutation of the five filters."""
    label_aggs = [bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic")]
    labels = (
        read(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs).hint("merge")
    )
    flagged = _with_filter_flags(read(spark, data_dir, "documents"))
    filters = {name: col(name) for name in "ABCDE"}
    losses = {"good_lost": col("quality"), "toxic_lost": col("toxic")}
    labelled = skew_join(flagged, labels, ["doc_id"], "left")
    edges = compute_edge_removals(labelled, filters, col("source"), losses)
    return expand_filter_orders(edges, list(filters), separator="").drop("filter")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a context-mixing language model and a unigram baseline."""
    texts = _read_texts(spark, data_dir).withColumn("held_out", is_held_out(one_in=10))
    training = texts.where(~col("held_out"))
    vocabulary = count_words(training)
    return score_words(score_texts(texts, fit_byte_model(training)), vocabulary).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark, and rank those in the 5% sample."""
    target = read(spark, data_dir, "benchmark")
    resampled = resample_by_importance(_read_texts(spark, data_dir), target, share=0.05)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
