"""Remove boilerplate lines, including those that vary by a name, date or number.

Lines are parsed like log messages, using a fixed-depth tree that branches first on token count and
then on each leading token. See He et al., "Drain: An Online Log Parsing Approach with Fixed Depth
Tree" (2017). Within a leaf, variable fields are detected from token frequencies at each position
rather than by merging lines incrementally. Templates are therefore independent of row order, and
even a skewed leaf holding a third of all lines is distributed across all tasks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode_outer,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from instep.llm.arrays import (
    byte_lengths,
    map_in_batches,
    join_utf8,
    lengths_to_offsets,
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
from instep.scaling.grouping import skew_join

WILDCARD = "<*>"

_PORTION_BYTES = 1 << 20


@dataclass(frozen=True)
class TemplateRules:
    """Settings for parsing lines and classifying templates as boilerplate.

    The tree branches on the first ``leading_tokens`` tokens; tokens containing a digit share one
    branch. At least a ``min_similarity`` fraction of a line's tokens stay constant: those most
    frequent at their positions in the leaf, plus any token more than half as frequent as the rarest
    of those. In a two-token line such as "Page 3", one token may vary. A template is recurring if
    it matches a line in at least ``min_documents`` documents.
    """

    leading_tokens: int = 2
    min_similarity: float = 0.6
    min_documents: int = 5

    def __post_init__(self):
        if (
            self.leading_tokens < 1
            or self.min_documents < 2
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                f"{self} needs a token, two documents and a similarity in (0, 1]"
            )


def _leaf_paths(texts: pa.Array, depth: int) -> pa.Array:
    """Return the parse tree path of every line in each text, with null for blank lines."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    data = np.frombuffer(b" " + join_utf8(lines, " "), np.uint8)
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    token_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    token_counts = np.diff(
        np.searchsorted(token_starts, lengths_to_offsets(byte_lengths(lines) + 1))
    )

    leading_tokens = pc.list_slice(
        pc.ascii_split_whitespace(lines, max_splits=depth), 0, depth
    )
    branches = pc.replace_substring_regex(
        pc.binary_join(leading_tokens, " "), "[^ ]*[0-9][^ ]*", WILDCARD
    )
    lengths = pa.array(token_counts, mask=token_counts == 0).cast(branches.type)
    paths = pc.binary_join_element_wise(lengths, branches, " ")
    return pa.ListArray.from_arrays(lines_per_text.offsets, paths)


def _candidate_lines(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the lines whose leaf has enough lines to contain a recurring template."""

    @arrow_udf("ARRAY<STRING>")
    def compute_leaf_paths(batch: pa.Array) -> pa.Array:
        return map_in_batches(
            partial(_leaf_paths, depth=rules.leading_tokens), batch, _PORTION_BYTES
        )

    parsed_df = texts.withColumn("path", compute_leaf_paths("text"))
    leaf = xxhash64("path").alias("leaf")
    frequent_leaves_df = (
        parsed_df.select(explode_outer("path").alias("path"))
        .dropna()
        .groupBy(leaf)
        .count()
        .where(col("count") >= rules.min_documents)
    )
    pairs = arrays_zip("path", split("text", "\n").alias("line"))
    lines_df = (
        parsed_df.select(*ROW_KEY, posexplode_outer(pairs).alias("line_no", "pair"))
        .select(*ROW_KEY, "line_no", "pair.*")
        .dropna()
        .select(*ROW_KEY, "line_no", leaf, "line")
    )
    return skew_join(lines_df, frequent_leaves_df, ["leaf"], "left_semi").withColumn(
        "variant", xxhash64("line")
    )


def _mine_templates(lines_df: DataFrame, rules: TemplateRules) -> DataFrame:
    """Derive the ``template`` for each distinct line (``variant``) in each leaf."""
    variants_df = stored(
        lines_df.groupBy("leaf", "variant", "line").agg(
            count_distinct(*ROW_KEY).alias("uses")
        )
    )
    exploded_tokens = posexplode(regexp_extract_all("line", lit(WORD), 0)).alias(
        "position", "token"
    )
    tokens_df = variants_df.select("leaf", "variant", "uses", exploded_tokens)
    token_key = ["leaf", "position", "token"]
    # Most tokens occur only once, so exclude their counts from the join and default them to 1.
    token_counts_df = (
        tokens_df.groupBy(*token_key)
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") > 1)
    )
    token_struct = struct("position", "token", coalesce("uses", lit(1)).alias("uses"))
    fields_df = (
        skew_join(tokens_df.drop("uses"), token_counts_df, token_key, "left")
        .groupBy("leaf", "variant")
        .agg(sort_array(collect_list(token_struct)).alias("fields"))
    )
    num_tokens = size("fields")
    min_matches = ceil(F.round(num_tokens * rules.min_similarity, 9)).cast("int")
    min_constants = when(
        (num_tokens == 2) & lit(rules.min_similarity < 1), 1
    ).otherwise(min_matches)
    support = array_repeat(
        element_at(sort_array("fields.uses", asc=False), min_constants), num_tokens
    )
    template_tokens = zip_with(
        "fields",
        support,
        lambda field, threshold: when(
            2 * field["uses"] > threshold, field["token"]
        ).otherwise(WILDCARD),
    )
    return fields_df.select(
        "leaf", "variant", array_join(template_tokens, " ").alias("template")
    )


def _find_recurring_templates(
    texts: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return lines labeled with ``template_id``, the recurring ids, and an id-to-template lookup."""
    lines_df = stored(_candidate_lines(texts, rules))
    templates_df = stored(
        _mine_templates(lines_df, rules).withColumn(
            "template_id", xxhash64("leaf", "template")
        )
    )
    labeled_df = skew_join(
        lines_df.drop("line"), templates_df.drop("template"), ["leaf", "variant"]
    )
    recurring_df = (
        labeled_df.select("template_id", *ROW_KEY)
        .distinct()
        .groupBy("template_id")
        .agg(count("*").alias("documents"), F.min(struct(*ROW_KEY)).alias("first"))
        .where(col("documents") >= rules.min_documents)
    )
    return (
        labeled_df,
        recurring_df,
        templates_df.select("template_id", "template").distinct(),
    )


def recurring_templates(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``template`` that ``drop_template_lines`` removes, with its document count."""
    texts = documents.select(
        *row_key(id_column, text_column), col(text_column).alias("text")
    )
    _, recurring_df, templates_df = _find_recurring_templates(texts, rules)
    return templates_df.join(recurring_df, "template_id").select(
        "template", "documents"
    )


def drop_template_lines(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that match a template recurring across documents.

    Texts are split on line feeds. Adds ``n_lines``, the original line count, and ``dropped_lines``,
    the 0-based indices of the removed lines. With ``keep_first``, each template's lines are kept in
    the matching document with the lowest id, so one copy of a heavily duplicated text remains. A
    null id is treated as 0 in that comparison.

    All rows and blank lines are preserved. A null text stays null and has zero lines, and a text
    with every line removed becomes empty. Rows with the same id and text count as one document.
    """
    join_key = row_key(id_column, text_column)

    def find_lines_to_drop() -> DataFrame:
        texts = documents.select(*join_key, col(text_column).alias("text"))
        labeled_df, recurring_df, _ = _find_recurring_templates(texts, rules)
        dropped_df = skew_join(labeled_df, recurring_df, ["template_id"])
        if keep_first:
            dropped_df = dropped_df.where(struct(*ROW_KEY) != col("first"))
        line_indices = sort_array(collect_list("line_no"))
        return dropped_df.groupBy(*ROW_KEY).agg(
            array_distinct(line_indices).alias("dropped_lines")
        )

    joined_df = left_join_on_row_key(
        documents,
        join_key,
        materialize_result(documents.sparkSession, find_lines_to_drop),
    )
    lines_column = unique_column_name(joined_df, "lines")
    lines = col(lines_column)
    content_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), "dropped_lines"
    )
    cleaned_text = array_join(transform(content_indices, lambda i: lines[i]), "\n")
    output_columns = {
        text_column: coalesce(cleaned_text, text_column),
        "dropped_lines": coalesce("dropped_lines", array()),
        "n_lines": coalesce(array_size(lines), lit(0)),
    }
    return (
        joined_df.withColumn(lines_column, split(text_column, "\n"))
        .withColumns(output_columns)
        .drop(lines_column)
    )
