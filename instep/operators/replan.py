"""Incrementally replan updates for only the titles affected by changed copies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from instep.files import materialize
from instep.model import COPY_KEY, PLAYBACK_COLUMNS, TITLE_KEY
from instep.operators.reconcile import plan_updates, with_match_key
from instep.scaling.grouping import skew_join, union_by_name, semi_join


def get_affected_titles(library: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the titles of incoming copies, plus their previous titles if the match key changed."""
    replaced = semi_join(library, incoming, COPY_KEY)
    return materialize(
        with_match_key(union_by_name([incoming, replaced]))
        .select(*TITLE_KEY)
        .distinct()
    )


def get_copies_for_titles(library: DataFrame, titles: DataFrame) -> DataFrame:
    """Return all copies of the given titles."""
    return materialize(
        skew_join(with_match_key(library), titles, TITLE_KEY, "left_semi")
    )


def diff_updates(library: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the copies whose update is ``added``, ``resolved`` or ``changed`` by ``incoming``.

    Expects one incoming row per copy. A different source with the same values is not a change.
    """
    incoming = materialize(incoming)
    copies_before = get_copies_for_titles(
        library, get_affected_titles(library, incoming)
    )
    copies_after = union_by_name(
        [copies_before.join(incoming, COPY_KEY, "left_anti"), incoming]
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("source_server").isNull(), "resolved")
        .when(col("old") != struct(*PLAYBACK_COLUMNS), "changed")
    )
    return (
        plan_updates(copies_before)
        .select(*COPY_KEY, struct(*PLAYBACK_COLUMNS).alias("old"))
        .join(plan_updates(copies_after), COPY_KEY, "full")
        .select(
            *COPY_KEY,
            change_kind.alias("change_kind"),
            col("old.watched_date").alias("old_watched_date"),
            "source_server",
            *PLAYBACK_COLUMNS,
        )
        .where(col("change_kind").isNotNull())
    )
