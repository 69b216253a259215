"""Reconstruct history the library overwrites: past playback states and changes between fetches."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from instep.files import materialize
from instep.functions.times import to_watched_date
from instep.model import COPY_KEY, METADATA_COLUMNS, PLAYBACK_COLUMNS, SCOPE_KEY
from instep.operators.normalize import (
    REPORT_ORDER,
    filter_accepted_reports,
    normalize_fetched,
)
from instep.scaling.grouping import (
    get_latest_per_key,
    skew_join,
    union_by_name,
    semi_join,
    anti_join,
)
from instep.scaling.sequences import Sequences
from instep.sources.paging import ARRIVAL_ORDER, Scan, is_full_fetch, is_successful


def playback_versions(library: DataFrame, reports: DataFrame) -> DataFrame:
    """Build each copy's SCD Type 2 playback history: the stored state, then each reported change.

    ``valid_from`` is null for the stored state and ``valid_to`` for the current one. ``went_back``
    flags a version whose play date is earlier than the previous version's. Copies with no reports
    have a single version and skip the sort.
    """
    reported_states = materialize(
        filter_accepted_reports(reports).select(
            *COPY_KEY, *PLAYBACK_COLUMNS, *REPORT_ORDER
        )
    )
    stored_states = library.select(*COPY_KEY, *PLAYBACK_COLUMNS)
    playback_state = struct(*PLAYBACK_COLUMNS)
    versions = (
        Sequences.of(
            union_by_name(
                [semi_join(stored_states, reported_states, COPY_KEY), reported_states]
            ),
            COPY_KEY,
            REPORT_ORDER,
        )
        .with_previous("previous", playback_state)
        .where(~playback_state.eqNullSafe(col("previous")))
        .with_row_number("version_no")
        .with_next("valid_to", col("received_at"))
    )
    is_date_regression = col("watched_date") < col("previous.watched_date")
    return union_by_name(
        [versions.rows, anti_join(stored_states, reported_states, COPY_KEY)]
    ).select(
        *COPY_KEY,
        coalesce(col("version_no").cast("int"), lit(1)).alias("version_no"),
        *PLAYBACK_COLUMNS,
        col("received_at").alias("valid_from"),
        "valid_to",
        coalesce(is_date_regression, lit(False)).alias("went_back"),
    )


def _cycle_window(key: list[str]) -> WindowSpec:
    """Return a window ordered by cycle, for tables with one row per key and cycle.

    Partition size grows with the number of cycles, not with data volume.
    """
    return Window.partitionBy(*key).orderBy("cycle_no")


def diff_snapshots(scan: Scan) -> DataFrame:
    """Return item-level changes between consecutive successful full fetches of each scope.

    ``change_kind`` is the first that applies of ``added``, ``removed``, ``playback`` and
    ``metadata``. Each item is replicated for its comparisons with the previous and next snapshots,
    so a single aggregation computes all diffs.
    """
    fetch_id = col("fetch_id")
    current_fetch_id = when(
        lag("fetch_id").over(_cycle_window(SCOPE_KEY)).isNotNull(), fetch_id
    )
    next_fetch_id = lead("fetch_id").over(_cycle_window(SCOPE_KEY))
    comparisons = (
        scan.results.where(is_successful() & is_full_fetch())
        .select("fetch_id", array(current_fetch_id, next_fetch_id).alias("later_ids"))
        .select("fetch_id", explode(array_compact("later_ids")).alias("later_id"))
    )
    state = struct(
        struct(*PLAYBACK_COLUMNS).alias("playback"),
        struct(*METADATA_COLUMNS).alias("metadata"),
    )
    is_new_snapshot = fetch_id == col("later_id")
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old.playback") != col("new.playback"), "playback")
        .when(col("old.metadata") != col("new.metadata"), "metadata")
    )
    return (
        skew_join(normalize_fetched(scan.items), comparisons, ["fetch_id"])
        .groupBy("later_id", *COPY_KEY)
        .agg(
            max_by(state, when(~is_new_snapshot, struct(*ARRIVAL_ORDER))).alias("old"),
            max_by(state, when(is_new_snapshot, struct(*ARRIVAL_ORDER))).alias("new"),
        )
        .select(
            col("later_id").alias("fetch_id"),
            *COPY_KEY,
            change_kind.alias("change_kind"),
            col("old.playback.watched_date").alias("old_watched_date"),
            col("new.playback.watched_date").alias("new_watched_date"),
        )
        .where(col("change_kind").isNotNull())
    )


def find_late_plays(scan: Scan) -> DataFrame:
    """Return new plays in a full fetch dated at or before the preceding delta fetch's cursor."""
    full_fetches_after_delta = (
        scan.results.where(is_successful())
        .withColumn("delta_since", lag("since").over(_cycle_window(SCOPE_KEY)))
        .where(is_full_fetch() & col("delta_since").isNotNull())
        .select("fetch_id", col("delta_since").alias("since"))
    )
    watched_date_expr = to_watched_date(col("played_at")).alias("watched_date")
    fetched_items = scan.items.select(
        "fetch_id", *ARRIVAL_ORDER, *COPY_KEY, watched_date_expr
    )
    watched_date = col("watched_date")
    new_plays = (
        get_latest_per_key(fetched_items, ["fetch_id", *COPY_KEY], ARRIVAL_ORDER)
        .withColumn(
            "known_watched_date", lag(watched_date).over(_cycle_window(COPY_KEY))
        )
        .where((watched_date > 0) & (watched_date > col("known_watched_date")))
    )
    return (
        skew_join(new_plays, full_fetches_after_delta, ["fetch_id"])
        .where(watched_date <= col("since"))
        .select("fetch_id", *COPY_KEY, "known_watched_date", "watched_date", "since")
    )
