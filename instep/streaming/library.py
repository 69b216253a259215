"""Incrementally maintains the library and its pending updates from a stream of item reports."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from instep.files import materialize
from instep.model import COPY_KEY
from instep.operators.normalize import (
    REPORT_ORDER,
    filter_accepted_reports,
    normalize_reports,
    rejected_reports,
)
from instep.operators.reconcile import plan_updates
from instep.operators.replan import get_copies_for_titles, get_affected_titles
from instep.plans.ingest import REJECTED_REPORTS
from instep.plans.store import LIBRARY, Store
from instep.scaling.grouping import get_latest_per_key, skew_join, union_by_name
from instep.session import run_concurrently
from instep.sinks.logs import Table
from instep.sources.tables import COPY_FIELDS, PLAYBACK_FIELDS
from instep.streaming.job import StreamJob

REPORTED_LIBRARY = replace(
    LIBRARY,
    name="reported_library",
    schema=f"{LIBRARY.schema}, received_at TIMESTAMP, arrival_id BIGINT",
)
PENDING_UPDATES = Table(
    "pending_updates",
    f"{COPY_FIELDS}, source_server STRING, {PLAYBACK_FIELDS}",
    key=COPY_KEY,
    bucket_by="household_id",
)


class MergeResult(NamedTuple):
    """The affected households' copies ``before`` and ``after`` merging the newer ``reports``."""

    before: DataFrame
    reports: DataFrame
    after: DataFrame


class ReportedLibrary:
    """A library that tracks the last report applied to each copy to handle out-of-order reports."""

    def __init__(self, store: Store):
        null = lit(None)
        null_report_cols = {
            "received_at": null.cast("timestamp"),
            "arrival_id": null.cast("long"),
        }
        self.table = store.keyed(
            REPORTED_LIBRARY, store.library.read().withColumns(null_report_cols)
        )

    def merge(self, step: int, reports: DataFrame, households: DataFrame) -> None:
        """Upsert accepted reports for ``households``, reading only those households' copies."""
        newer_reports = _filter_newer_reports(
            self.table.read(before=step, of=households), reports
        )
        self.table.merge(
            step, get_latest_per_key(newer_reports, COPY_KEY, REPORT_ORDER)
        )

    def merge_for_planning(
        self, step: int, reports: DataFrame, households: DataFrame
    ) -> MergeResult:
        """Upsert like ``merge`` and return the copies, so planning avoids a second table read."""
        before = materialize(self.table.read(before=step, of=households))
        newer_reports = _filter_newer_reports(before, reports)
        upserts = materialize(get_latest_per_key(newer_reports, COPY_KEY, REPORT_ORDER))
        self.table.merge(step, upserts)
        return MergeResult(
            before,
            newer_reports,
            union_by_name([before.join(upserts, COPY_KEY, "left_anti"), upserts]),
        )


def _filter_newer_reports(library: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the reports received after the last report applied to their copy."""
    sort_key = struct(*REPORT_ORDER)
    last_applied = library.where(isnotnull("arrival_id")).select(
        *COPY_KEY, sort_key.alias("held")
    )
    is_newer = col("held").isNull() | (sort_key > col("held"))
    return (
        skew_join(reports, last_applied, COPY_KEY, "left").where(is_newer).drop("held")
    )


class LibraryStream(StreamJob):
    """Updates ``library`` from the item feed and records invalid reports in ``rejected``."""

    def __init__(self, store: Store):
        super().__init__(store)
        self.library = ReportedLibrary(store)
        self.rejected = store.keyed(REJECTED_REPORTS)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return normalize_reports(self.inputs.stream("item_feed", files_per_batch))

    def apply(self, batch: DataFrame, step: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._merge(batch, step),
            lambda: self.rejected.merge(step, rejected_reports(batch)),
        )

    def _merge(self, batch: DataFrame, step: int) -> None:
        self.library.merge(step, filter_accepted_reports(batch), households=batch)


class PendingUpdatesStream(LibraryStream):
    """Also maintains the update plan in ``pending`` by replanning the titles each batch affects."""

    def __init__(self, store: Store):
        super().__init__(store)
        self.pending = store.keyed(PENDING_UPDATES, plan_updates(store.library.read()))

    def _merge(self, batch: DataFrame, step: int) -> None:
        accepted = filter_accepted_reports(batch)
        before, reports, after = self.library.merge_for_planning(
            step, accepted, households=batch
        )
        if self.pending.has_snapshot(before=step):
            affected = get_copies_for_titles(
                after, get_affected_titles(before, reports)
            )
            self.pending.merge(step, plan_updates(affected), deletes=affected)
        else:
            self.pending.replace(
                step, plan_updates(self.library.table.read(before=step + 1))
            )
