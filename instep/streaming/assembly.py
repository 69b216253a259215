"""Joins the fetch record and page streams, which arrive independently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from instep.plans.store import Store
from instep.plans.sync import FETCH_RESULTS
from instep.scaling.grouping import union_by_name, semi_join
from instep.session import run_concurrently
from instep.sinks.logs import Table
from instep.sinks.state import KeyedTable
from instep.sources.pages import PAGE_METADATA_COLUMNS, PAGE_KEY, decode_pages
from instep.sources.paging import is_successful, judge_outlines
from instep.sources.tables import SCHEMAS
from instep.streaming.job import StreamJob

FINALIZED_FETCHES = Table("settled_fetches", FETCH_RESULTS.schema)
PENDING_FETCHES = Table("waiting_fetches", SCHEMAS["fetches"], key=["fetch_id"])
PENDING_PAGES = Table(
    "waiting_pages",
    """fetch_id BIGINT, start_index BIGINT, landed_at TIMESTAMP, corrupt BOOLEAN, total BIGINT,
    play_times ARRAY<BIGINT>""",
    key=PAGE_KEY,
)


class PageAssemblyStream(StreamJob):
    """Appends each fetch to ``settled`` once no additional page can change its result.

    Until then, the fetch record and its page metadata are buffered in two state tables with no
    timeout. Once the fetch is finalized, that state is deleted and later rows for it are ignored.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.settled = store.numbered_log(FINALIZED_FETCHES, "fetch_id")
        self.waiting_fetches = store.keyed(PENDING_FETCHES)
        self.waiting_pages = store.keyed(PENDING_PAGES)

    def source(self, files_per_batch: int | None) -> DataFrame:
        fetches = self.inputs.stream("fetches", files_per_batch)
        pages = decode_pages(self.inputs.stream("item_pages", files_per_batch))
        return union_by_name(
            [
                fetches.select("fetch_id", struct("*").alias("record")),
                pages.select("fetch_id", struct(*PAGE_METADATA_COLUMNS).alias("page")),
            ]
        )

    def apply(self, batch: DataFrame, step: int) -> None:
        new_rows = self.settled.unseen(batch, before=step)

        def union_with_pending(table: KeyedTable, struct_col: str) -> DataFrame:
            pending = semi_join(table.read(before=step), batch, ["fetch_id"])
            return pending.unionByName(
                new_rows.dropna(subset=struct_col).select(f"{struct_col}.*")
            )

        fetches = union_with_pending(self.waiting_fetches, "record")
        pages = union_with_pending(self.waiting_pages, "page")
        is_final = ~col("failure").eqNullSafe("missing_page")
        finalized = self.settled.append(
            step, judge_outlines(fetches.distinct(), pages).where(is_final)
        )

        def update_pending(table: KeyedTable, df: DataFrame) -> None:
            upserts = df.join(finalized, "fetch_id", "left_anti").distinct()
            deletes = table.read(before=step).join(finalized, "fetch_id", "left_semi")
            table.merge(step, upserts, deletes=deletes)

        run_concurrently(
            self.spark,
            lambda: update_pending(self.waiting_fetches, fetches),
            lambda: update_pending(self.waiting_pages, pages),
        )

    def released(self) -> DataFrame:
        """Return the finalized fetches that succeeded and are ready for ingestion."""
        return self.settled.read().where(is_successful())
