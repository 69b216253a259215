"""Runs the sync over a stream of ingested fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from instep.client import Client
from instep.model import SCOPE_KEY
from instep.plans.store import Store
from instep.plans.sync import SyncJob, SyncOptions
from instep.streaming.job import StreamJob


class SyncStream(StreamJob):
    """Runs each cycle when its fetch records arrive.

    A cycle's records must arrive together and after its pages, and each household's cycles must
    arrive in order. Updates are sent at least once and audited exactly once.
    """

    def __init__(
        self, store: Store, client: Client, options: SyncOptions = SyncOptions()
    ):
        super().__init__(store)
        self.sync = SyncJob(store, client, options)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.inputs.stream("fetches", files_per_batch)

    def apply(self, batch: DataFrame, step: int) -> None:
        self.sync.run_landed(batch)

    def failures(self) -> DataFrame:
        """Return the scopes that failed during the current run."""
        return self.sync.failures()

    def scope_totals(self) -> DataFrame:
        """Return the cycle, update and current copy counts and the cursor for each fetched scope."""
        copy_counts = (
            self.store.library.read()
            .groupBy(*SCOPE_KEY)
            .agg(count("*").alias("copies"))
        )
        count_cols = [
            "cycles",
            "blocked_cycles",
            "copies",
            "updates_sent",
            "updates_failed",
        ]
        return (
            self.sync.scope_runs.read()
            .groupBy(*SCOPE_KEY)
            .agg(
                count("*").alias("cycles"),
                count_if("blocked").alias("blocked_cycles"),
                F.sum(col("updates") - col("failed")).alias("updates_sent"),
                F.sum("failed").alias("updates_failed"),
            )
            .join(copy_counts, SCOPE_KEY, "left")
            .join(self.store.cursors.read(), SCOPE_KEY, "left")
            .fillna(0, "copies")
            .select(*SCOPE_KEY, *count_cols, "last_sync")
        )
