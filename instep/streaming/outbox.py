"""Webhook-triggered syncs based on the server reports in the item feed."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, struct

from instep.client import Client
from instep.files import materialize, materialize_measured
from instep.model import COPY_KEY, HOUSEHOLD_KEY, PLAYBACK_COLUMNS, UPDATE_COLUMNS
from instep.operators.normalize import (
    REPORT_ORDER,
    filter_accepted_reports,
    normalize_reports,
)
from instep.operators.reconcile import plan_updates
from instep.operators.requests import user_data_requests
from instep.operators.timeline import for_planning, last_stretches, with_lifetime
from instep.plans.delivery import build_user_dispatch
from instep.plans.store import Store
from instep.scaling.grouping import get_latest_per_key, skew_join, union_by_name
from instep.scaling.sequences import Sequences
from instep.session import run_concurrently
from instep.sinks.logs import Table
from instep.sinks.servers import Pacing
from instep.sources.users import resolve_accounts
from instep.streaming.library import PENDING_UPDATES, REPORTED_LIBRARY, ReportedLibrary
from instep.streaming.triggers import ThrottleStream

PENDING_REPORTS = Table(
    "waiting_reports",
    REPORTED_LIBRARY.schema,
    [*HOUSEHOLD_KEY, "arrival_id"],
    bucket_by="household_id",
)
OUTBOX = Table(
    "outbox", f"{PENDING_UPDATES.schema}, call_id BIGINT, cycles BIGINT, ts TIMESTAMP"
)
OUTBOX_OUTCOMES = Table(
    "outbox_outcomes",
    f"{PENDING_UPDATES.schema}, call_id BIGINT, sent_at TIMESTAMP, outcome STRING, status_code INT",
)
LAST_DELIVERIES = Table(
    "last_deliveries", OUTBOX_OUTCOMES.schema, COPY_KEY, bucket_by="household_id"
)


class _CycleResults(NamedTuple):
    """The library changes made by one batch's cycles for the triggered ``households``."""

    step: int
    households: DataFrame
    before: DataFrame
    reports: DataFrame
    after: DataFrame


class TriggeredSyncStream(ThrottleStream):
    """On each accepted call, merges the household's reports up to the call time and plans updates.

    The feed is read once, as a stream; reports are buffered in ``waiting`` until a call consumes
    them. Updates are appended to ``outbox``. A household's cycles within one batch are coalesced
    into the last one.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.library = ReportedLibrary(store)
        self.waiting = store.keyed(PENDING_REPORTS)
        self.outbox = store.log(OUTBOX)

    def source(self, files_per_batch: int | None) -> DataFrame:
        # Don't rate-limit the feed, or a call could be processed before reports that arrived earlier.
        reports = filter_accepted_reports(
            normalize_reports(self.inputs.stream("item_feed"))
        )
        calls = super().source(files_per_batch)
        return union_by_name([calls, reports.select(struct("*").alias("report"))])

    def apply(self, batch: DataFrame, step: int) -> None:
        triggered = self._decide(batch.dropna(subset="call_id").drop("report"), step)
        incoming = batch.where(col("report").isNotNull()).select("report.*")
        if triggered.isEmpty():
            self.waiting.merge(step, incoming.distinct())
            return
        pending = self.waiting.read(before=step, of=triggered).withColumn(
            "waited", lit(True)
        )
        calls = triggered.select(*HOUSEHOLD_KEY, "ts")
        reports = materialize(
            skew_join(union_by_name([pending, incoming]), calls, HOUSEHOLD_KEY, "left")
        )
        is_due = col("ts").isNotNull() & (col("received_at") <= col("ts"))
        due = reports.where(is_due)
        deferred = reports.where(~is_due & isnull("waited"))
        (before, newer_reports, after), _ = run_concurrently(
            self.spark,
            partial(
                self.library.merge_for_planning,
                step,
                due.drop("ts", "waited"),
                triggered,
            ),
            partial(
                self.waiting.merge,
                step,
                deferred.distinct(),
                deletes=due.where("waited"),
            ),
        )
        self._act_on(_CycleResults(step, triggered, before, newer_reports, after))

    def _act_on(self, cycles: _CycleResults) -> None:
        updates = skew_join(
            plan_updates(cycles.after), cycles.households, HOUSEHOLD_KEY
        )
        self.outbox.append(cycles.step, updates)

    def latest_updates(self) -> DataFrame:
        """Return the outbox rows from each household's latest cycle."""
        latest = skew_join(
            self.outbox.read(), self.cooldowns.read(), ["call_id"], "left_semi"
        )
        return latest.select(*UPDATE_COLUMNS, "call_id", "cycles")


class OutboxDeliveryStream(TriggeredSyncStream):
    """Sends and audits the webhook-triggered updates planned from the item feed.

    Every cycle is planned, but only the last update per copy in each batch is sent. A failed
    update is retried whenever a later batch plans it. An update that duplicates a successful write
    is skipped if the copy hasn't been reported since, and the previous outcome is reused.

    ``outcomes`` has one row per attempt, with its call's timestamp; ``deliveries`` has one per copy.
    """

    def __init__(self, store: Store, client: Client, pacing: Pacing = Pacing()):
        super().__init__(store)
        self.outcomes = store.log(OUTBOX_OUTCOMES)
        self._dispatch = build_user_dispatch(
            store, self.outcomes, client, pacing, order=["cycles"]
        )
        self.deliveries = store.keyed(LAST_DELIVERIES)
        self._first_step = self.outcomes.next_step

    def _act_on(self, cycles: _CycleResults) -> None:
        def build_plan() -> DataFrame:
            first_round = lit(self.outcomes.next_step)
            return self._last_updates(cycles).withColumn("first_round", first_round)

        # Rounds are numbered independently of batches, so the plan records where a retried batch resumes.
        outbox, metrics = self.outbox.append_measured(
            cycles.step, build_plan, "first_round INT", first_round=F.max("first_round")
        )
        if (first_round := metrics["first_round"]) is None:
            return
        updates = materialize(
            outbox.join(self._standing(cycles), [*COPY_KEY, *PLAYBACK_COLUMNS], "left")
        )
        unsent_updates = updates.where(isnull("outcome")).select(*outbox.columns)
        self._dispatch.run(first_round, self._requests(unsent_updates, cycles))
        outcomes = self.outcomes.read(since=first_round)
        skipped = updates.dropna(subset="outcome")
        self.deliveries.merge(cycles.step, union_by_name([outcomes, skipped]))

    def _last_updates(self, cycles: _CycleResults) -> DataFrame:
        """Return the last update planned for each copy across the batch's cycles."""
        calls = self.decisions.read(cycles.step, cycles.step + 1).where("accepted")
        reports = materialize(for_planning(cycles.reports, *REPORT_ORDER))
        report_events = reports.select(
            *HOUSEHOLD_KEY, col("received_at").alias("ts"), "arrival_id"
        )
        events = union_by_name(
            [calls.select(*HOUSEHOLD_KEY, "ts", "call_id"), report_events]
        )
        # Reports have a null call_id, so they sort before calls with the same timestamp.
        is_call = col("call_id").isNotNull()
        sequenced = Sequences.of(events, HOUSEHOLD_KEY, ["ts", "call_id", "arrival_id"])
        sequenced = sequenced.with_running_sum("turn", is_call.cast("int")).rows
        indexed_events, metrics = materialize_measured(
            sequenced.withColumn(
                "turn", (col("turn") - is_call.cast("int")).cast("int")
            ),
            last=F.max("turn"),
        )

        reports = reports.join(
            indexed_events.select("arrival_id", "turn"), "arrival_id"
        )
        latest_reports = get_latest_per_key(
            reports, [*COPY_KEY, "turn"], REPORT_ORDER
        ).drop(*REPORT_ORDER)
        versions = union_by_name([for_planning(cycles.before), latest_reports])
        last_intervals = last_stretches(
            materialize(with_lifetime(versions, "turn")), metrics["last"] + 1
        )

        totals = indexed_events.groupBy(*HOUSEHOLD_KEY).agg(
            F.max("turn").alias("last_turn")
        )
        totals = totals.join(
            cycles.households.select(*HOUSEHOLD_KEY, "cycles"), HOUSEHOLD_KEY
        )
        cycle_index = least(col("end_cycle") - 1, "last_turn").cast("int")
        cycle_cols = {
            "turn": cycle_index,
            "cycles": col("cycles") - col("last_turn") + cycle_index,
        }
        updates = skew_join(last_intervals, totals, HOUSEHOLD_KEY).withColumns(
            cycle_cols
        )
        return skew_join(
            updates, indexed_events.where(is_call), [*HOUSEHOLD_KEY, "turn"]
        )

    def _standing(self, cycles: _CycleResults) -> DataFrame:
        """Return the successful writes whose copies haven't been reported since the write."""
        previous_deliveries = self.deliveries.read(
            before=cycles.step, of=cycles.households
        )
        return (
            previous_deliveries.where(col("outcome") == "sent")
            .join(cycles.after.select(*COPY_KEY, "received_at"), COPY_KEY)
            .where(isnull("received_at") | (col("received_at") <= col("sent_at")))
            .select(*COPY_KEY, *PLAYBACK_COLUMNS, "sent_at", "outcome", "status_code")
        )

    def _requests(self, updates: DataFrame, cycles: _CycleResults) -> DataFrame:
        servers = self.inputs.read("media_servers")
        accounts = resolve_accounts(
            skew_join(servers, cycles.households, HOUSEHOLD_KEY, "left_semi")
        )
        requests = user_data_requests(
            updates.withColumnRenamed("ts", "sent_at"), accounts
        )
        return requests.where("configured")

    def failures(self) -> DataFrame:
        """Return the attempts that failed during the current run."""
        return self.outcomes.read(since=self._first_step).where(
            col("outcome") != "sent"
        )

    def last_deliveries(self) -> DataFrame:
        """Return each copy's last update and outcome, flagged ``still_planned`` if in the last cycle."""
        last_calls = self.cooldowns.read().select(
            *HOUSEHOLD_KEY, col("call_id").alias("last_call")
        )
        return skew_join(self.deliveries.read(), last_calls, HOUSEHOLD_KEY).select(
            *COPY_KEY,
            "call_id",
            "source_server",
            *PLAYBACK_COLUMNS,
            "outcome",
            "status_code",
            (col("call_id") == col("last_call")).alias("still_planned"),
        )
