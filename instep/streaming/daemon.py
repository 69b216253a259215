"""Syncs with live servers, triggered by each household's timer and webhook calls."""

import math
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, unix_seconds, when

from instep.client import Client
from instep.files import materialize_measured
from instep.model import HOUSEHOLD_KEY
from instep.plans.live import LiveSync
from instep.plans.store import Store
from instep.plans.sync import SyncOptions
from instep.session import run_concurrently
from instep.sinks.logs import Table
from instep.streaming.job import with_pulse
from instep.streaming.triggers import ThrottleStream

TIMERS = Table(
    "timers",
    "household_id BIGINT, run_id STRING, cycle_no INT, next_tick BIGINT",
    key=HOUSEHOLD_KEY,
)
DAEMON_CYCLES = Table(
    "daemon_cycles",
    """household_id BIGINT, run_id STRING, cycle_no INT, cause STRING, started_at TIMESTAMP,
    cycles_per_full BIGINT, next_tick BIGINT""",
)


def _now() -> datetime:
    return datetime.now(UTC)


class SyncDaemon(ThrottleStream):
    """Runs one cycle per batch for each household with a due timer or an accepted webhook call.

    A cycle resolves unknown users, fetches pages from each server's cursor, and passes the
    responses to the same ``SyncJob`` used for ingested fetches. Requests and store writes are
    logged. Settings changes take effect in the next batch, and households that fail validation are
    skipped until fixed. A batch with no call, due timer or settings change reads no tables.

    On every start, the daemon resolves users again and runs a full fetch for all households. With
    ``keep_timers``, each household resumes from its stored tick and cycle count instead, avoiding
    a load spike on the servers. The library, cursors, audit log and cooldowns always persist
    across runs.
    """

    def __init__(
        self,
        store: Store,
        client: Client,
        options: SyncOptions = SyncOptions(),
        clock: Callable[[], datetime] = _now,
        keep_timers: bool = False,
    ):
        super().__init__(store)
        self._clock = clock
        self._live = LiveSync(store, client, options)
        self.sync = self._live.sync
        self.timers = store.keyed(TIMERS)
        self.cycles = store.log(DAEMON_CYCLES)
        self._keep_timers = keep_timers
        self._settings_seen = None
        self._earliest_tick = math.inf

    def source(self, files_per_batch: int | None) -> DataFrame:
        return with_pulse(super().source(files_per_batch))

    def apply(self, batch: DataFrame, step: int) -> None:
        with self.store.measuring():
            triggered = self._decide(batch.dropna(subset="call_id"), step)
            self._live.resume()
            now = self._clock()
            settings_fingerprint = self.inputs.stamp_of("households", "media_servers")
            is_idle = (
                settings_fingerprint == self._settings_seen
                and now.timestamp() < self._earliest_tick
            )
            if is_idle and triggered.isEmpty():
                return
            due_households, metrics = materialize_measured(
                self._timers_at(now, triggered),
                only="cause IS NOT NULL",
                due=count("cause"),
                earliest_tick=coalesce(F.min("next_tick"), lit(math.inf)),
            )
            if metrics["due"]:
                self._run(due_households)
            self._settings_seen, self._earliest_tick = (
                settings_fingerprint,
                metrics["earliest_tick"],
            )

    def _run(self, due_households: DataFrame) -> None:
        self._live.run(due_households)
        updated_timers = due_households.withColumn("cycle_no", col("cycle_no") + 1)
        run_concurrently(
            self.spark,
            lambda: self.cycles.append(self.cycles.next_step, due_households),
            lambda: self.timers.merge(self.timers.next_step, updated_timers),
        )

    def failures(self) -> DataFrame:
        """Return the scopes that failed during the current run."""
        return self.sync.failures()

    def _timers_at(self, now: datetime, triggered: DataFrame) -> DataFrame:
        """Return each household's ``cycle_no`` and ``next_tick``, with a ``cause`` if it is due now.

        Webhook calls don't reset the timer, and ticks missed during a long batch are coalesced.
        """
        run_id = lit(self._live.run_id)
        now_seconds = unix_seconds(lit(now))
        interval = col("interval_seconds")
        tick = coalesce("next_tick", now_seconds)
        next_tick = now_seconds + interval - pmod(now_seconds - tick, interval)
        cause = (
            when(col("next_tick").isNull(), "start")
            .when(col("call_id").isNotNull(), "trigger")
            .when(tick <= now_seconds, "timer")
        )
        timers = self.timers.read().where(
            (col("run_id") == run_id) | lit(self._keep_timers)
        )
        return (
            self._live.valid_households()
            .join(timers, HOUSEHOLD_KEY, "left")
            .join(triggered.select(*HOUSEHOLD_KEY, "call_id"), HOUSEHOLD_KEY, "left")
            .select(
                *HOUSEHOLD_KEY,
                run_id.alias("run_id"),
                coalesce("cycle_no", lit(0)).alias("cycle_no"),
                cause.alias("cause"),
                lit(now).alias("started_at"),
                "cycles_per_full",
                when(tick <= now_seconds, next_tick).otherwise(tick).alias("next_tick"),
            )
        )
