"""Tests that batched multi-cycle planning matches a sequential reference implementation."""

from random import Random

import pytest

from instep.client import dry_run
from instep.streaming.outbox import OutboxDeliveryStream
from tests.support import at, call, copy, report, server, values

UPDATE_COLUMNS = [
    "server",
    "local_id",
    "source_server",
    "watched_date",
    "watched_position_ticks",
]


def reference_plans(history: list[dict], num_cycles: int) -> list[tuple]:
    """Plan each cycle sequentially and return one ``(cycle, *UPDATE_COLUMNS)`` tuple per update.

    ``last_seen`` is the cycle in which a row version arrives, or -1 for initially stored rows.
    """
    library, plans = {}, []
    for cycle in range(-1, num_cycles):
        new_rows = (row for row in history if row["last_seen"] == cycle)
        library |= {(row["server"], row["local_id"]): row for row in new_rows}
        ranked_keys = sorted(
            library, key=lambda key: (-library[key]["watched_date"], key)
        )
        source_cache = {}
        for key, target in library.items() if cycle >= 0 else ():
            if (cache_key := (target["imdb_id"], target["server"])) not in source_cache:
                remote_copies = (
                    library[other]
                    for other in ranked_keys
                    if other[0] != target["server"]
                )
                source_cache[cache_key] = next(
                    (row for row in remote_copies if row["imdb_id"] == cache_key[0]),
                    None,
                )
            if (source := source_cache[cache_key]) and source["watched_date"] > max(
                target["watched_date"], 0
            ):
                plans.append(
                    (
                        cycle,
                        *key,
                        *[source[name] for name in ("server", *UPDATE_COLUMNS[3:])],
                    )
                )
    return plans


def get_latest_plan_per_copy(plans: list[tuple]) -> list[tuple]:
    return sorted({plan[1:3]: plan for plan in plans}.values())


@pytest.fixture(scope="module")
def hot_title() -> list[dict]:
    """Return the history of a title with 2,000 copies across 50 servers.

    In each of 500 cycles, one of the first 20 copies gets a new watched date.
    """

    def make_version(n: int, cycle: int) -> dict:
        watched_date = rng.randrange(1, 1000 if cycle < 0 else 2000 - 3 * cycle)
        return copy(f"s{n % 50}", watched_date, local_id=str(n), last_seen=cycle)

    rng = Random(1)
    return [make_version(n, -1) for n in range(2000)] + [
        make_version(n % 20, n) for n in range(500)
    ]


def test_outbox_matches_sequential_reference_for_hot_title(workspace, hot_title):
    def to_feed_report(row: dict) -> dict:
        fields = {"local_id": row["local_id"], "received_at": at(60 * row["last_seen"])}
        return report(row["last_seen"], row["server"], row["watched_date"], **fields)

    workspace.land(
        media_servers=[server(f"s{n}") for n in range(50)],
        stored_copies=hot_title[:2000],
        item_feed=map(to_feed_report, hot_title[2000:]),
        webhook_calls=[call(cycle, 60 * cycle) for cycle in range(500)],
    )
    deliveries_df = (
        OutboxDeliveryStream(workspace.store(), dry_run).drain().last_deliveries()
    )
    assert values(
        deliveries_df, "call_id", *UPDATE_COLUMNS
    ) == get_latest_plan_per_copy(reference_plans(hot_title, 500))
