"""Tests for last-writer-wins reconciliation, using examples and a pure Python reference."""

import json
from datetime import datetime

import pytest

from instep.model import COPY_KEY, ITEM_TYPES, PLAYBACK_COLUMNS, TITLE_KEY
from instep.operators import reconcile
from instep.queries import sql
from instep.queries.planning import converge_library, update_payloads
from tests.support import copy, make_df, run_sql, server, values

JUNE, JULY = 1_749_999_600, 1_752_591_600
HALF_WATCHED = {
    "watched_progress": 0.5,
    "watched_position_ticks": 12_874_613_523,
    "is_favorite": True,
}


def collect_planned_updates(spark, *copies):
    updates_df = reconcile.plan_updates(make_df(spark, "stored_copies", copies))
    return values(updates_df, "server", "local_id", "source_server", "watched_date")


@pytest.mark.parametrize("item_type", ITEM_TYPES)
@pytest.mark.parametrize(
    ("own", "remote", "third", "expected"),
    [
        pytest.param(0, 0, 0, None, id="nobody played it"),
        pytest.param(0, JUNE, 0, JUNE, id="only a remote played it"),
        pytest.param(JUNE, 0, 0, None, id="only the target played it"),
        pytest.param(JUNE, JULY, JUNE, JULY, id="a remote is newest"),
        pytest.param(JULY, JUNE, JUNE, None, id="the target is newest"),
        pytest.param(JUNE, JUNE, JUNE, None, id="equal dates, different progress"),
    ],
)
def test_updates_target_only_if_source_is_strictly_newer(
    spark, item_type, own, remote, third, expected
):
    copies = [
        copy("a", own, local_id="1", item_type=item_type),
        copy(
            "b",
            remote,
            local_id="2",
            item_type=item_type,
            name="As on b",
            **HALF_WATCHED,
        ),
        copy("c", third, local_id="3", item_type=item_type),
    ]
    library_df = make_df(spark, "stored_copies", copies)
    expected_rows = (
        [("1", "As on b", expected, *HALF_WATCHED.values())] if expected else []
    )
    for updates_df in (
        reconcile.plan_updates_for(library_df, "a", carry=["name"]),
        reconcile.plan_updates(library_df, carry=["name"]).where("server = 'a'"),
    ):
        assert (
            values(updates_df, "local_id", "name", *PLAYBACK_COLUMNS) == expected_rows
        )


def test_breaks_ties_by_lowest_server_name(spark):
    assert collect_planned_updates(
        spark, copy("a"), copy("c", 200), copy("b", 200)
    ) == [("a", "1", "b", 200)]


def test_update_source_excludes_copies_on_target_server(spark):
    copies = copy("a", 300), copy("a", 100, local_id="2"), copy("b", 200)
    assert collect_planned_updates(spark, *copies) == [
        ("a", "2", "b", 200),
        ("b", "1", "a", 300),
    ]


def test_does_not_match_across_households_types_or_key_tiers(spark):
    unrelated_copies = [
        copy("b", 200, household_id=2),
        copy("b", 200, item_type="Episode"),
        copy("c", 200, imdb_id=None, tmdb_id=603),
    ]
    assert (
        collect_planned_updates(spark, copy("a", tmdb_id=603), *unrelated_copies) == []
    )


def test_underscores_in_name_keys_are_not_escaped(spark):
    episode = {"item_type": "Episode", "imdb_id": None}
    first = copy("a", name="a_b", series_name="c", **episode)
    second = copy("b", 200, name="a", series_name="b_c", **episode)
    assert collect_planned_updates(spark, first, second) == [("a", "1", "b", 200)]


def test_extreme_dates_do_not_overflow_and_negative_dates_do_not_propagate(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    assert collect_planned_updates(spark, copy("a", min_long), copy("b", -5)) == []
    assert collect_planned_updates(spark, copy("a", min_long), copy("b", max_long)) == [
        ("a", "1", "b", max_long)
    ]


def reference_convergence(copies: list[dict]) -> list[tuple]:
    copies_by_title = {}
    for row in copies:
        copies_by_title.setdefault(tuple(row[name] for name in TITLE_KEY), []).append(
            row
        )
        row |= {"old": row["watched_date"], "passes": []}
    for title_copies in copies_by_title.values():
        for iteration in range(1, 100):
            ranked = sorted(
                title_copies,
                key=lambda c: (-c["watched_date"], c["server"], c["local_id"]),
            )
            played = [dict(row) for row in ranked if row["watched_date"] > 0]
            for row in title_copies:
                source = next(
                    (other for other in played if other["server"] != row["server"]), row
                )
                if source["watched_date"] > row["watched_date"]:
                    row |= {name: source[name] for name in PLAYBACK_COLUMNS}
                    row["passes"].append(iteration)
            if not any(iteration in row["passes"] for row in title_copies):
                break
    return sorted(
        (
            *[row[name] for name in (*COPY_KEY, "old", *PLAYBACK_COLUMNS)],
            len(row["passes"]),
            row["passes"][-1],
        )
        for row in copies
        if row["passes"]
    )


def test_direct_convergence_matches_iterative_reference(
    spark, awkward_dir, sample_data
):
    for data_dir in (awkward_dir, sample_data("sf0.01")):
        expected = reference_convergence(
            run_sql(data_dir, sql.build_statement("keyed_copies")).to_pylist()
        )
        actual_df = converge_library(spark, data_dir)
        assert values(actual_df, *actual_df.columns) == expected
        assert {row[-2:] for row in expected} == {(1, 1), (1, 2), (2, 2)}


def test_payloads_decode_to_planned_values(spark, awkward_dir):
    expected = run_sql(
        awkward_dir,
        f"""SELECT * FROM ({sql.build_statement("plan_all_updates")})
            JOIN ({sql.build_statement("resolve_users")}) USING (household_id, server)
            WHERE outcome = 'ok' ORDER BY household_id, server, item_type, local_id""",
    ).to_pylist()
    actual = update_payloads(spark, awkward_dir).orderBy(*COPY_KEY).collect()
    for request, update in zip(actual, expected, strict=True):
        assert request.url_path == "/Users/{user_id}/Items/{local_id}/UserData".format(
            **update
        )
        if update["watched_date"] > 253_402_300_799:
            assert request.body is request.last_played_date is None
            continue
        body = json.loads(request.body)
        played_at = datetime.fromisoformat(body["LastPlayedDate"]).timestamp()
        decoded = [
            played_at,
            body["PlayedPercentage"],
            body["PlaybackPositionTicks"],
            body["IsFavorite"],
        ]
        assert decoded == [update[name] for name in PLAYBACK_COLUMNS]
