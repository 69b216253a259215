"""Tests for column expressions using hand-picked inputs."""

from datetime import UTC, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from instep.functions import identity, times, web
from instep.functions.histograms import latency_histogram
from instep.operators.reconcile import with_match_key
from instep.reports.triggers import extract_client_ips
from tests.support import at, call, copy, make_df, values


def evaluate(spark, column_fn, inputs, data_type="STRING") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_clean_provider_id_keeps_digits_and_minus_then_parses_integer(spark):
    expected = {
        "tt0133093": 133093,
        "-5": -5,
        "1.5": 15,
        "+7": 7,
        " 4 2 ": 42,
        "0000000000000000000000009": 9,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        None,
        "",
        "n/a",
        "-",
        "0",
        "tt000",
        "12-34",
        "603-a-slug",
        "1٢3",
        "9223372036854775808",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, identity.clean_provider_id, expected) == expected


def test_parse_instant_requires_rfc_3339_with_timezone(spark):
    expected = {
        "1970-01-01T00:00:01Z": 1_000_000,
        "1970-01-01T00:00:00.1234569Z": 123_456,
        "1970-01-01T05:30:00+05:30": 0,
        "1969-12-31T23:30:00-00:30": 0,
        "1970-01-01T23:59:00+23:59": 0,
    }
    invalid = [
        *[
            None,
            "",
            "1970-01-01",
            "1970-01-01T00:00:00",
            "1970-01-01T00:00Z",
            "1970-1-1T00:00:00Z",
        ],
        *["1970-02-29T00:00:00Z", "1970-01-01T00:00:60Z", "1970-01-01T00:00:00.Z"],
        *[
            "1970-01-01T00:00:00+24:00",
            "1970-01-01T00:00:00+0100",
            " 1970-01-01T00:00:00Z",
        ],
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, times.parse_instant, expected) == expected


def test_watched_date_floors_to_seconds_and_treats_year_one_sentinel_as_unplayed(spark):
    expected = {
        None: 0,
        "0001-01-01T00:00:00.0000000Z": 0,
        "0001-01-01T02:00:00+02:00": 0,
        "0001-01-01T00:00:01Z": -62_135_596_799,
        "1970-01-01T00:00:09.9999999Z": 9,
        "1969-12-31T23:59:59.5Z": -1,
    }
    actual = evaluate(
        spark, lambda col: times.to_watched_date(times.parse_instant(col)), expected
    )
    assert actual == expected


ZONES = st.integers(-1439, 1439).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
INSTANTS = st.datetimes(datetime(1, 1, 3), datetime(9999, 12, 29), timezones=ZONES)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(INSTANTS, min_size=30, max_size=60))
def test_timestamp_parsing_and_formatting_match_stdlib(spark, instants):
    expected_micros = {
        dt.isoformat(): (dt - at(0)) // timedelta(microseconds=1) for dt in instants
    }
    assert evaluate(spark, times.parse_instant, expected_micros) == expected_micros
    expected_strings = {
        (dt - at(0)) // timedelta(seconds=1): f"{dt.astimezone(UTC).isoformat()[:19]}Z"
        for dt in instants
    }
    assert (
        evaluate(spark, times.utc_text, expected_strings, "BIGINT") == expected_strings
    )


def test_utc_text_returns_null_after_year_9999(spark):
    expected = {
        253_402_300_799: "9999-12-31T23:59:59Z",
        253_402_300_800: None,
        2**63 - 1: None,
    }
    assert evaluate(spark, times.utc_text, expected, "BIGINT") == expected


def test_match_key_follows_id_precedence(spark):
    episode = {"item_type": "Episode", "series_name": "Tides", "season_name": "S1"}
    expected = {
        "imdb_-7": {"imdb_id": -7, "tmdb_id": 1},
        "tmdb_1": {"tmdb_id": 1, "tvdb_id": 2, **episode},
        "tvdb_2": {"tvdb_id": 2, **episode},
        "name_Night Ferry_5000": {"tvdb_id": 2},
        "name_Night Ferry_Tides_S1_5000": episode,
        "name__0": {"name": "", "runtime": 0},
    }
    rows = [copy(key, **{"imdb_id": None} | fields) for key, fields in expected.items()]
    keyed_df = with_match_key(make_df(spark, "stored_copies", rows))
    assert values(keyed_df, "server", "match_key") == [
        (key, key) for key in sorted(expected)
    ]


def test_client_ip_prefers_proxy_headers_over_peer_address(spark):
    cases = [
        (" 10.0.0.1 , 10.0.0.2", "x", "y:1", "10.0.0.1", "forwarded"),
        (
            "\N{NO-BREAK SPACE}\t1 2\N{IDEOGRAPHIC SPACE}\x85",
            None,
            None,
            "1 2",
            "forwarded",
        ),
        (
            "\x1f1\N{ZERO WIDTH SPACE}",
            None,
            None,
            "\x1f1\N{ZERO WIDTH SPACE}",
            "forwarded",
        ),
        (" ,10.0.0.2", "x", None, "", "forwarded"),
        ("", " 10.0.0.3 ", "y:1", " 10.0.0.3 ", "real_ip"),
        (None, "", None, "", "peer"),
    ]
    hosts = {
        "10.0.0.4:80": "10.0.0.4",
        "[::1]:80": "::1",
        "[]:": "",
        ":80": "",
        "host:": "host",
    }
    unchanged = ["host", "::1", "[::1]", "[::1]80", "[a]:1:2", "a]:1", "a:[1", "[[a]:1"]
    hosts |= {peer: peer for peer in unchanged}
    cases += [(None, None, peer, host, "peer") for peer, host in hosts.items()]
    calls = [
        call(
            call_id, 0, x_forwarded_for=case[0], x_real_ip=case[1], remote_addr=case[2]
        )
        for call_id, case in enumerate(cases)
    ]
    client_ips_df = extract_client_ips(make_df(spark, "webhook_calls", calls * 2))
    assert values(client_ips_df, *client_ips_df.columns) == [
        (n, *case[3:]) for n, case in enumerate(cases)
    ]


def test_redacts_only_api_key_parameters(spark):
    # These API keys are fake.
    expected = {
        "/a?api_key=FAKE&x=1&api_key=#f": "/a?api_key=REDACTED&x=1&api_key=REDACTED#f",
        "/a?my_api_key=FAKE&API_KEY=FAKE": "/a?my_api_key=FAKE&API_KEY=FAKE",
        None: None,
    }
    assert evaluate(spark, web.without_api_keys, expected) == expected


def test_histogram_buckets_are_cumulative_with_inclusive_upper_bounds(spark):
    durations_df = spark.createDataFrame(
        [(0.75,), (0.875,), (2.0,), (None,)], "seconds DOUBLE"
    )
    histogram_df = durations_df.agg(*latency_histogram(F.col("seconds")))
    assert tuple(histogram_df.first()) == (1, 2, 2, 2, 3, 3.625)
