"""Convert playback timestamps between the server format and the library's storage format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

RFC_3339 = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"

# 0001-01-01T00:00:00Z (the servers' sentinel for "never played") and 9999-12-31T23:59:59Z.
NEVER_PLAYED_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers, staying exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def parse_instant(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with a time zone into epoch microseconds; null if invalid.

    The UTC offset is applied manually because Spark rejects offsets beyond 18 hours.
    """
    is_utc = text.endswith("Z")
    without_offset = concat(left(text, length(text) - 6), lit("Z"))
    local_time = when(is_utc, text).otherwise(without_offset).try_cast("timestamp")
    hours, minutes = (substring(text, start, 2).try_cast("long") for start in (-5, -2))
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset = when(is_utc, 0).otherwise(
        sign * (hours * 60 + minutes) * (60 * MICROS_PER_SECOND)
    )
    return when(text.rlike(RFC_3339), unix_micros(local_time) - offset)


def to_watched_date(played_at: Column) -> Column:
    """Convert epoch microseconds to ``watched_date`` seconds, rounding down; 0 if never played."""
    was_played = played_at != NEVER_PLAYED_EPOCH_SECONDS * MICROS_PER_SECOND
    return when(was_played, unix_seconds(timestamp_micros(played_at))).otherwise(0)


def utc_date(second: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(second, SECONDS_PER_DAY).try_cast("int"))


def utc_text(second: Column) -> Column:
    """Format epoch seconds as ``2025-08-30T19:05:00Z``; null after the year 9999."""
    second_of_day = pmod(second, lit(SECONDS_PER_DAY))
    parts = [
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    ]
    time_str = concat_ws(":", *[lpad(part.cast("string"), 2, "0") for part in parts])
    text = concat(utc_date(second).cast("string"), lit("T"), time_str, lit("Z"))
    return when(second <= MAX_EPOCH_SECONDS, text)
