"""Column expressions for status codes, IP addresses and URLs in HTTP logs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from instep.client import OK_STATUSES

# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

# Matches "[host]:port" or "host:port"; exactly one of the two groups captures the host.
HOST_AND_PORT = r"\A(?:\[([^\[\]]*)\]|([^\[\]:]*)):[^\[\]:]*\z"

API_KEY_PARAMETER = r"([?&]api_key=)[^&#]*"

# Path suffix patterns for the server endpoints used during a sync.
ENDPOINTS = {
    "users": r"/Users\z",
    "items": r"/Users/[^/]+/Items\z",
    "user_data": r"/Users/[^/]+/Items/[^/]+/UserData\z",
    "played_items": r"/Users/[^/]+/PlayedItems/[^/]+\z",
}


def is_success_status() -> Column:
    """Return whether ``status_code`` is 2xx. A missing response yields false, never null."""
    status = col("status_code")
    return status.isNotNull() & status.between(OK_STATUSES[0], OK_STATUSES[-1])


def client_ip_source() -> Column:
    """Return the source of a webhook's client IP: ``forwarded``, ``real_ip`` or ``peer``."""
    return (
        when(col("x_forwarded_for") != "", "forwarded")
        .when(col("x_real_ip") != "", "real_ip")
        .otherwise("peer")
    )


def client_ip() -> Column:
    """Return a webhook's first X-Forwarded-For address, else X-Real-IP, else the remote host."""
    forwarded = col("x_forwarded_for")
    real_ip = col("x_real_ip")
    remote_addr = coalesce("remote_addr", lit(""))
    return (
        when(
            forwarded != "", btrim(substring_index(forwarded, ",", 1), lit(WHITE_SPACE))
        )
        .when(real_ip != "", real_ip)
        .otherwise(regexp_replace(remote_addr, HOST_AND_PORT, "$1$2"))
    )


def _strip_query_string(url: Column) -> Column:
    return substring_index(substring_index(url, "?", 1), "#", 1)


def path_label() -> Column:
    """Extract the path from a logged request's ``url``; ``unknown`` if missing or invalid."""
    url = col("url")
    path = regexp_replace(
        _strip_query_string(url), r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/]*", ""
    )
    return when(
        url.isNull() | (col("error_kind") == "invalid_url"), "unknown"
    ).otherwise(path)


def endpoint(url: Column) -> Column:
    """Return the name of the endpoint matching a URL, or ``other`` if none matches."""
    path = _strip_query_string(url)
    matches = [when(path.rlike(pattern), name) for name, pattern in ENDPOINTS.items()]
    return coalesce(*matches, lit("other"))


def has_api_key(url: Column) -> Column:
    """Return whether a URL has an ``api_key`` query parameter, even an empty one."""
    return url.isNotNull() & url.rlike(API_KEY_PARAMETER)


def without_api_keys(url: Column) -> Column:
    """Replace every API key in a URL with ``REDACTED``."""
    return regexp_replace(url, API_KEY_PARAMETER, "$1REDACTED")
