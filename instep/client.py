"""Pluggable clients for sending requests to media servers.

A *client* is a caller-supplied callable that takes a ``Request`` and returns a ``Response``. It
runs on executors and handles several servers concurrently, so it must be picklable and
thread-safe. An exception is recorded as a request with no response. API keys stay inside the
client and are never written to a table.
"""

import http.client
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

# HTTP status codes treated as success.
OK_STATUSES = range(200, 300)

# Concurrent requests per task, so that a slow server doesn't block the others.
REQUESTS_PER_TASK = 16


class Request(NamedTuple):
    """An HTTP request to a household's media server."""

    household_id: int
    server: str
    url: str | None
    """The server's base URL."""
    http_method: str
    url_path: str | None
    """Path and query string; None if the server's user ID is unknown."""
    body: str | None = None
    write_status: int | None = None
    """The status code the server returns for writes, according to its configuration."""
    recorded_answer: str | None = None
    """The recorded response body for this read request, if any."""


class Response(NamedTuple):
    """A server response; ``status_code`` is None if no response was received."""

    status_code: int | None
    body: str | None = None


class Attempt(NamedTuple):
    """The outcome of a request: its ``Response`` fields, start time, duration and error kind."""

    status_code: int | None
    body: str | None
    asked_at: datetime
    duration_s: float
    error_kind: str | None


class RequestFailed(Exception):
    """Raised by a client to report an error kind; other errors map to ``send_request_failed``."""

    def __init__(self, error_kind: str):
        super().__init__(error_kind)
        self.error_kind = error_kind


Client = Callable[[Request], Response]


def send_request(client: Client, request: Request) -> Attempt:
    """Send a request, catching errors so one unreachable server doesn't fail the whole task."""
    requested_at = datetime.now(UTC)
    timer_start = time.perf_counter()
    status = None
    body = None
    error_kind = "send_request_failed"
    try:
        status, body = client(request)
    except Exception as error:
        error_kind = getattr(error, "error_kind", error_kind)
        # Log only the error kind and type: the message may contain a URL with an API key.
        logging.getLogger("instep.client").warning(
            "no answer from %s of household %s: %s (%s)",
            request.server,
            request.household_id,
            error_kind,
            type(error).__name__,
        )
    if status is not None:
        error_kind = None if status in OK_STATUSES else "invalid_status"
    return Attempt(
        status, body, requested_at, time.perf_counter() - timer_start, error_kind
    )


def dry_run(request: Request) -> Response:
    """Return the recorded response for a request without making a network call."""
    if request.http_method == "GET":
        return Response(200, request.recorded_answer)
    return Response(request.write_status)


@dataclass(frozen=True)
class FileApiKeyProvider:
    """Reads API keys from ``<folder>/<household_id>/<server>`` files mounted on every executor."""

    folder: str

    def __call__(self, household_id: int, server: str) -> str:
        file_name = urllib.parse.quote(server, safe="")
        return Path(self.folder, str(household_id), file_name).read_text().strip()


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disables redirects, which would turn a write into a GET and report it as a success."""

    def redirect_request(self, *args, **kwargs):
        return None


def _open(request: urllib.request.Request, timeout: float):
    return urllib.request.build_opener(_NoRedirectHandler).open(
        request, timeout=timeout
    )


@dataclass(frozen=True)
class HttpClient:
    """HTTP client for live servers. ``api_key`` looks up a key by household ID and server name.

    Raises ``RequestFailed`` with ``invalid_url`` if the server has no valid HTTP URL, and with
    ``read_data`` if reading the response body fails. If the user or API key is unknown, or a user
    data write has no body, it fails with ``request_error`` before sending anything.
    """

    api_key: Callable[[int, str], str]
    timeout_seconds: float = 15.0
    open_url: Callable = _open

    def __call__(self, request: Request) -> Response:
        try:
            response = self.open_url(self._prepared(request), self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            return Response(http_error.code)
        except http.client.InvalidURL:
            raise RequestFailed("invalid_url") from None
        with response:
            try:
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
            except (OSError, http.client.HTTPException):
                raise RequestFailed("read_data") from None

    def _prepared(self, request: Request) -> urllib.request.Request:
        if not (request.url or "").lower().startswith(("http://", "https://")):
            raise RequestFailed("invalid_url")
        is_missing_body = (request.url_path or "").endswith(
            "/UserData"
        ) and not request.body
        if request.url_path is None or is_missing_body:
            raise RequestFailed("request_error")
        try:
            key = urllib.parse.quote(
                self.api_key(request.household_id, request.server), safe=""
            )
        except (OSError, LookupError):
            raise RequestFailed("request_error") from None
        path = urllib.parse.quote(request.url_path, safe="/?&=%")
        separator = "&" if "?" in path else "?"
        http_request = urllib.request.Request(
            f"{request.url.rstrip('/')}{path}{separator}api_key={key}",
            method=request.http_method,
        )
        if request.body is not None:
            http_request.data = request.body.encode()
            http_request.add_header("Content-Type", "application/json")
        return http_request
