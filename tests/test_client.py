"""Tests for the HTTP client with stubbed network calls. All API keys are fake."""

import io
from urllib.error import HTTPError

import pytest

from instep.client import (
    HttpClient,
    FileApiKeyProvider,
    Request,
    Response,
    send_request,
)

WRITE_REQUEST = Request(
    7, "a/b", "https://a.example/media/", "POST", "/Users/u/Items/1/UserData", "{}"
)


class FakeResponse(io.BytesIO):
    status = 200


def test_request_includes_server_api_key(tmp_path):
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "a%2Fb").write_text("FAKE\n")
    sent_requests = []

    def open_url(request, timeout):
        sent_requests.append(request)
        return FakeResponse(b"[]")

    client = HttpClient(FileApiKeyProvider(str(tmp_path)), open_url=open_url)
    assert client(WRITE_REQUEST) == Response(200, "[]")
    client(WRITE_REQUEST._replace(http_method="GET", url_path="/Users?x=1", body=None))
    assert [
        (request.get_method(), request.full_url, request.data)
        for request in sent_requests
    ] == [
        (
            "POST",
            "https://a.example/media/Users/u/Items/1/UserData?api_key=FAKE",
            b"{}",
        ),
        ("GET", "https://a.example/media/Users?x=1&api_key=FAKE", None),
    ]
    assert sent_requests[0].get_header("Content-type") == "application/json"


def test_http_error_is_returned_as_response():
    def raise_unauthorized(request, timeout):
        raise HTTPError(request.full_url, 401, "no", {}, None)

    assert HttpClient(lambda *_: "FAKE", open_url=raise_unauthorized)(
        WRITE_REQUEST
    ) == Response(401)


@pytest.mark.parametrize(
    ("fault", "error_kind"),
    [
        ({}, "send_request_failed"),
        ({"url": "file:///etc"}, "invalid_url"),
        ({"url": None}, "invalid_url"),
        ({"url_path": None}, "request_error"),
        ({"body": None}, "request_error"),
    ],
)
def test_non_http_error_has_no_status_and_does_not_log_api_key(
    fault, error_kind, caplog
):
    sent_requests = []

    def raise_timeout(request, timeout):
        sent_requests.append(request)
        raise TimeoutError(request.full_url)

    attempt = send_request(
        HttpClient(lambda *_: "FAKE", open_url=raise_timeout),
        WRITE_REQUEST._replace(**fault),
    )
    assert (attempt.status_code, attempt.error_kind) == (None, error_kind)
    assert len(sent_requests) == (0 if fault else 1)
    assert error_kind in caplog.text and "FAKE" not in caplog.text


def test_truncated_response_is_read_error():
    class TruncatedResponse(FakeResponse):
        def read(self):
            raise ConnectionResetError

    attempt = send_request(
        HttpClient(lambda *_: "FAKE", open_url=lambda *_: TruncatedResponse()),
        WRITE_REQUEST,
    )
    assert (attempt.status_code, attempt.error_kind) == (None, "read_data")
