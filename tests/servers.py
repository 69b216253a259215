"""Media servers as plain objects. They run inside tasks, so they remember through files."""

import json
import os
import time
import uuid
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

from pyspark import TaskContext

from instep.client import Request, Response


@dataclass
class FakeServers:
    """Lists ``movies`` per server, takes writes to them, and records every request.

    A server named in ``down`` raises, and so does any request whose path holds a ``broken`` text.
    The first request to the server ``kills_first_caller`` ends the worker process that made it,
    and a write whose body holds ``stops_at`` stops the whole job before it is sent.
    """

    folder: Path
    movies: dict[str, list[dict]] = field(default_factory=dict)
    down: tuple[str, ...] = ()
    broken: tuple[str, ...] = ()
    kills_first_caller: str | None = None
    stops_at: str | None = None

    def requests(self, http_method: str) -> list[dict]:
        """The requests so far, oldest first, each with its query parameters and its task."""
        recorded = (
            json.loads(path.read_text())
            for path in sorted(self.folder.glob("*.request"))
        )
        return [
            request for request in recorded if request["http_method"] == http_method
        ]

    def listing(self, server: str) -> list[dict]:
        """A server's movies after the writes that it has taken."""
        writes = {
            write["url_path"].split("/")[4]: json.loads(write["body"])
            for write in self.requests("POST")
            if write["server"] == server
        }
        return [
            movie | {"UserData": writes.get(movie["Id"], movie["UserData"])}
            for movie in self.movies[server]
        ]

    def __call__(self, request: Request) -> Response:
        if self.stops_at and self.stops_at in (request.body or ""):
            raise KeyboardInterrupt("stopped by the operator")
        query = dict(parse_qsl(urlsplit(request.url_path or "").query))
        record = request._asdict() | {
            "query": query,
            "task": TaskContext.get().taskAttemptId(),
        }
        path = self.folder / f"{time.time_ns()}-{uuid.uuid4().hex}.request"
        path.with_suffix(".partial").write_text(json.dumps(record))
        path.with_suffix(".partial").rename(path)
        if (
            request.server == self.kills_first_caller
            and not (self.folder / "killed").exists()
        ):
            (self.folder / "killed").touch()
            os._exit(1)
        if request.server in self.down or any(
            text in request.url_path for text in self.broken
        ):
            raise ConnectionError("no route to host")
        if request.http_method == "POST":
            return Response(request.write_status)
        if request.url_path == "/Users":
            return Response(
                200, json.dumps([{"Name": "kim", "Id": f"live-{request.server}"}])
            )
        if request.server not in self.movies:
            return Response(500, "<html>")
        items = (
            self.listing(request.server) if query["IncludeItemTypes"] == "Movie" else []
        )
        if query.get("SortOrder") == "Descending":
            items.sort(
                key=lambda item: item["UserData"].get("LastPlayedDate", ""),
                reverse=True,
            )
        start = int(query["StartIndex"])
        page = {
            "Items": items[start : start + int(query["Limit"])],
            "TotalRecordCount": len(items),
        }
        return Response(200, json.dumps(page))


@dataclass
class ConcurrencyCheckingClient:
    """Refuses overlapping requests to one server, and waits until a second server is reached."""

    folder: Path

    def __call__(self, request: Request) -> Response:
        busy = self.folder / f"{request.server}.busy"
        if busy.exists():
            return Response(409)
        busy.touch()
        (self.folder / f"{request.server}.reached").touch()
        deadline = time.monotonic() + 20
        while (
            len(list(self.folder.glob("*.reached"))) < 2 and time.monotonic() < deadline
        ):
            time.sleep(0.01)
        time.sleep(0.01)
        busy.unlink()
        return Response(200 if time.monotonic() < deadline else 504)


@dataclass
class BusyServerClient:
    """Refuses overlapping requests; the server "busy" answers once ``others`` have been served."""

    folder: Path
    others: int
    in_flight: set[str] = field(default_factory=set)

    def __call__(self, request: Request) -> Response:
        if request.server in self.in_flight:
            return Response(409)
        self.in_flight.add(request.server)
        deadline = time.monotonic() + 60
        if request.server != "busy":
            (self.folder / request.server).touch()
            time.sleep(0.001)
        elif request.url_path == "/0":
            while (
                len(os.listdir(self.folder)) < self.others
                and time.monotonic() < deadline
            ):
                time.sleep(0.05)
        self.in_flight.remove(request.server)
        return Response(200 if time.monotonic() < deadline else 504)


@dataclass
class JournalingClient:
    """Notes each request's path in one file, and refuses those that end in 7.

    The first request for ``dies_at`` ends its worker process, every one for ``stops_at`` stops the
    job, and the server "slow" takes ``slow_seconds`` for each.
    """

    file: Path
    dies_at: str | None = None
    stops_at: str | None = None
    slow_seconds: float = 0

    def numbers(self) -> list[int]:
        """The paths so far, oldest first."""
        return [int(path[1:]) for path in self.file.read_text().split()]

    def __call__(self, request: Request) -> Response:
        if request.url_path == self.stops_at:
            raise KeyboardInterrupt("stopped by the operator")
        if (
            request.url_path == self.dies_at
            and not self.file.with_suffix(".died").exists()
        ):
            self.file.with_suffix(".died").touch()
            os._exit(1)
        if request.server == "slow":
            time.sleep(self.slow_seconds)
        with self.file.open("a") as notes:
            notes.write(f"{request.url_path}\n")
        return Response(500 if request.url_path.endswith("7") else 204)
