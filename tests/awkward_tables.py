"""Generate small random input tables with frequent ties, duplicates, gaps and invalid values.

All data is synthetic, including the API keys and the malformed JSON.
"""

import json
from random import Random

from instep.model import PROVIDERS
from tests.support import at, page, written

HOUSEHOLDS = [1, 2, 3, 5, -10]
SERVERS = ["main", "Main", "nas", "nas-2", "étage", ""]
LOCAL_IDS = [*map(str, range(14)), "", "Z", "😀"]
NAMES = [
    "",
    "ab",
    "Night Ferry",
    "night ferry",
    "Night Ferri",
    "Night  Ferry",
    "Night Ferry 2",
    "a_b",
    "a",
    "ÉTÉ indien",
    "été indien",
    "𝒜𝒜𝒜 film",
    "𝒜𝒜𝒜 films",
    "line\nbreak",
    "aaaaaa",
]
RUNTIMES = [0, 0, 1000, 1100, 1101, 100_000_000, 100_001_000, 200_000_001, -5]
PLAY_SECONDS = [0, 0, 1, 2, 100, 100, 200, 300, 301, -3600, 253_402_300_800]
RAW_IDS = [
    None,
    None,
    None,
    "",
    "1",
    "2",
    "3",
    "tt0000001",
    "tt3",
    " 2 ",
    "-4",
    "0",
    "n/a",
    "1-2",
    "1٢",
    "9223372036854775807",
    "9223372036854775808",
    "3\n",
]
GOOD_DATES = [
    "0001-01-01T00:00:00.0000000Z",
    "0001-01-01T01:00:00+01:00",
    "0001-01-01T00:00:00.5Z",
    "1969-12-31T23:59:59.9999999Z",
    "1970-01-01T23:01:40+23:00",
    "1969-12-31T23:33:20-00:30",
    *[
        written(second)
        for second in (1, 99.999999, 100, 100.000001, 200, 200.5, 300, 400)
    ],
]
BAD_DATES = [
    "",
    "soon",
    "2025-02-30T00:00:00Z",
    "2025-01-01T00:00:00",
    "2016-12-31T23:59:60Z",
    "2025-01-01t00:00:00z",
    "2025-01-01T24:00:00Z",
    "2025-01-01T00:00:00Z\n",
    "2025-01-01 00:00:00Z",
]
BAD_BODIES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "<html>",
    '{"Items":[{"Id":"1"',
    '{"Items":[]} trailing',
    '{"Items":{}}',
    '{"Items":[3]}',
    '{"TotalRecordCount":"1"}',
    '{"StartIndex":0.5}',
    '{"Items":[{"RunTimeTicks":1.5}]}',
    '{"Items":[{"UserData":{"Played":1}}]}',
    '{"Items":[{"ProviderIds":[]}]}',
    "{'Items':[]}",
    *[
        json.dumps({"Items": [{"UserData": {"LastPlayedDate": date}}]})
        for date in BAD_DATES
    ],
]
USER_LISTS = [
    None,
    "",
    "[]",
    "null",
    '{"Name":"kim","Id":"x"}',
    '[{"Name":"kim"',
    '[1,{"Name":"kim"}]',
    '[{"Name":"Kim","Id":"x"}]',
    '[{"Name":"kim"}]',
    '[{"Id":"x"},{"Name":"\\u006bim","Id":"y"}]',
]
URLS = [
    None,
    "",
    "http://a.example",
    "HTTPS://a.example/p//Users?x=/Users#f",
    "/Users/u/Items",
    "http://a.example?api_key=",
    "http://a.example/Users/u/Items?Limit=25&api_key=FAKE#api_key=z",
    "x+y://h/Users/u/Items/i/UserData?api_key=FAKE&api_key=FAKE2",
    "h/Users/u/PlayedItems/Users",
    "http://h/Users//Items",
    "http://h/Users/u/PlayedItems/i?API_KEY=FAKE",
    "ftp://h",
    "http:// h",
]
STATUSES = [200, 200, 200, 204, 299, 199, 300, 500, None]
DURATIONS = [None, 0.0, 0.1, 0.75, 0.8, 0.9, 0.95, 0.99, 2.5]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def rarely(self, probability: float, rare_values: list, default: object) -> object:
        return self.pick(rare_values) if self.random.random() < probability else default

    def some(self, rows: list, fraction: float) -> list:
        return [row for row in rows if self.random.random() < fraction]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.some(rows, 0.1)
        self.random.shuffle(rows)
        return rows

    def log(self, id_column: str, num_rows: int, make_row) -> list[dict]:
        row_ids = self.random.sample(range(-9, 9999), num_rows)
        return [{id_column: row_id} | make_row() for row_id in row_ids]

    def scope(self) -> dict:
        item_type = self.rarely(
            0.05, ["Audio", "movie", ""], self.pick(["Movie", "Episode"])
        )
        household = self.pick(HOUSEHOLDS)
        server = self.pick(SERVERS)
        return {"household_id": household, "server": server, "item_type": item_type}

    def playback(self) -> dict:
        return {
            "watched_date": self.pick(PLAY_SECONDS),
            "watched_progress": self.pick([0.0, 0.0, 50.5, 120.0]),
            "watched_position_ticks": self.pick([0, 0, 5, 9]),
            "is_favorite": self.pick([False, False, True]),
        }

    def copy(self) -> dict:
        ids = {
            f"{name}_id": self.rarely(0.35, [1, 2, 3, 4, 5, 6, -4], None)
            for name in PROVIDERS
        }
        return (
            self.scope()
            | self.playback()
            | ids
            | {
                "local_id": self.pick(LOCAL_IDS),
                "name": self.pick(NAMES),
                "series_name": self.pick(["", "", "b_c"]),
                "season_name": self.pick(["", "", "S1"]),
                "runtime": self.pick(RUNTIMES),
                "last_seen": self.pick([150, 999, 1000, 1001, 1003, 5000]),
            }
        )

    def item(self) -> dict:
        user_data = {
            "LastPlayedDate": self.pick([None, *GOOD_DATES]),
            "PlayedPercentage": self.pick([None, 0, 50.5]),
            "PlaybackPositionTicks": self.pick([None, 0, 5]),
            "IsFavorite": self.pick([None, False, True]),
        }
        providers = [
            self.pick([name, name.upper(), name.title()]) for name in PROVIDERS
        ]
        fields = {
            "Id": self.pick([None, *LOCAL_IDS]),
            "Name": self.pick(NAMES),
            "SeriesName": self.pick(["", "b_c"]),
            "RunTimeTicks": self.pick(RUNTIMES),
            "ProviderIds": {name: self.pick(RAW_IDS) for name in [*providers, "Other"]},
            "UserData": user_data,
            "Type": "Trailer",
            "Unknown": [{"Id": 1}],
        }
        return dict(self.some(list(fields.items()), 0.9))

    def pages(self, fetch_id: int) -> list[dict]:
        count = self.pick([0, 3, 8, 8, 12, 25, 26, 50, 60])
        total = self.rarely(0.2, [None, 0, 25, 1000], count)
        pages = []
        for start in [*range(0, count + 1, 25), *self.some([-25, 10, 100], 0.1)]:
            items = [self.item() for _ in range(min(25, abs(count - start)))]
            body = json.dumps(
                {"Items": items or self.pick([None, []]), "TotalRecordCount": total}
            )
            body = self.rarely(0.02 if 0 <= start <= count else 0.5, BAD_BODIES, body)
            landed_at = at(self.random.randrange(1000, 1100))
            pages.append(page(fetch_id, [], start, landed_at=landed_at, body=body))
        return self.some(pages, 0.98)

    def fetches(self) -> list[dict]:
        scopes = [
            {
                "household_id": household,
                "cycle_no": cycle,
                "server": server,
                "item_type": item_type,
            }
            for household in HOUSEHOLDS[:-1]
            for cycle in self.some([0, 1, 2, 3, 7], 0.85)
            for server in SERVERS
            for item_type in ("Movie", "Episode", *self.some(["Audio"], 0.03))
        ]
        return [
            scope
            | {
                "fetch_id": fetch_id,
                "since": self.pick([None, None, None, 100, 100, 200, 2**62, -(2**62)]),
                "page_size": self.rarely(0.02, [0, 24, 1001], 25),
                "started_at": at(
                    self.rarely(0.05, [-0.5, 0.5], self.random.uniform(998, 1005))
                ),
                "error_kind": self.rarely(0.02, ["read_data"], None),
            }
            for fetch_id, scope in zip(
                self.random.sample(range(999), 999), self.some(scopes, 0.7)
            )
        ]

    def report(self) -> dict:
        user_data = {
            "last_played_date": self.rarely(
                0.1, BAD_DATES, self.pick([None, *GOOD_DATES])
            ),
            "played_percentage": self.pick([None, 0.0, 50.5]),
            "playback_position_ticks": self.pick([None, 0]),
            "is_favorite": self.pick([None, False, True]),
        }
        ids = {name: self.pick(RAW_IDS) for name in PROVIDERS}
        return self.scope() | {
            "received_at": at(self.pick([-0.5, 10, 10, 20.25, 90, 300, 700, 9000])),
            "local_id": self.pick([None, "", "1", "2", "new"]),
            "name": self.pick([None, *NAMES]),
            "series_name": self.pick([None, "", "b_c"]),
            "runtime": self.pick([None, *RUNTIMES]),
            "provider_ids": self.rarely(0.1, [None], ids),
            "user_data": self.rarely(0.3, [None], user_data),
        }

    def write(self) -> dict:
        server_key = {
            "household_id": self.pick([1, 2]),
            "server": self.pick(SERVERS[:4]),
        }
        return (
            self.scope() | server_key | self.playback() | {"local_id": self.pick("12")}
        )

    def delivery(self) -> dict:
        return self.write() | {
            "cycle_started_at": at(self.pick([-5, 0.5, 1.5, *range(10, 130, 10)])),
            "sent_at": at(self.pick([999.5, 1000, 1000.5, 1002, 1004])),
            "status_code": self.pick(STATUSES),
        }

    def audit_row(self) -> dict:
        new_values = {f"new_{name}": value for name, value in self.playback().items()}
        return (
            self.write()
            | new_values
            | {"change_date": self.pick([100, 250, 999, 1000, 1002])}
        )

    def call(self) -> dict:
        second = self.random.randrange(-6, 90) * 10 + self.pick(
            [0, 0, 0, -0.000001, 0.000001]
        )
        return {
            "household_id": self.pick([1, 1, 1, 2, 3, 5, 99]),
            "ts": at(second + self.rarely(0.1, [604_700], 0)),
            "event_source": self.pick(["webhook", "Webhook", ""]),
            "http_method": self.rarely(0.1, ["GET", "post"], "POST"),
            "x_forwarded_for": self.pick([None, "", " 10.0.0.1 , 10.0.0.2"]),
            "remote_addr": self.pick([None, "10.0.0.3:80", "[::1]:80"]),
        }

    def request(self) -> dict:
        return {
            "household_id": self.pick([1, 2, 77]),
            "server": self.pick(SERVERS[:2]),
            "ts": at(self.random.randrange(-6, 90) * self.pick([10, 10, 600])),
            "http_method": self.pick(["GET", "POST"]),
            "url": self.pick(URLS),
            "status_code": self.pick(STATUSES),
            "duration_s": self.pick(DURATIONS),
            "error_kind": self.pick(
                [None, None, "invalid_url", "invalid_status", "read_data"]
            ),
        }

    def operation(self) -> dict:
        return {
            "household_id": self.pick(HOUSEHOLDS),
            "ts": at(5),
            "operation_name": self.pick(
                ["insert_movies", "Insert_movies", "prune", ""]
            ),
            "duration_s": self.pick(DURATIONS),
            "ok": self.pick([True, False]),
        }

    def households(self) -> list[dict]:
        typical = [(None, None), (5, 30), (30, 30), (60, None), (1439, 1439), (11, 33)]
        edge_cases = [(0, None), (4, 1440), (7, 360), (None, 29), (-5, 30), (1440, 0)]
        intervals = [
            *self.random.choices(typical, k=3),
            *self.random.sample(typical + edge_cases, 9),
        ]
        return [
            {
                "household_id": household,
                "sync_interval_mins": sync_mins,
                "full_sync_interval_mins": full_sync_mins,
                "started_at": at(self.pick([0, 0, 100, -20.5])),
            }
            for household, (sync_mins, full_sync_mins) in enumerate(intervals, start=1)
        ]

    def server(self, household: int, name: str) -> dict:
        return {
            "household_id": household,
            "server": name,
            "url": self.pick(URLS),
            "user_name": self.rarely(0.15, [None, "", "kim\n", "kïm"], "kim"),
            "users_json": self.rarely(
                0.4, USER_LISTS, '[{"Name":"kim","Id":"1"},{"Name":"kim"}]'
            ),
            "write_status": self.pick(STATUSES),
        }


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for each input table. Keys are unique except for exact duplicates in logs."""
    generator = _RowGenerator(seed)
    scope_key = ("household_id", "server", "item_type")
    fetches = generator.fetches()
    fetch_ids = [-1, *(fetch["fetch_id"] for fetch in fetches)]
    pages = [
        page_row for fetch_id in fetch_ids for page_row in generator.pages(fetch_id)
    ]
    pages += [page(-2, [], start, body=body) for start, body in enumerate(BAD_BODIES)]
    cursors = [
        generator.scope() | {"last_sync": generator.pick([1, 77])} for _ in range(50)
    ]
    return {
        "households": generator.households(),
        "media_servers": [
            generator.server(household, name)
            for household in HOUSEHOLDS
            for name in generator.some(SERVERS, 0.8)
        ],
        "stored_copies": _deduplicate(
            [generator.copy() for _ in range(900)], *scope_key, "local_id"
        ),
        "sync_cursors": _deduplicate(cursors, *scope_key),
        "fetches": fetches,
        "item_pages": generator.with_repeats(pages),
        "item_feed": generator.with_repeats(
            generator.log("arrival_id", 700, generator.report)
        ),
        "deliveries": generator.with_repeats(
            generator.log("delivery_id", 300, generator.delivery)
        ),
        "audit_log": generator.log("audit_id", 300, generator.audit_row),
        "webhook_calls": generator.with_repeats(
            generator.log("call_id", 300, generator.call)
        ),
        "request_log": generator.with_repeats(
            generator.log("request_id", 300, generator.request)
        ),
        "operation_log": generator.with_repeats(
            generator.log("operation_id", 60, generator.operation)
        ),
    }
