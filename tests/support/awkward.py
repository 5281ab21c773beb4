"""A small random dataset of edge cases and collisions. All data is synthetic, including the corrupt text.

Timestamps fall on or near a coarse grid and titles come from a short list, so ties, duplicates, adjacent
intervals and reversed intervals occur frequently.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from hourbook.plans import AS_OF
from tests.support.rows import make_attendee, model, projects, make_trigger

TITLES = [
    *["Standup", "Plan plan review", "Hiring 1:1"] * 3,
    *[
        None,
        "",
        "standup",
        " Plan  plan review ",
        "Café q3_plan",
        "Café 🚀 定例会議",
        'Say "hi" \\ ÚJRA',
    ],
]
BODIES = [
    None,
    None,
    "",
    "review notes",
    "<p>Agenda</p>\nplan, PLAN; созвон x",
    "budget " * 300 + "tail",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30T10:00:00Z",
    "2025-04-16",
    "2025-04-16T10:00:00",
    "2025-04-16 10:00:00Z",
]
JITTER_SECONDS = [0] * 14 + [1, -1, 0.5, -0.25, 0.000001, 900, -900, 901]
PROJECT_NAMES = [
    "Delivery",
    "PMO",
    "Resourcing",
    "Internal",
    "Internal",
    "internal",
    "Learning ",
]
LABELS = ["Delivery", "Resourcing", "Internal", "Learning ", "Gone", "People"]


class _EdgeCaseGenerator(random.Random):
    def owner(self) -> int:
        return self.choice([1, 1, 1, 2, 2, 5_000_000_000])

    def moment(self) -> datetime:
        hours = self.choice(
            [*range(-14, 3), *range(-14, 3), -24, -60, -200, -640, -643, -644]
        )
        return AS_OF + timedelta(hours=hours, seconds=self.choice(JITTER_SECONDS))

    def text(self, timestamp: datetime) -> str | None:
        if self.random() < 0.05:
            return self.choice(INVALID_TIMESTAMPS)
        iso_string = timestamp.astimezone(
            timezone(timedelta(hours=self.choice([0, 0, 2, 5.5, -11, 14])))
        ).isoformat()
        return iso_string.replace("+00:00", self.choice(["Z", "+00:00", "-00:00"]))

    def length(self) -> timedelta:
        return timedelta(
            hours=self.choice([0.5, 0.5, 1, 1, 2, 4, 9, 25, 4000, 0, -1, -5]),
            seconds=self.choice(JITTER_SECONDS),
        )

    def attendees(self) -> list | None:
        owner = make_attendee("me@example.test", is_self=True)
        guest = make_attendee("guest@example.test", "declined", False)
        declined = make_attendee("me@example.test", "declined", True)
        edge_cases = [
            [],
            [guest],
            [declined, owner],
            [owner, declined],
            [make_attendee(None), None, owner],
            [guest] * 6 + [owner],
        ]
        return self.choice([None, [owner], [guest, owner]] * 4 + edge_cases)

    def event(
        self, owner_id: int, event_id: str, start: datetime, title: str | None
    ) -> dict:
        return {
            "owner_id": owner_id,
            "event_id": event_id,
            "summary": title,
            "description": self.choice(BODIES),
            "event_type": self.choice(
                ["default"] * 12 + ["focusTime", "outOfOffice", "outofoffice", None]
            ),
            "color_id": self.choice([None, "1", "11"]),
            "creator": self.choice(
                [{"email": "a@example.test"}, {"email": "b@example.test"}] * 8
                + [{}, None]
            ),
            "event_start": self.choice(
                [{"date_time": self.text(start)}] * 30
                + [{"all_day": "2025-04-16"}, None]
            ),
            "event_end": {"date_time": self.text(start + self.length())},
            "attendees": self.attendees(),
            "created": self.text(
                start + timedelta(hours=self.choice([-48, -48, 0, 1, 6]))
            ),
            "updated": self.text(AS_OF - timedelta(hours=self.randrange(3))),
            "recurring_event_id": self.choice([None, "s0", "s1", "s2"]),
            "original_start_time": {
                "date_time": self.text(
                    AS_OF - timedelta(hours=16, days=self.randrange(27))
                )
            },
        }

    def entry(
        self, entry_id: int, owner_id: int, start: datetime, title: str | None
    ) -> dict:
        start += timedelta(seconds=self.choice(JITTER_SECONDS))
        return {
            "entry_id": entry_id,
            "owner_id": owner_id,
            "entry_start": self.text(start),
            "entry_stop": self.text(
                start + timedelta(minutes=self.choice([15, 30, 30, 60, 0, -30]))
            ),
            "description": title,
            "duration": self.choice([1800, 1800, 3600, 0, -1_744_000_000, None]),
            "pid": self.choice([1, 1, *range(1, 8), 999, None, None]),
            "created_with": self.choice(
                ["calendar_sync", "Calendar_sync", "web", None]
            ),
            "logged_at": start
            + timedelta(hours=self.choice([-1, 1, 4, 5, 9, 641, 700])),
        }

    def series(self, index: int) -> dict:
        starts = [
            "2025-03-01",
            "2025-03-01",
            "2025-03-02T02:30",
            "2025-03-23T02:30:00.5",
            "2025-07-01",
            None,
        ]
        ends = [None, None, "2025-04-06T02:30", "2025-02-01", "2030-01-01"]
        first_start, repeat_until = (
            text and datetime.fromisoformat(text)
            for text in map(self.choice, (starts, ends))
        )
        zones = ["UTC", "Europe/Budapest", "America/New_York", "Australia/Sydney"] * 3
        return {
            "owner_id": 1 + index // 3,
            "series_id": f"s{index % 3}",
            "summary": self.choice(TITLES),
            "first_start": first_start,
            "repeat_until": repeat_until,
            "every_days": self.choice([1, 1, 7, 7, 7, 14, 2_000_000_000, 0, -7, None]),
            "length_minutes": self.choice([30, 30, 30, 1500, 0, -15, None]),
            "time_zone": self.choice(
                [*zones, "europe/budapest", "+01:00", "Custom/Office", None]
            ),
        }

    def body(self, document: object) -> str | None:
        valid_json = json.dumps(
            document, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        edge_cases = [
            None,
            "",
            "null",
            "[]",
            "{}",
            "7",
            '"[]"',
            valid_json[:-3],
            f"{valid_json} x",
            valid_json * 2,
            '{"error": null}',
        ]
        return self.choice([valid_json] * 12 + [f" {valid_json}\n"] + edge_cases)

    def model(self, model_id: int, hours_ago: int) -> dict[str, list]:
        terms = [
            ("term", word, 1 + self.random())
            for word in ("standup", "plan", "review", "café", "budget", "tail")
        ]
        categories = [
            ("summary", ""),
            ("first_attendee", ""),
            ("color_id", "99"),
            ("start_hour", "9"),
        ]
        categories.append(("summary", "plan"))
        weights = {
            key: {label: self.gauss() for label in self.sample(LABELS, 3)}
            for key in terms + categories
        }
        weights["bias", ""] = {label: self.gauss(0, 0.2) for label in LABELS}
        project_snapshot = projects(
            "Delivery",
            "Resourcing",
            "Old",
            "Internal",
            "Internal",
            "Older",
            "Oldest",
            "Learning ",
        )
        return model(
            model_id,
            (AS_OF - timedelta(hours=hours_ago)).isoformat(),
            weights,
            project_snapshot,
        )


def _drop_null_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not None}


def _to_api_event(event: dict, has_id: bool) -> dict:
    attendees = event["attendees"] and [
        _drop_null_fields(
            {
                "email": attendee["email"],
                "self": attendee["is_self"],
                "responseStatus": attendee["response_status"],
            }
        )
        for attendee in filter(None, event["attendees"])
    ]
    item = {
        "id" if has_id else "ID": event["event_id"],
        "eventType": event["event_type"],
        "colorId": event["color_id"],
        "start": _drop_null_fields(
            {"dateTime": (event["event_start"] or {}).get("date_time")}
        ),
        "end": _drop_null_fields({"dateTime": event["event_end"]["date_time"]}),
        "attendees": attendees,
        "unknown": {"error": [1]},
    }
    return _drop_null_fields(
        {
            **item,
            **{name: event[name] for name in ("summary", "description", "creator")},
        }
    )


def _to_api_entry(entry: dict, saved_at: str | None) -> dict:
    record = {
        "id": entry["entry_id"],
        "start": entry["entry_start"],
        "stop": entry["entry_stop"],
        "at": saved_at,
    }
    return _drop_null_fields(
        {**record, **{name: entry[name] for name in ("description", "duration", "pid")}}
    )


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    slots = [(gen.owner(), gen.moment(), gen.choice(TITLES)) for _ in range(220)]
    event_slots = slots[:200] + gen.choices(slots[:200], k=60)
    events = [
        gen.event(owner_id, f"e{i}", start, title)
        for i, (owner_id, start, title) in enumerate(event_slots)
    ]
    entries = [
        gen.entry(i, *slot) for i, slot in enumerate(gen.choices(slots[70:], k=300))
    ]

    polls = []
    for sighting_id in range(350):
        index = gen.randrange(len(event_slots))
        owner_id, start, title = event_slots[index]
        polled_event = gen.event(
            owner_id, gen.choice([f"e{index}"] * 5 + [f"new{index}"]), start, title
        )
        polled_at = start + timedelta(hours=gen.choice([-1, 0, 1, 1, 5, 8.5, 9]))
        polls.append(
            {
                **polled_event,
                "sighting_id": sighting_id,
                "polled_at": min(polled_at, AS_OF),
            }
        )

    triggers = [
        make_trigger(
            trigger_id,
            gen.moment().isoformat(),
            gen.choice([0, 1, 1, 1, 2, 4, "01", "4.5", "10000"]),
            gen.owner(),
        )
        for trigger_id in gen.sample(range(1000), 45)
    ]
    triggers += [
        make_trigger(1000, "2025-03-20T23:00:00Z", 9999),
        *(make_trigger(1001 + i, "04:00") for i in range(4)),
    ]
    for message, payload in zip(triggers[-4:], [None, "NA", "NB==", "NAo="]):
        message["payload"] = payload

    def make_page(page_id: int, document: object) -> dict:
        fetched_at = AS_OF - timedelta(hours=gen.randrange(2))
        return {
            "page_id": page_id,
            "owner_id": gen.owner(),
            "fetched_at": fetched_at,
            "body": gen.body(document),
        }

    def make_api_entry() -> dict:
        existing = gen.choice(entries[:25])
        updated = gen.entry(
            gen.choice([existing["entry_id"]] * 6 + [900, 901, None]),
            *gen.choice(slots),
        )
        return _to_api_entry(
            updated,
            gen.text(
                existing["logged_at"] + timedelta(hours=gen.choice([-1, 0, 1, 1]))
            ),
        )

    def make_api_events() -> list[dict]:
        return [
            _to_api_event(gen.choice(events), gen.random() < 0.85)
            for _ in range(gen.randrange(4))
        ]

    daily_schedule = {
        "first_start": datetime(2025, 3, 1),
        "repeat_until": None,
        "every_days": 1,
        "length_minutes": 30,
    }
    fact_tables = {
        "calendar_events": events,
        "time_entries": entries,
        "event_polls": polls,
        "sync_triggers": triggers,
        "event_series": [
            {**gen.series(0), **daily_schedule, "time_zone": "UTC"},
            *map(gen.series, range(1, 60)),
        ],
        "event_pages": [
            make_page(page_id, {"items": make_api_events()}) for page_id in range(90)
        ],
        "entry_pages": [
            make_page(page_id, [make_api_entry() for _ in range(gen.randrange(4))])
            for page_id in range(120)
        ],
    }
    models = [
        gen.model(model_id, hours_ago)
        for model_id, hours_ago in [(5, 12), (2, 8), (3, 3), (4, 3), (9, 1)]
    ]
    aliases = [("PMO", "Resourcing"), ("Resourcing", "People"), ("Nobody", "Delivery")]
    return {
        **{
            name: gen.sample(rows + rows[::10], len(rows) + len(rows[::10]))
            for name, rows in fact_tables.items()
        },
        "projects": projects(*PROJECT_NAMES),
        "project_aliases": [
            {"project_name": name, "alias_name": alias} for name, alias in aliases
        ],
        # The last model's training was interrupted before it was registered.
        "model_versions": [
            row for tables in models[:-1] for row in tables["model_versions"]
        ],
        "model_features": [
            row for tables in models for row in tables["model_features"]
        ],
        "model_projects": [
            row for tables in models for row in tables["model_projects"]
        ],
    }
