"""Tests for eligibility, matching, training examples and lookback windows against hand-computed results."""

from datetime import datetime

import pytest

from hourbook.operators.entries import normalize_entries
from hourbook.operators.examples import split_train_test, with_recency, with_split
from hourbook.operators.lookback import (
    Lookback,
    entries_in_lookback,
    events_in_lookback,
    parse_lookback_hours,
)
from hourbook.operators.recurrence import expand_series, invalid_series
from hourbook.plans.shared import (
    load_all_examples,
    load_examples_with_folds,
    load_pending_events,
)
from hourbook.sources import schemas
from tests.support.compare import to_records, values
from tests.support.rows import at, make_attendee, entry, event, make_df, projects


@pytest.fixture
def week(make_inputs):
    guests = [
        make_attendee(f"guest{i}@example.test", "needsAction") for i in range(5)
    ] + [make_attendee("me", is_self=True)]
    return make_inputs(
        projects=projects("Delivery", "PMO", "Resourcing"),
        project_aliases=[{"project_name": "PMO", "alias_name": "Resourcing"}],
        calendar_events=[
            *(
                event(f"standup{day}", f"2021-03-{day}T09:00:00+01:00")
                for day in (15, 16, 17)
            ),
            event("staffing", "01:00", "Staffing"),
            event("hiring", "02:00", "Hiring"),
            event(
                "roadmap",
                "2021-03-18T09:00:00+01:00",
                "Roadmap",
                attendees=guests,
                description="Draft",
            ),
            event("away", "03:00", event_type="outOfOffice"),
            event("holiday", "04:00", event_start={"all_day": "2021-03-18"}),
            event("maybe", "05:00", attendees=[make_attendee("me", "tentative", True)]),
            event("nobody", "06:00", attendees=[]),
            event("untyped", "07:00", event_type=None),
            event("untyped_logged", "08:00", event_type=None),
            event("untitled_logged", "09:00", None),
            event("no_project", "10:00"),
            event("unknown_project", "11:00"),
        ],
        time_entries=[
            *(entry(day, f"2021-03-{day}T08:00:00Z") for day in (15, 16, 17)),
            entry(1, "01:00", "Staffing", pid=2),
            entry(2, "02:00", "Hiring", pid=3),
            entry(3, "08:00"),
            entry(4, "09:00", None),
            entry(5, "10:00", pid=None),
            entry(6, "11:00", pid=999),
        ],
    )


def test_only_eligible_unlogged_events_are_pending(week):
    pending = {row["event_id"]: row for row in to_records(load_pending_events(week))}
    assert set(pending) == {"roadmap", "untyped"}
    expected = {
        "start_tm": at("2021-03-18T08:00:00Z"),
        "start_hour": 9,
        "color_id": "99",
        "attendee_cnt": 6,
        "fifth_attendee": "guest4@example.test",
        "description": "Roadmap",
        "event_text": "Roadmap Draft",
    }
    assert expected.items() <= pending["roadmap"].items()


@pytest.mark.parametrize("split", [with_split, with_recency])
def test_latest_of_three_examples_is_held_out(week, split):
    train, test = split_train_test(split(load_all_examples(week)))
    assert values(test, "event_id") == ["standup17"]
    assert dict(values(train, "event_id", "label")) == {
        "hiring": "Resourcing",
        "staffing": "Resourcing",
        "standup15": "Delivery",
        "standup16": "Delivery",
    }


def test_matching_is_exact(make_inputs):
    title_mismatches = [
        entry(i, "09:00", title)
        for i, title in enumerate(["standup", "Standup ", None])
    ]
    near_matches = [entry(4, "09:00:01"), *title_mismatches]
    ineligible_entries = [
        entry(5, "09:00", owner_id=2),
        entry(6, "09:00", pid=None, duration=None),
    ]
    events = [
        event("a", "09:00"),
        event("a", "09:00"),
        event("twin", "09:00"),
        event("blank", "09:00", ""),
    ]
    inputs = make_inputs(
        calendar_events=events, time_entries=near_matches + ineligible_entries
    )
    assert values(load_pending_events(inputs), "event_id") == ["a", "blank", "twin"]


def test_builds_one_example_per_distinct_event_entry_pair(make_inputs):
    inputs = make_inputs(
        projects=projects("Delivery"),
        calendar_events=[event(event_id, "09:00") for event_id in "aab"],
        time_entries=[entry(entry_id, "09:00") for entry_id in (1, 1, 2)],
    )
    assert values(load_all_examples(inputs), "event_id", "entry_id") == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 2),
    ]


def test_empty_entries_leave_events_pending_and_yield_no_examples(make_inputs):
    inputs = make_inputs(
        calendar_events=[event("a", "09:00")], projects=projects("Delivery")
    )
    assert load_pending_events(inputs).count() == 1
    assert load_examples_with_folds(inputs).isEmpty()


def test_normalize_entries_fills_missing_columns_and_preserves_nulls(spark):
    entries = make_df([entry(1, "09:00", None)], schemas.TIME_ENTRIES)
    assert values(normalize_entries(entries.drop("pid")), "pid", "description") == [
        (-1, None)
    ]
    assert values(
        normalize_entries(entries.drop("description")), "pid", "description"
    ) == [(1, "na")]


def test_lookback_bounds_are_exclusive_for_events_and_inclusive_for_entries(spark):
    window = Lookback(at("16:00"), 8)
    events = [
        event(start, start, minutes=30)
        for start in ("07:30", "07:30:01", "15:59:59", "16:00")
    ]
    entries = [
        entry(i, start)
        for i, start in enumerate(["04:59:59", "05:00", "16:00", "16:00:00.5"])
    ]
    filtered_events = events_in_lookback(
        make_df(events, schemas.CALENDAR_EVENTS), window
    )
    assert values(filtered_events, "event_id") == ["07:30:01", "15:59:59"]
    assert values(
        entries_in_lookback(make_df(entries, schemas.TIME_ENTRIES), window), "entry_id"
    ) == [1, 2]


def test_lookback_arguments():
    assert [
        parse_lookback_hours(value, 8)
        for value in (4, "12", 0, None, "", "four", "4.5", -1)
    ] == [4, 12, 0, 8, 8, 8, 8, 8]
    with pytest.raises(ValueError, match="time zone"):
        Lookback(datetime(2025, 4, 16), 8)


def test_series_expansion_preserves_local_hour_and_excludes_invalid_series(spark):
    weekly_series = {
        "owner_id": 1,
        "first_start": datetime(2021, 3, 22, 9),
        "repeat_until": datetime(2021, 4, 5, 9),
        "every_days": 7,
        "length_minutes": 30,
        "time_zone": "Europe/Budapest",
    }
    overrides = [{}, {"first_start": None}, {"every_days": 0}, {"length_minutes": None}]
    overrides += [
        {"time_zone": zone}
        for zone in ("Custom/Office", "PST", "localtime", "SystemV/EST5")
    ]
    rows = [
        {**weekly_series, "series_id": str(i), **override}
        for i, override in enumerate(overrides)
    ]
    series = make_df(rows, schemas.EVENT_SERIES)
    assert [
        start.hour
        for start in values(expand_series(series, datetime(2022, 1, 1)), "start_tm")
    ] == [8, 7, 7]
    assert expand_series(series, datetime(2021, 4, 5, 9)).count() == 2
    reasons = [
        reason for _, reason in values(invalid_series(series), "series_id", "reason")
    ]
    assert reasons == ["no_start", "no_step", "no_length"] + ["unknown_zone"] * 4
