"""Tests for partition pruning and partition rewrites in tables partitioned by day."""

import re

import pytest
from hourbook.jobs.daily import DailyStore
from hourbook.operators.lookback import Lookback
from hourbook.plans import AS_OF
from hourbook.sources import schemas
from hourbook.sources.days import NULL_DAY_PARTITION
from tests.support.compare import values
from tests.support.crashes import crash_at
from tests.support.rows import (
    add_rows,
    entry,
    event,
    make_df,
    make_keyword_model,
    make_event_poll,
)

EVENTS = [
    event("old", "2025-04-01T09:00:00Z"),
    event("alone", "2025-04-02T09:00:00Z"),
    event("today", "2025-04-17T01:00:00+14:00"),
    event("long", "2025-04-10T09:00:00Z", minutes=10 * 24 * 60),
    event("future", "2025-04-18T09:00:00Z"),
    event(
        "all day",
        "09:00",
        event_start={"all_day": "2025-04-16"},
        event_end={"all_day": "2025-04-17"},
    ),
]
RESCHEDULED_POLLS = [
    make_event_poll(
        1,
        "10:00",
        event("alone", "2025-04-01T10:00:00Z", updated="2025-04-03T00:00:00Z"),
    )
]


@pytest.fixture
def inputs(make_inputs):
    entries = [entry(1, "2025-04-01T09:00:00Z"), entry(2, "11:00")]
    return make_inputs(
        **make_keyword_model(), calendar_events=EVENTS * 2, time_entries=entries
    )


@pytest.fixture
def store(spark, inputs, output):
    store = DailyStore(spark, output)
    store.run(inputs)
    return store


def get_partition_days(files):
    return sorted(re.search(r"/day=([^/]+)/", file)[1] for file in files)


def test_lookback_window_prunes_partitions(store):
    events = store.events_in(Lookback(AS_OF, 8))
    entries = store.entries_in(Lookback(AS_OF, 8))
    assert values(events, "event_id") == ["long", "today"]
    assert get_partition_days(events.inputFiles()) == ["2025-04-16", "2025-04-20"]
    assert values(entries, "entry_id") == [2] and get_partition_days(
        entries.inputFiles()
    ) == ["2025-04-16"]


def test_rescheduled_event_rewrites_only_source_and_target_partitions(store):
    files_before = set(store.events.read().inputFiles())
    polls = make_df(RESCHEDULED_POLLS, schemas.EVENT_POLLS)
    with crash_at(store.events.index, committed=False):
        store.apply_polls(polls)
    assert set(store.events.read().inputFiles()) == files_before

    store.apply_polls(polls)
    files_after = set(store.events.read().inputFiles())
    assert (
        get_partition_days(files_before - files_after),
        get_partition_days(files_after - files_before),
    ) == (["2025-04-01", "2025-04-02"], ["2025-04-01"])
    assert values(store.events.read(), "event_id") == sorted(
        row["event_id"] for row in EVENTS
    )
    store.apply_polls(polls)
    assert set(store.events.read().inputFiles()) == files_after


def test_late_row_and_compaction_each_rewrite_one_partition(store, inputs, tmp_path):
    files_before = set(store.entries.read().inputFiles())
    add_rows(tmp_path / "inputs", time_entries=[entry(3, "2025-04-01T12:00:00Z")] * 2)
    store.run(inputs)
    assert get_partition_days(
        set(store.entries.read().inputFiles()) - files_before
    ) == ["2025-04-01"]
    assert values(store.entries.read(), "entry_id") == [1, 2, 3]

    events = store.events.read()
    store.events.compact(NULL_DAY_PARTITION)
    assert get_partition_days(
        set(store.events.read().inputFiles()) - set(events.inputFiles())
    ) == [NULL_DAY_PARTITION]
    assert store.events.read().toArrow().sort_by(
        "event_id"
    ) == events.toArrow().sort_by("event_id")


def test_empty_tables_have_no_partitions(spark, make_inputs, output):
    store = DailyStore(spark, output)
    store.run(make_inputs())
    assert store.summary().isEmpty()
