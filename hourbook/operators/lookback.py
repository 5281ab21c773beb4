"""Lookback windows that select the events and entries for a job run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hourbook.functions.times import may_be_after, may_be_before, parse_timestamp
from hourbook.operators.events import parse_end_time, parse_start_time

# Lookback hours for sync and training runs, and the extra margin both apply when reading entries.
SYNC_LOOKBACK_HOURS = 8
TRAINING_LOOKBACK_HOURS = 640
ENTRY_MARGIN_HOURS = 3


def parse_lookback_hours(value: object, default: int) -> int:
    """Parse lookback hours from a non-negative integer or digit string; return `default` if missing or invalid."""
    text = str(value).strip()
    return int(text) if text.isascii() and text.isdigit() else default


@dataclass(frozen=True)
class Lookback:
    """A window of `hours` of elapsed time ending at `as_of`."""

    as_of: datetime
    hours: int

    def __post_init__(self):
        if self.as_of.utcoffset() is None:
            raise ValueError("as_of must carry a time zone.")

    @property
    def events_from(self) -> datetime:
        """Start of the event window."""
        return self.as_of.astimezone(UTC) - timedelta(hours=self.hours)

    @property
    def entries_from(self) -> datetime:
        """Start of the entry window, truncated to seconds."""
        return (self.events_from - timedelta(hours=ENTRY_MARGIN_HOURS)).replace(
            microsecond=0
        )


def overlaps_window(window_start: Column, window_end: Column) -> Column:
    """Return whether a flattened event overlaps a window. Both bounds are exclusive."""
    return (col("end_tm") > window_start) & (col("start_tm") < window_end)


def events_in_lookback(events: DataFrame, window: Lookback) -> DataFrame:
    """Return the calendar events that overlap the window."""
    window_start = lit(window.events_from)
    ends_after_window_start = may_be_after("event_end.date_time", window_start) & (
        parse_end_time() > window_start
    )
    return filter_events_started_before(
        events.filter(ends_after_window_start), window.as_of
    )


def filter_events_started_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the calendar events that start strictly before `cutoff`."""
    return events.filter(
        may_be_before("event_start.date_time", lit(cutoff))
        & (parse_start_time() < cutoff)
    )


def entries_in_lookback(entries: DataFrame, window: Lookback) -> DataFrame:
    """Return entries that start in the window or the margin before it, with both bounds truncated to seconds."""
    return filter_entries_between(
        entries, lit(window.entries_from), lit(window.as_of.replace(microsecond=0))
    )


def filter_entries_between(
    entries: DataFrame, lower_bound: Column, upper_bound: Column
) -> DataFrame:
    """Return entries that start between two constant timestamps, inclusive."""
    prefiltered = entries.filter(
        may_be_after("entry_start", lower_bound)
        & may_be_before("entry_start", upper_bound)
    )
    return prefiltered.filter(
        parse_timestamp("entry_start").between(lower_bound, upper_bound)
    )
