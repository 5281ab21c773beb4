"""Queries on calendar events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.attendees import attendee_count
from hourbook.functions.times import parse_timestamp
from hourbook.jobs.daily import DailyStore
from hourbook.operators import events, lookback, recurrence
from hourbook.operators.events import EVENT_KEY, parse_end_time, parse_start_time
from hourbook.operators.lookback import TRAINING_LOOKBACK_HOURS, Lookback
from hourbook.plans import AS_OF
from hourbook.plans.shared import get_output_table
from hourbook.scale.checkpoints import new_scratch_dir
from hourbook.sources import schemas
from hourbook.sources.inputs import Inputs

# Wall-clock cutoff for expanding unbounded series.
HORIZON = datetime(2025, 7, 1)


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feature row per accepted, timed event that is not out-of-office."""
    return events.build_event_features(Inputs(spark, data_dir).calendar_events.read())


def events_by_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all of each owner's events by start time."""
    return events.rank_events_by_start(Inputs(spark, data_dir).calendar_events.read())


def events_in_lookback(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: int = TRAINING_LOOKBACK_HOURS,
) -> DataFrame:
    """Return the events in a run's lookback window, each with its exclusion reason, if any."""
    window_events = lookback.events_in_lookback(
        Inputs(spark, data_dir).calendar_events.read(), Lookback(as_of, hours)
    )
    return events.get_event_times(
        window_events, events.exclusion_reason().alias("exclusion_reason")
    )


def expand_recurring_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: datetime = HORIZON,
) -> DataFrame:
    """Expand recurring series into individual occurrences. Invalid series are written to a quarantine table."""
    series = Inputs(spark, data_dir).event_series.read()
    quarantine_table = get_output_table(
        spark, output_dir, "invalid_series", f"{schemas.EVENT_SERIES}, reason string"
    )
    quarantine_table.replace(recurrence.invalid_series(series))
    return recurrence.expand_series(series, horizon)


def series_occurrence_status(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: int = TRAINING_LOOKBACK_HOURS,
) -> DataFrame:
    """Classify each occurrence planned in the lookback window as deleted, not eligible, unlogged or logged."""
    inputs = Inputs(spark, data_dir)
    return recurrence.occurrence_status(
        inputs.event_series.read(),
        inputs.calendar_events.read(),
        inputs.time_entries.read(),
        Lookback(as_of, hours),
    )


def store_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store events and entries by day, apply polls and tracker responses, and summarize the stored data per day."""
    store = DailyStore(spark, output_dir or new_scratch_dir(spark))
    store.run(Inputs(spark, data_dir))
    return store.summary()
