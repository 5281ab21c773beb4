"""Calendar event eligibility rules and the feature extraction shared by training and scoring.

The functions expect the `calendar_events` schema; polled records from `event_polls` are also compatible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from hourbook.functions import ColumnOrName
from hourbook.functions.attendees import (
    ACCEPTED,
    attendee_count,
    attendee_list,
    nth_attendee,
    owner_response,
)
from hourbook.functions.text import event_text
from hourbook.functions.times import parse_timestamp, local_hour
from hourbook.scale.ordered import with_position

EVENT_KEY = ["owner_id", "event_id"]
ATTENDEE_COLUMNS = [
    "first_attendee",
    "second_attendee",
    "third_attendee",
    "fourth_attendee",
    "fifth_attendee",
]

# The event type that is never logged, and the default for a null `color_id`.
OUT_OF_OFFICE = "outOfOffice"
DEFAULT_COLOR = "99"


def parse_start_time() -> Column:
    """Parse the event's start time; null for all-day events and unparseable timestamps."""
    return parse_timestamp("event_start.date_time")


def parse_end_time() -> Column:
    """Parse the event's end time; null for all-day events and unparseable timestamps."""
    return parse_timestamp("event_end.date_time")


def is_out_of_office() -> Column:
    """Return whether the event is out-of-office. False if `event_type` is null."""
    return col("event_type").eqNullSafe(OUT_OF_OFFICE)


def is_timed() -> Column:
    """Return whether the event has a valid start timestamp."""
    return parse_start_time().isNotNull()


def is_accepted() -> Column:
    """Return whether the owner has accepted the event."""
    return owner_response(col("attendees")).eqNullSafe(ACCEPTED)


def is_eligible() -> Column:
    """Return whether the event should be logged as work. Never null."""
    return ~is_out_of_office() & is_accepted() & is_timed()


def exclusion_reason() -> Column:
    """Return the first eligibility rule that the event fails, or null if it is eligible."""
    return (
        when(is_out_of_office(), "out_of_office")
        .when(~is_timed(), "no_start")
        .when(~is_accepted(), "not_accepted")
    )


def flatten_events(events: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Flatten eligible events into feature rows, plus `extra_cols`. Does not shuffle or deduplicate.

    The output `description` is a copy of the title, which becomes the description of the event's time entry.
    """
    attendees = col("attendees")
    return events.filter(is_eligible()).select(
        *EVENT_KEY,
        parse_start_time().alias("start_tm"),
        parse_end_time().alias("end_tm"),
        col("creator.email").alias("creator"),
        "summary",
        col("summary").alias("description"),
        "event_type",
        coalesce("color_id", lit(DEFAULT_COLOR)).alias("color_id"),
        *(
            nth_attendee(attendees, position).alias(name)
            for position, name in enumerate(ATTENDEE_COLUMNS)
        ),
        attendee_list(attendees).alias("attendee_list"),
        attendee_count(attendees).alias("attendee_cnt"),
        local_hour("event_start.date_time").alias("start_hour"),
        event_text("summary", "description").alias("event_text"),
        *extra_cols,
    )


def build_event_features(events: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Build one feature row per eligible event, deduplicated by event key."""
    return flatten_events(events, *extra_cols).dropDuplicates(EVENT_KEY)


def get_event_times(events: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Return one row per event, eligible or not, with its start and end times, title and `extra_cols`."""
    timestamp_cols = (
        parse_start_time().alias("start_tm"),
        parse_end_time().alias("end_tm"),
    )
    return events.select(
        *EVENT_KEY, *timestamp_cols, "summary", *extra_cols
    ).dropDuplicates(EVENT_KEY)


def rank_events_by_start(events: DataFrame) -> DataFrame:
    """Rank each owner's events by start time, starting at 1, with nulls last."""
    event_starts = get_event_times(events).drop("end_tm")
    order_cols = [col("start_tm").isNull(), "start_tm", "event_id"]
    ranked = with_position(event_starts, ["owner_id"], order_cols, "event_rank")
    return ranked.withColumn("event_rank", col("event_rank") + 1)
