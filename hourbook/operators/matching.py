"""Match calendar events to time entries.

An event is logged if an entry has the same *match key*: owner, start timestamp and exact title.
The title comparison is null-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hourbook.functions import ColumnOrName
from hourbook.functions.times import seconds_between
from hourbook.operators.entries import parse_entries, records_work
from hourbook.operators.events import EVENT_KEY, build_event_features, flatten_events
from hourbook.operators.lookback import filter_entries_between
from hourbook.scale.bounds import get_column_bounds
from hourbook.scale.joins import join_null_safe

MATCH_KEY = ["owner_id", "start_tm", "summary"]


def logging_entries(entries: DataFrame) -> DataFrame:
    """Return entries that can match an event, with `description` renamed to `summary`. Does not deduplicate."""
    valid_entries = parse_entries(entries).filter(
        records_work() & col("start_tm").isNotNull()
    )
    return valid_entries.withColumnRenamed("description", "summary")


def get_logged_match_keys(entries: DataFrame) -> DataFrame:
    """Return the distinct logged match keys, so that duplicate entries do not cause join fan-out."""
    return logging_entries(entries).select(*MATCH_KEY).distinct()


def drop_logged(features: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the flattened events that have no matching entry."""
    return join_null_safe(
        features, get_logged_match_keys(entries), MATCH_KEY, "left_anti"
    )


def drop_logged_with_pruning(features: DataFrame, entries: DataFrame) -> DataFrame:
    """Apply `drop_logged` to a materialized batch, reading only the entries in its time range."""
    bounds = get_column_bounds(features, "start_tm")
    return (
        drop_logged(features, filter_entries_between(entries, *bounds))
        if bounds
        else features
    )


def with_logged_flag(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `is_logged` to a DataFrame that has the match key columns."""
    logged_keys = get_logged_match_keys(entries).withColumn("is_logged", lit(True))
    return join_null_safe(df, logged_keys, MATCH_KEY, "left").fillna(
        {"is_logged": False}
    )


def unlogged_events(
    events: DataFrame, entries: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Return one feature row per eligible event that has not been logged, plus `extra_cols`.

    Deduplication runs last, after most rows have been filtered out. It also leaves the result partitioned
    by event key, which scoring reuses.
    """
    return drop_logged(flatten_events(events, *extra_cols), entries).dropDuplicates(
        EVENT_KEY
    )


def logged_pairs(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per eligible event and matching entry, with the columns of both."""
    return join_null_safe(
        build_event_features(events),
        logging_entries(entries).dropDuplicates(["entry_id"]),
        MATCH_KEY,
    )


def match_events_to_entries(
    events: DataFrame, entries: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return the scheduled and logged duration of each matched event-entry pair."""
    pairs = logged_pairs(events, entries).join(
        projects, col("pid") == col("project_id"), "left"
    )
    scheduled_seconds = seconds_between("start_tm", "end_tm").alias("scheduled_seconds")
    return pairs.select(
        *EVENT_KEY,
        "entry_id",
        "start_tm",
        "summary",
        scheduled_seconds,
        "duration",
        "pid",
        "project_name",
    )
