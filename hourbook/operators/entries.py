"""Parse and normalize time entries for downstream operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hourbook.functions.times import parse_timestamp

# The `created_with` value of entries written by the sync.
SYNC_TOOL = "calendar_sync"

# Defaults for columns missing from the input schema. Nulls in existing columns are not filled.
MISSING_COLUMN_DEFAULTS = {"pid": -1, "description": "na"}


def add_missing_columns(entries: DataFrame) -> DataFrame:
    """Add the project and description columns with default values if they are missing from the schema."""
    missing_cols = {
        name: lit(value)
        for name, value in MISSING_COLUMN_DEFAULTS.items()
        if name not in entries.columns
    }
    return entries.withColumns(missing_cols)


def parse_entries(entries: DataFrame) -> DataFrame:
    """Replace the timestamp strings with parsed `start_tm` and `stop_tm`. Does not shuffle or deduplicate."""
    timestamp_cols = {
        "start_tm": parse_timestamp("entry_start"),
        "stop_tm": parse_timestamp("entry_stop"),
    }
    return (
        add_missing_columns(entries)
        .withColumns(timestamp_cols)
        .drop("entry_start", "entry_stop")
    )


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Parse entries and deduplicate them by `entry_id`."""
    return parse_entries(entries).dropDuplicates(["entry_id"])


def get_timed_entries(entries: DataFrame) -> DataFrame:
    """Return parsed, deduplicated entries that have a valid start time."""
    return (
        parse_entries(entries)
        .filter(col("start_tm").isNotNull())
        .dropDuplicates(["entry_id"])
    )


def records_work() -> Column:
    """Return whether an entry has a project or a duration, which it needs to match an event."""
    return col("pid").isNotNull() | col("duration").isNotNull()
