"""Queries on time entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from hourbook.operators import audits, lookback
from hourbook.operators.entries import normalize_entries, parse_entries
from hourbook.operators.lookback import TRAINING_LOOKBACK_HOURS, Lookback
from hourbook.plans import AS_OF
from hourbook.plans.shared import load_pending_events
from hourbook.scale.checkpoints import new_scratch_dir
from hourbook.sources.inputs import Inputs

_ENTRY_COLUMNS = ["start_tm", "stop_tm", "description", "duration", "pid"]


def normalize_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate time entries and parse their timestamp strings."""
    return normalize_entries(Inputs(spark, data_dir).time_entries.read()).select(
        "entry_id", "owner_id", *_ENTRY_COLUMNS
    )


def entries_in_lookback(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: int = TRAINING_LOOKBACK_HOURS,
) -> DataFrame:
    """Return the entries in the lookback window that a run would match its events against."""
    entries = lookback.entries_in_lookback(
        Inputs(spark, data_dir).time_entries.read(), Lookback(as_of, hours)
    )
    return normalize_entries(entries).select("entry_id", "owner_id", *_ENTRY_COLUMNS)


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate time entries and identify which one to keep."""
    return audits.duplicate_entries(Inputs(spark, data_dir).time_entries.read())


def near_miss_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending events that nearly match a manual entry, which a sync would duplicate."""
    inputs = Inputs(spark, data_dir)
    return audits.find_near_miss_entries(
        load_pending_events(inputs), inputs.time_entries.read()
    )


def stale_auto_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries created by the sync whose event has since been declined, renamed, rescheduled or deleted."""
    inputs = Inputs(spark, data_dir)
    return audits.find_stale_auto_entries(
        inputs.calendar_events.read(), inputs.time_entries.read()
    )


def double_counted_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where an owner's entries overlap and compute the double-counted time."""
    return audits.compute_double_counted_time(
        Inputs(spark, data_dir).time_entries.read()
    )
