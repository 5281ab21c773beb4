"""Queries that reconcile calendar events with time entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourbook.learning.store import ModelStore, predict_with_latest
from hourbook.operators import matching, reconciliation, sketches
from hourbook.operators.events import EVENT_KEY
from hourbook.plans import AS_OF
from hourbook.plans.shared import load_pending_events
from hourbook.sources.inputs import Inputs


def unlogged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted meetings that each owner has not logged yet, across the full history."""
    pending_df = load_pending_events(Inputs(spark, data_dir))
    return pending_df.select(
        *EVENT_KEY,
        "start_tm",
        "end_tm",
        "summary",
        "creator",
        "attendee_cnt",
        "event_text",
    )


def match_events_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each accepted event to its time entries, reporting both scheduled and logged time."""
    inputs = Inputs(spark, data_dir)
    events = inputs.calendar_events.read()
    entries = inputs.time_entries.read()
    return matching.match_events_to_entries(events, entries, inputs.projects.read())


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged events, unlogged events and entries with no matching event, per owner and day."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.daily_reconciliation(
        inputs.calendar_events.read(), inputs.time_entries.read()
    )


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each owner's events by outcome: filtered out (by reason), pending, or used as a labelled example."""
    inputs = Inputs(spark, data_dir)
    events = inputs.calendar_events.read()
    entries = inputs.time_entries.read()
    return reconciliation.build_event_funnel(events, entries, inputs.projects.read())


def weekly_timesheet(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate weekly time per owner and project, covering logged time and pending time assigned by the model."""
    inputs = Inputs(spark, data_dir)
    pending_df = load_pending_events(inputs, as_of)
    predictions = predict_with_latest(
        pending_df, ModelStore.of(inputs), [*EVENT_KEY, "start_tm", "end_tm"]
    )
    return reconciliation.build_weekly_timesheet(
        inputs.time_entries.read(),
        predictions,
        inputs.projects.read(),
        inputs.project_aliases.read(),
    )


def approx_logging_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between a meeting and its entry being saved, per logging tool."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_logging_delays(
        matching.logged_pairs(inputs.calendar_events.read(), inputs.time_entries.read())
    )


def approx_frequent_unlogged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent unlogged meeting titles across all owners."""
    return sketches.find_frequent_titles(load_pending_events(Inputs(spark, data_dir)))
