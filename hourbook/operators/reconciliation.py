"""Reports that reconcile calendar events with time tracker entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from hourbook.functions.times import seconds_between, utc_date, utc_week
from hourbook.operators.entries import records_work, get_timed_entries
from hourbook.operators.events import (
    build_event_features,
    get_event_times,
    exclusion_reason,
)
from hourbook.operators.examples import is_complete_event, with_labels
from hourbook.operators.matching import MATCH_KEY, logging_entries
from hourbook.scale.joins import join_null_safe


def _sum_or_zero(value: Column | str, name: str) -> Column:
    return coalesce(F.sum(value), lit(0)).alias(name)


def daily_reconciliation(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize logged time, unlogged events and unmatched entries per owner and UTC day.

    Events and entries are unioned and aggregated once by match key to avoid joining in both directions.
    """
    scheduled = build_event_features(events).select(
        *MATCH_KEY,
        greatest(seconds_between("start_tm", "end_tm"), lit(0)).alias("event_seconds"),
    )
    logged = (
        get_timed_entries(entries)
        .withColumnRenamed("description", "summary")
        .select(
            *MATCH_KEY,
            greatest("duration", lit(0)).alias("entry_seconds"),
            records_work().alias("records_work"),
        )
    )
    totals_by_key = (
        scheduled.unionByName(logged, allowMissingColumns=True)
        .groupBy(*MATCH_KEY)
        .agg(
            count("event_seconds").alias("events"),
            F.sum("event_seconds").alias("event_seconds"),
            count("entry_seconds").alias("entries"),
            F.sum("entry_seconds").alias("entry_seconds"),
            count_if("records_work").alias("logging_entries"),
        )
    )
    is_unlogged = col("logging_entries") == 0
    matched_entry_count = when(col("events") > 0, col("logging_entries")).otherwise(0)
    return totals_by_key.groupBy(
        "owner_id", utc_date("start_tm").alias("work_day")
    ).agg(
        _sum_or_zero("events", "event_count"),
        _sum_or_zero(when(is_unlogged, col("events")), "unlogged_count"),
        _sum_or_zero(when(is_unlogged, col("event_seconds")), "unlogged_seconds"),
        _sum_or_zero("entries", "entry_count"),
        _sum_or_zero(col("entries") - matched_entry_count, "unmatched_entry_count"),
        _sum_or_zero("entry_seconds", "logged_seconds"),
    )


def build_event_funnel(
    events: DataFrame, entries: DataFrame, projects: DataFrame
) -> DataFrame:
    """Count each owner's events by outcome: an exclusion reason, unlogged, training example or unusable."""
    has_label = col("project_id").isNotNull() & col("duration").isNotNull()
    logged_keys = (
        logging_entries(entries)
        .join(projects, col("pid") == col("project_id"), "left")
        .groupBy(*MATCH_KEY)
        .agg(bool_or(has_label).alias("has_label"))
    )
    classified_events = get_event_times(
        events,
        "event_type",
        col("creator.email").alias("creator"),
        exclusion_reason().alias("excluded"),
    )
    outcome_if_eligible = (
        when(col("has_label").isNull(), "unlogged")
        .when(col("has_label") & is_complete_event(), "example")
        .otherwise("unusable")
    )
    counts = (
        join_null_safe(classified_events, logged_keys, MATCH_KEY, "left")
        .groupBy("owner_id", coalesce("excluded", outcome_if_eligible).alias("fate"))
        .agg(count("*").alias("event_count"))
    )
    # Window partitions are small: at most six rows per owner, one per outcome.
    owner_total = F.sum("event_count").over(Window.partitionBy("owner_id"))
    return counts.withColumn("event_share", col("event_count") / owner_total)


def build_weekly_timesheet(
    entries: DataFrame, predictions: DataFrame, projects: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Sum logged and pending time per owner, UTC week and label, using predicted labels for pending events."""
    group_cols = ["owner_id", utc_week("start_tm").alias("week_start"), "label"]
    logged = with_labels(
        get_timed_entries(entries.filter(col("duration") >= 0)),
        projects,
        aliases,
        "left",
    )
    pending = predictions.filter(col("end_tm") >= col("start_tm")).withColumnRenamed(
        "predicted_name", "label"
    )
    durations = logged.select(*group_cols, "duration").unionByName(
        pending.select(
            *group_cols, seconds_between("start_tm", "end_tm").alias("scheduled")
        ),
        allowMissingColumns=True,
    )
    totals = durations.groupBy("owner_id", "week_start", "label").agg(
        count("duration").alias("entry_count"),
        _sum_or_zero("duration", "logged_seconds"),
        count("scheduled").alias("pending_count"),
        _sum_or_zero("scheduled", "pending_seconds"),
    )
    return totals.withColumn(
        "total_seconds", col("logged_seconds") + col("pending_seconds")
    )
