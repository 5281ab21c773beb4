"""Streaming jobs for time tracker data: project totals, new training examples and overdue events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when, window

from hourbook.functions.times import add_hours, utc_date
from hourbook.operators.entries import SYNC_TOOL, parse_entries
from hourbook.operators.events import flatten_events, is_eligible, parse_start_time
from hourbook.operators.examples import (
    EXAMPLE_KEY,
    filter_complete_entries,
    is_complete_event,
    with_labels,
)
from hourbook.operators.lookback import TRAINING_LOOKBACK_HOURS
from hourbook.operators.matching import MATCH_KEY, logging_entries
from hourbook.scale.bounds import get_column_bounds
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe
from hourbook.sources.inputs import Inputs
from hourbook.sources.tables import KeyedTable, Table
from hourbook.streaming.job import RunningSummary, StreamJob

# The time between two scheduled syncs.
SYNC_INTERVAL_HOURS = 4


class ProjectHours(RunningSummary):
    """Maintains logged time per project and UTC day, including the portion logged automatically by the sync."""

    row_id = "entry_id"

    def __init__(self, inputs: Inputs, output_dir: str):
        super().__init__(inputs, output_dir)
        entry_schema = "entry_id bigint, start_tm timestamp, pid bigint, duration bigint, created_with string"
        totals_schema = """
            work_day date, project_id bigint, project_name string,
            entry_count bigint, logged_seconds bigint, auto_seconds bigint
        """
        agg_funcs = dict.fromkeys(
            ["entry_count", "logged_seconds", "auto_seconds"], F.sum
        )
        self.seen = Table(
            self.spark,
            f"{output_dir}/counted_entries",
            entry_schema,
            sorted_by="start_tm",
            daily=True,
        )
        self.summary = KeyedTable(
            self.spark,
            f"{output_dir}/project_hours",
            totals_schema,
            ["work_day", "project_id"],
            agg_funcs,
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        entries = parse_entries(self.inputs.time_entries.stream(files_per_batch))
        valid_entries = entries.filter(
            "start_tm IS NOT NULL AND duration >= 0 AND pid IS NOT NULL"
        )
        return valid_entries.select(*self.seen.schema.names)

    def summarize(self, df: DataFrame) -> DataFrame:
        auto_duration = when(
            col("created_with") == SYNC_TOOL, col("duration")
        ).otherwise(0)
        totals = df.groupBy(
            utc_date("start_tm").alias("work_day"), col("pid").alias("project_id")
        ).agg(
            count("*").alias("entry_count"),
            F.sum("duration").alias("logged_seconds"),
            F.sum(auto_duration).alias("auto_seconds"),
        )
        return totals.join(self.inputs.projects.read(), "project_id")


class LabelMatches(StreamJob):
    """Joins the sighting and time entry streams into training examples, regardless of arrival order.

    A stream-stream join without a watermark would have unbounded state and send all rows for a hot key
    to one task. Instead, both sides are persisted, and each batch is joined with the other side's table.
    """

    def __init__(self, inputs: Inputs, output_dir: str):
        super().__init__(inputs, output_dir)

        def make_table(name: str, schema: str) -> Table:
            return Table(
                self.spark,
                f"{output_dir}/{name}",
                f"owner_id bigint, {schema}",
                sorted_by="start_tm",
                daily=True,
            )

        key_ddl = "start_tm timestamp, summary string"
        label_ddl = "duration bigint, label string"
        self.seen = make_table(
            "label_sightings",
            f"event_id string, {key_ddl}, first_poll timestamp, last_poll timestamp",
        )
        self.labels = make_table(
            "label_entries",
            f"entry_id bigint, {key_ddl}, {label_ddl}, logged_at timestamp",
        )
        self.examples = make_table(
            "label_matches", f"event_id string, entry_id bigint, {key_ddl}, {label_ddl}"
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        features = flatten_events(
            self.inputs.event_polls.stream(files_per_batch), "polled_at"
        )
        sightings = features.filter(is_complete_event()).select(
            *MATCH_KEY, "event_id", "polled_at"
        )
        entries = filter_complete_entries(
            self.inputs.time_entries.stream(files_per_batch)
        )
        logged_entries = entries.select(
            *MATCH_KEY, "entry_id", "duration", "pid", "logged_at"
        )
        return sightings.unionByName(logged_entries, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The first and last poll per lookback window suffice: an entry near that range is also near one of its polls.
        poll_ranges = materialize(
            batch_df.dropna(subset="event_id")
            .groupBy(
                *MATCH_KEY,
                "event_id",
                window("polled_at", f"{TRAINING_LOOKBACK_HOURS} hours"),
            )
            .agg(
                F.min("polled_at").alias("first_poll"),
                F.max("polled_at").alias("last_poll"),
            )
            .drop("window")
        )
        projects = self.inputs.projects.read()
        aliases = self.inputs.project_aliases.read()
        labelled_entries = with_labels(
            batch_df.dropna(subset="entry_id"), projects, aliases
        )
        labels = materialize(
            labelled_entries.select(*self.labels.schema.names).distinct()
        )

        # Append sightings before the join and entries after it, so pairs within this batch are joined only once.
        self.seen.append(poll_ranges, batch_id)
        pairs = labels.join(self.seen.read_around(labels), MATCH_KEY).unionByName(
            poll_ranges.join(self.labels.read_around(poll_ranges), MATCH_KEY)
        )
        is_within_lookback = col("logged_at").between(
            add_hours("first_poll", -TRAINING_LOOKBACK_HOURS),
            add_hours("last_poll", TRAINING_LOOKBACK_HOURS),
        )
        matches = materialize(
            pairs.filter(is_within_lookback)
            .select(*self.examples.schema.names)
            .distinct()
        )
        self.examples.append_missing(matches, EXAMPLE_KEY)
        self.labels.append(labels, batch_id)

    def result(self) -> DataFrame:
        return self.examples.read()


class OverdueEvents(StreamJob):
    """Keeps an alert open for each accepted event that had no entry one sync interval after it was first seen.

    The latest poll time is the event-time clock. Each batch re-evaluates only match keys with new data or a
    newly expired deadline, so a late-arriving entry can close an alert and a late-arriving sighting can open one.
    """

    def __init__(self, inputs: Inputs, output_dir: str):
        super().__init__(inputs, output_dir)
        event_schema = (
            "owner_id bigint, event_id string, start_tm timestamp, summary string"
        )
        alert_schema = f"{event_schema}, first_seen timestamp, due_at timestamp, first_logged_at timestamp, is_open boolean"
        # Per batch: each event's first poll time and, in rows with a null `event_id`, each match key's first log time.
        self.first_times = Table(
            self.spark,
            f"{output_dir}/overdue_times",
            f"{event_schema}, at timestamp",
            sorted_by="start_tm",
        )
        self.clock = Table(
            self.spark, f"{output_dir}/overdue_clock", "polled_at timestamp"
        )
        self.alerts = KeyedTable(
            self.spark,
            f"{output_dir}/overdue_alerts",
            alert_schema,
            [*MATCH_KEY, "event_id"],
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        # All sightings advance the clock, but only eligible ones have a non-null `at`.
        sightings = self.inputs.event_polls.stream(files_per_batch).select(
            "owner_id",
            "event_id",
            parse_start_time().alias("start_tm"),
            "summary",
            "polled_at",
            when(is_eligible(), col("polled_at")).alias("at"),
        )
        entries = logging_entries(self.inputs.time_entries.stream(files_per_batch))
        return sightings.unionByName(
            entries.select(*MATCH_KEY, col("logged_at").alias("at")),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.dropna(subset="at")
        self.first_times.append(_get_earliest_times(updates), batch_id)
        old_clock = _get_latest_poll_time(self.clock.read())
        new_clock = greatest(old_clock, _get_latest_poll_time(batch_df))

        is_newly_due = col("at").between(
            *(
                add_hours(clock, -SYNC_INTERVAL_HOURS)
                for clock in (old_clock, new_clock)
            )
        )
        newly_due_events = (
            self.first_times.read().dropna(subset="event_id").filter(is_newly_due)
        )
        affected_keys = materialize(
            updates.select(*MATCH_KEY)
            .union(newly_due_events.select(*MATCH_KEY))
            .distinct()
        )
        affected_times = join_null_safe(
            self.first_times.read_around(affected_keys),
            affected_keys,
            MATCH_KEY,
            "left_semi",
        )
        self.alerts.upsert(
            _evaluate_alerts(
                materialize(_get_earliest_times(affected_times)), new_clock
            ),
            batch_id,
        )
        # Commit the clock last so that a replayed batch finds the same newly expired deadlines.
        self.clock.replace(
            self.spark.range(1, numPartitions=1).select(new_clock.alias("polled_at"))
        )

    def result(self) -> DataFrame:
        return self.alerts.read().filter("is_open").drop("is_open")


def _get_earliest_times(df: DataFrame) -> DataFrame:
    return df.groupBy(*MATCH_KEY, "event_id").agg(F.min("at").alias("at"))


def _get_latest_poll_time(df: DataFrame) -> Column:
    bounds = get_column_bounds(df, "polled_at")
    return bounds[1] if bounds else lit(None).cast("timestamp")


def _evaluate_alerts(first_times: DataFrame, as_of: Column) -> DataFrame:
    """Return an open or closed alert for each event due at or before `as_of`."""
    events = first_times.dropna(subset="event_id").withColumnRenamed("at", "first_seen")
    due_events = events.withColumn(
        "due_at", add_hours("first_seen", SYNC_INTERVAL_HOURS)
    ).filter(col("due_at") <= as_of)
    logged_times = first_times.filter(col("event_id").isNull()).select(
        *MATCH_KEY, col("at").alias("first_logged_at")
    )
    is_open = col("first_logged_at").isNull() | (col("first_logged_at") > col("due_at"))
    return join_null_safe(due_events, logged_times, MATCH_KEY, "left").withColumn(
        "is_open", is_open
    )
