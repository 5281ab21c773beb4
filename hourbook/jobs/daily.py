"""Calendar events and time entries partitioned by day, so a run reads only the partitions in its lookback window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from hourbook.functions.times import utc_date
from hourbook.jobs.ledger import EntryLedger
from hourbook.jobs.merge import EntryMerge
from hourbook.operators.events import EVENT_KEY
from hourbook.operators.lookback import (
    Lookback,
    entries_in_lookback,
    events_in_lookback,
)
from hourbook.operators.merging import KEPT, is_changed, merge_polls, merge_records
from hourbook.sources import schemas
from hourbook.sources.days import DayPartitionedTable
from hourbook.sources.inputs import Inputs


class DailyStore:
    """Storage for `events`, partitioned by UTC end date, and `entries`, partitioned by UTC start date.

    `merge_action` records the action that produced a row's current version. It is `kept` until a merge changes the row.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        def build_table(
            name: str,
            schema: str,
            keys: list[str],
            start_col: str,
            partition_time_col: str,
        ) -> DayPartitionedTable:
            path = f"{output_dir}/{name}_by_day"
            return DayPartitionedTable(
                spark,
                path,
                f"{schema}, merge_action string",
                keys,
                start_col,
                partition_time_col,
            )

        self.spark = spark
        self.folder = output_dir
        event_time_cols = "event_start.date_time", "event_end.date_time"
        self.events = build_table(
            "events", schemas.CALENDAR_EVENTS, EVENT_KEY, *event_time_cols
        )
        self.entries = build_table(
            "entries", schemas.TIME_ENTRIES, ["entry_id"], "entry_start", "entry_start"
        )

    def run(self, inputs: Inputs) -> None:
        """Insert missing events and entries, then apply all polls and tracker responses."""
        self.events.insert_missing(
            inputs.calendar_events.read().withColumn("merge_action", lit(KEPT))
        )
        self.entries.insert_missing(
            inputs.time_entries.read().withColumn("merge_action", lit(KEPT))
        )
        self.apply_polls(inputs.event_polls.read())
        self.apply_entry_pages(inputs.entry_pages.read())

    def apply_polls(self, polls: DataFrame) -> None:
        """Upsert polled events. Nothing is written if the polls contain no newer data."""
        self.events.update(
            polls, lambda existing: merge_polls(existing, polls).filter(is_changed())
        )

    def apply_entry_pages(self, pages: DataFrame) -> None:
        """Upsert valid records from raw tracker responses and quarantine invalid ones."""
        records = EntryMerge(self.spark, self.folder).usable_records(pages)
        self.entries.update(
            records,
            lambda existing: merge_records(existing, records).filter(is_changed()),
        )

    def events_in(self, lookback: Lookback) -> DataFrame:
        """Return the events that overlap the lookback window, regardless of their duration."""
        return events_in_lookback(
            self.events.overlapping(lookback.events_from, lookback.as_of).read(),
            lookback,
        )

    def entries_in(self, lookback: Lookback) -> DataFrame:
        """Return the entries that start in the lookback window or the margin before it."""
        return entries_in_lookback(
            self.entries.overlapping(lookback.entries_from, lookback.as_of).read(),
            lookback,
        )

    def ledger_for(self, lookback: Lookback) -> EntryLedger:
        """Return this store's ledger for one sync run, with stored entries pruned to the lookback's partitions."""
        return EntryLedger(
            self.spark,
            self.folder,
            self.entries.overlapping(lookback.entries_from, lookback.as_of),
        )

    def summary(self) -> DataFrame:
        """Return row, owner and changed-row counts and the start time range per `dataset` and nullable `store_day`."""
        return _summarize("events", self.events).unionByName(
            _summarize("entries", self.entries)
        )


def _summarize(dataset: str, table: DayPartitionedTable) -> DataFrame:
    daily_stats = (
        table.read()
        .groupBy(utc_date(table.instant).alias("store_day"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("owner_id").alias("owner_count"),
            count_if(is_changed()).alias("changed_count"),
            F.min(table.start).alias("first_start"),
            F.max(table.start).alias("last_start"),
        )
    )
    return daily_stats.select(lit(dataset).alias("dataset"), "*")
