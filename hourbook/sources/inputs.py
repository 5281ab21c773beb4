"""Input table definitions."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession

from hourbook.sources import schemas
from hourbook.sources.tables import MergedSource, SourceTable

MERGED_EVENTS = "merged_events"
MERGED_ENTRIES = "merged_entries"


class Inputs:
    """The input tables in a directory, each stored as a Parquet file or directory named `<table>.parquet`.

    Tables are opened lazily on read, so only those that a job uses need to exist.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        def get_table(name: str, schema: str) -> SourceTable:
            return SourceTable(spark, f"{data_dir}/{name}.parquet", schema)

        self.spark = spark
        self.calendar_events = get_table("calendar_events", schemas.CALENDAR_EVENTS)
        self.time_entries = get_table("time_entries", schemas.TIME_ENTRIES)
        self.event_series = get_table("event_series", schemas.EVENT_SERIES)
        self.sync_triggers = get_table("sync_triggers", schemas.SYNC_TRIGGERS)
        self.event_polls = get_table("event_polls", schemas.EVENT_POLLS)
        self.event_pages = get_table("event_pages", schemas.PAGES)
        self.entry_pages = get_table("entry_pages", schemas.PAGES)
        self.projects = get_table("projects", schemas.PROJECTS)
        self.project_aliases = get_table("project_aliases", schemas.PROJECT_ALIASES)
        self.model_versions = get_table("model_versions", schemas.MODEL_VERSIONS)
        self.model_projects = get_table("model_projects", schemas.MODEL_PROJECTS)
        self.model_features = get_table("model_features", schemas.MODEL_FEATURES)

    def merged_in(self, merge_dir: str) -> Inputs:
        """Return a copy of these inputs whose calendar events and time entries reflect the merges in `merge_dir`."""

        def get_merged_source(
            source: SourceTable, name: str, keys: list[str]
        ) -> MergedSource:
            return MergedSource(
                self.spark, source.path, source.schema, f"{merge_dir}/{name}", keys
            )

        merged_inputs = copy(self)
        merged_inputs.calendar_events = get_merged_source(
            self.calendar_events, MERGED_EVENTS, ["owner_id", "event_id"]
        )
        merged_inputs.time_entries = get_merged_source(
            self.time_entries, MERGED_ENTRIES, ["entry_id"]
        )
        return merged_inputs
