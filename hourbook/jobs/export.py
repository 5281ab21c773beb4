"""Export upload requests as JSON files for submission to a time tracker's API."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourbook.jobs.sync import attempt_uploads
from hourbook.learning.store import ModelStore
from hourbook.operators.lookback import filter_events_started_before
from hourbook.operators.matching import unlogged_events
from hourbook.operators.uploads import REQUEST_SCHEMA, is_uploaded, upload_requests
from hourbook.sources.tables import JsonTable, Table

_REJECTED_SCHEMA = """
    owner_id bigint, event_id string, start_text string, stop_text string, predicted_name string, reason string
"""


class RequestExport:
    """Write one request per missing entry, plus the rejected events, overwriting the last export in `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.requests = JsonTable(
            spark, f"{output_dir}/upload_requests", REQUEST_SCHEMA
        )
        self.rejected = Table(
            spark, f"{output_dir}/rejected_requests", _REJECTED_SCHEMA
        )

    def run(
        self,
        events: DataFrame,
        entries: DataFrame,
        store: ModelStore,
        as_of: datetime,
        wrap_days: bool = False,
    ) -> None:
        """Export the unlogged events that started before `as_of`. `wrap_days` drops whole days from durations."""
        start_text = col("event_start.date_time").alias("start_text")
        stop_text = col("event_end.date_time").alias("stop_text")
        pending = unlogged_events(
            filter_events_started_before(events, as_of), entries, start_text, stop_text
        )
        attempts = attempt_uploads(pending, store, "start_text", "stop_text")
        self.rejected.replace(attempts.filter(~is_uploaded()))
        self.requests.replace(upload_requests(attempts, wrap_days))
