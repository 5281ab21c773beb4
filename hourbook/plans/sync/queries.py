"""Queries that run the batch sync jobs."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.times import wrap_to_day
from hourbook.jobs.export import RequestExport
from hourbook.learning.store import ModelStore
from hourbook.operators.entries import parse_entries
from hourbook.operators.events import EVENT_KEY
from hourbook.plans import AS_OF
from hourbook.plans.shared import load_pending_events
from hourbook.scale.checkpoints import new_scratch_dir
from hourbook.sources.inputs import Inputs

# Timestamp of the last retraining run before `AS_OF`.
NIGHT_BEFORE = datetime(2025, 4, 15, 20, tzinfo=UTC)

_ATTEMPT_COLUMNS = [
    *EVENT_KEY,
    "start_tm",
    "end_tm",
    "description",
    "duration",
    "model_id",
    "predicted_name",
    "pid",
    "status",
]


def _get_inputs(spark: SparkSession, data_dir: str, output_dir: str | None) -> Inputs:
    return (
        Inputs(spark, data_dir).merged_in(output_dir)
        if output_dir
        else Inputs(spark, data_dir)
    )


def export_entry_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    wrap_days: bool = False,
) -> DataFrame:
    """Write one JSON upload request per missing entry, then read back and return the requests."""
    inputs = _get_inputs(spark, data_dir, output_dir)
    export = RequestExport(spark, output_dir or new_scratch_dir(spark))
    export.run(
        inputs.calendar_events.read(),
        inputs.time_entries.read(),
        ModelStore.of(inputs),
        as_of,
        wrap_days,
    )
    return (
        export.requests.read()
        .select(*EVENT_KEY, "time_entry.*")
        .withColumnsRenamed({"start": "start_text", "stop": "stop_text"})
        .withColumn("wrapped_duration", wrap_to_day("duration"))
    )
