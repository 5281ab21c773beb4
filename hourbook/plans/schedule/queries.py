"""Queries on the sync schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from hourbook.sources.inputs import Inputs


def _read_sync_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return (
        inputs.sync_triggers.read(),
        inputs.calendar_events.read(),
        inputs.time_entries.read(),
    )
