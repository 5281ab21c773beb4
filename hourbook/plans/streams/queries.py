"""Queries that run a stream over all of its input and return its final result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hourbook.scale.checkpoints import new_scratch_dir
from hourbook.sources.inputs import Inputs
from hourbook.streaming.calendar import (
    CurrentEvents,
    PageIngest,
    PolledEventPredictions,
)
from hourbook.streaming.tracker import LabelMatches, OverdueEvents, ProjectHours
