"""Shared query helpers for loading common datasets and locating output tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourbook.operators.examples import (
    build_labelled_examples,
    split_train_test,
    with_folds,
    with_recency,
    with_split,
)
from hourbook.operators.lookback import filter_events_started_before
from hourbook.operators.matching import unlogged_events
from hourbook.scale.checkpoints import new_scratch_dir
from hourbook.sources.inputs import Inputs
from hourbook.sources.tables import Table


def get_output_table(
    spark: SparkSession, output_dir: str | None, name: str, schema: str
) -> Table:
    """Return a table under `output_dir`, defaulting to a new scratch directory on shared storage."""
    return Table(spark, f"{output_dir or new_scratch_dir(spark)}/{name}", schema)


def load_pending_events(inputs: Inputs, cutoff: datetime | None = None) -> DataFrame:
    """Load the features of unlogged events, optionally limited to those that start before `cutoff`."""
    events = inputs.calendar_events.read()
    return unlogged_events(
        filter_events_started_before(events, cutoff) if cutoff else events,
        inputs.time_entries.read(),
    )


def load_all_examples(inputs: Inputs) -> DataFrame:
    """Load the labelled examples for the full history."""
    return build_labelled_examples(
        inputs.calendar_events.read(),
        inputs.time_entries.read(),
        inputs.projects.read(),
        inputs.project_aliases.read(),
    )


def load_train_test(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Load the training and test sets."""
    return split_train_test(with_split(load_all_examples(inputs)))


def load_examples_with_folds(inputs: Inputs) -> DataFrame:
    """Load all examples with their `split` and, for training examples, their `fold`."""
    return with_folds(with_recency(load_all_examples(inputs)))
