"""Queries that apply the stored models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourbook.learning import monitoring
from hourbook.learning.corrections import correction_rates
from hourbook.learning.store import ModelStore, predict_with_latest
from hourbook.operators.events import EVENT_KEY, build_event_features
from hourbook.operators.examples import EXAMPLE_KEY
from hourbook.plans import AS_OF
from hourbook.plans.shared import load_all_examples, load_pending_events
from hourbook.sources.inputs import Inputs


def predict_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a project for every accepted event using the latest model."""
    inputs = Inputs(spark, data_dir)
    return predict_with_latest(
        build_event_features(inputs.calendar_events.read()),
        ModelStore.of(inputs),
        EVENT_KEY,
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's accuracy, recall, precision, F1, kappa and MCC on each fold and the holdout set."""
    inputs = Inputs(spark, data_dir)
    return monitoring.stored_model_scores(
        load_all_examples(inputs), ModelStore.of(inputs)
    )


def stored_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored models, reporting daily accuracy as they age and are replaced."""
    inputs = Inputs(spark, data_dir)
    return monitoring.backtest(load_all_examples(inputs), ModelStore.of(inputs))


def margin_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's accuracy by margin, to help select predictions for manual review."""
    inputs = Inputs(spark, data_dir)
    return monitoring.margin_calibration(
        load_all_examples(inputs), ModelStore.of(inputs)
    )


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events whose predicted project changed with the latest model release."""
    inputs = Inputs(spark, data_dir)
    return monitoring.prediction_changes(
        build_event_features(inputs.calendar_events.read()), ModelStore.of(inputs)
    )


def unseen_feature_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's weekly out-of-vocabulary rate for terms and categorical values."""
    inputs = Inputs(spark, data_dir)
    return monitoring.unseen_feature_rates(
        build_event_features(inputs.calendar_events.read()), ModelStore.of(inputs)
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contribute most to each pending event's predicted project."""
    inputs = Inputs(spark, data_dir)
    return monitoring.explain_predictions(
        load_pending_events(inputs), ModelStore.of(inputs)
    )


def review_queue(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each owner's ten pending events with the lowest prediction confidence."""
    inputs = Inputs(spark, data_dir)
    return monitoring.review_queue(
        load_pending_events(inputs, as_of), ModelStore.of(inputs)
    )


def outdated_project_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending events whose predicted project is unknown, ambiguous, deleted or renamed."""
    inputs = Inputs(spark, data_dir)
    return monitoring.outdated_project_targets(
        load_pending_events(inputs), ModelStore.of(inputs), inputs.projects.read()
    )
