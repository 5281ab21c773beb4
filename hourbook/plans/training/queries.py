"""Queries that train the project classifier. Their results depend on a solver, so they have no reference SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from hourbook.learning import experiments
from hourbook.learning.encoding import INPUT_KEY
from hourbook.learning.models import Target
from hourbook.learning.store import ModelStore, predict_with_latest
from hourbook.operators.examples import EXAMPLE_KEY, split_train_test, with_labels
from hourbook.operators.lookback import TRAINING_LOOKBACK_HOURS
from hourbook.plans import AS_OF
from hourbook.plans.shared import (
    load_all_examples,
    load_examples_with_folds,
    get_output_table,
    load_train_test,
)
from hourbook.scale.checkpoints import materialize, new_scratch_dir
from hourbook.sources import schemas
from hourbook.sources.inputs import Inputs
from hourbook.sources.tables import conform_to_schema, create_empty_df

_RETRAIN_RESULT_SCHEMA = """
    owner_id bigint, event_id string, entry_id bigint, summary string, label string, split string,
    holdout_prediction string, final_prediction string
"""


def _load_train_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, _ = split_train_test(load_examples_with_folds(Inputs(spark, data_dir)))
    return materialize(train_df)


def per_owner_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and store a separate classifier per owner, and score that owner's held-out examples."""
    owner_models = get_output_table(
        spark, output_dir, "owner_models", f"owner_id bigint, {schemas.MODEL_INPUT}"
    )
    return experiments.per_owner_classifiers(
        *load_train_test(Inputs(spark, data_dir)), owner_models
    )


def compare_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions using text features only, categorical features only, and both."""
    return experiments.compare_feature_blocks(*load_train_test(Inputs(spark, data_dir)))
