"""Experiments with alternatives to the global model. Each trains all of its variants in a single job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    when,
)

from hourbook.learning.encoding import BIAS, TERM
from hourbook.learning.models import LinearModels
from hourbook.learning.store import ModelStore
from hourbook.learning.svm import TrainingData
from hourbook.operators.examples import EXAMPLE_KEY, with_training_runs
from hourbook.scale.bounds import collect_bounded
from hourbook.scale.checkpoints import materialize
from hourbook.sources.tables import Table


def per_owner_classifiers(
    train: DataFrame, test: DataFrame, model_table: Table
) -> DataFrame:
    """Train one model per owner, save the models to `model_table`, then reload them to score `test`.

    Owners with few examples use one shard, while larger owners are split across as many shards as needed.
    """
    training_data = TrainingData.of(train, "owner_id")
    model_table.replace(training_data.fit_once().to_stored())
    models = LinearModels.from_stored(model_table.read(), "owner_id")
    owner_stats = training_data.sizes.select(
        "owner_id",
        col("example_count").alias("train_count"),
        array_size("model_labels").alias("label_count"),
    )
    predictions = models.predict(test, ["event_id", "entry_id", "label"]).join(
        owner_stats, "owner_id"
    )
    return predictions.select(
        *EXAMPLE_KEY, "label", "train_count", "label_count", "predicted_name"
    )


def compare_feature_blocks(train: DataFrame, test: DataFrame) -> DataFrame:
    """Run a feature ablation by scoring `test` with text-only, categorical-only and combined models."""
    variants = explode(lit(["text", "categories", "both"]))

    def is_in_variant(feature: Column) -> Column:
        block = when(feature == TERM, "text").otherwise("categories")
        return (feature == BIAS) | col("variant").isin(block, "both")

    models = TrainingData.of(
        train.withColumn("variant", variants), "variant", use_feature=is_in_variant
    ).fit_once()
    input_counts = models.weights.groupBy("variant").agg(
        count_if(col("feature") != BIAS).alias("input_count")
    )
    predictions = models.predict(
        test.withColumn("variant", variants), [*EXAMPLE_KEY, "label"]
    )
    # Safe to broadcast: there is only one row per variant.
    result = predictions.join(broadcast(input_counts), "variant")
    return result.select(
        "variant", *EXAMPLE_KEY, "label", "input_count", "predicted_name"
    )


def walk_forward(
    examples: DataFrame,
    projects: DataFrame,
    store: ModelStore,
    run_times: Sequence[datetime],
    end_time: datetime,
) -> DataFrame:
    """Retrain at each of `run_times`, register the model, and score the examples that start before the next run.

    The last run scores up to `end_time`. No model is trained on events that start at or after its run time.
    """
    examples = materialize(examples)
    run_array = lit(sorted(run_times))
    run_no = array_position(run_array, col("run_at"))
    training_data = TrainingData.of(
        with_training_runs(examples, run_times).withColumn("run_no", run_no), "run_no"
    )
    models = training_data.fit_once()
    train_counts = dict(
        collect_bounded(
            training_data.sizes.select("run_no", "example_count"),
            len(run_times),
            "runs",
        )
    )
    models_by_run = {
        run_at: models.only(i)
        for i, run_at in enumerate(sorted(run_times), 1)
        if i in train_counts
    }
    if models_by_run:
        store.publish(store.stage(models_by_run, projects))

    latest_run = array_max(
        F.filter(run_array, lambda run_at: run_at <= col("start_tm"))
    )
    test = (
        examples.filter(col("start_tm") < end_time)
        .withColumn("run_at", latest_run)
        .dropna(subset="run_at")
    )
    predictions = models.predict(
        test.withColumn("run_no", run_no), [*EXAMPLE_KEY, "run_at", "label"]
    )
    count_array = lit([train_counts.get(i, 0) for i in range(len(run_times) + 1)]).cast(
        "array<bigint>"
    )
    train_count = count_array[col("run_no")].alias("train_count")
    return predictions.select(
        *EXAMPLE_KEY, "run_at", train_count, "label", "predicted_name"
    )
