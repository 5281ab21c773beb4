"""Monitoring reports for stored models: accuracy, drift and predictions that need manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    row_number,
    when,
)

from hourbook.functions.times import utc_date, utc_week
from hourbook.learning.encoding import BIAS, INPUT_KEY, TERMS, Encoder
from hourbook.learning.metrics import (
    accuracy_by,
    confusion_counts,
    fold_name,
    score_grid,
)
from hourbook.learning.store import (
    ModelStore,
    model_id_as_of,
    predict_with_latest,
    with_latest_models,
)
from hourbook.operators.events import EVENT_KEY
from hourbook.operators.examples import EXAMPLE_KEY, with_folds, with_recency
from hourbook.operators.uploads import project_targets
from hourbook.scale.checkpoints import materialize

# Round floating-point sums to this precision before ranking so that summation order cannot break ties.
_RANKING_DECIMALS = 6


def stored_model_scores(examples_df: DataFrame, store: ModelStore) -> DataFrame:
    """Compute the latest model's score grid for each fold and the holdout set."""
    # Score before assigning folds to avoid shuffling the text.
    predictions_df = predict_with_latest(
        examples_df, store, [*EXAMPLE_KEY, "label", "start_tm"]
    )
    subsets_df = with_folds(with_recency(predictions_df)).withColumn(
        "subset", coalesce(fold_name(), "split")
    )
    return score_grid(confusion_counts(subsets_df, "subset"))


def backtest(df: DataFrame, store: ModelStore) -> DataFrame:
    """Compute daily accuracy, scoring each example with the model that was current when its event started."""
    history = store.history()
    assigned_df = df.withColumns(
        {
            "model_id": model_id_as_of(history, "start_tm"),
            "work_day": utc_date("start_tm"),
        }
    )
    models = store.fetch([version.model_id for version in history])
    predictions_df = models.predict(
        assigned_df.dropna(subset="model_id"), [*EXAMPLE_KEY, "label", "work_day"]
    )
    return accuracy_by(predictions_df, "model_id", "work_day")


def margin_calibration(
    examples_df: DataFrame, store: ModelStore, bin_width: float = 0.25
) -> DataFrame:
    """Compute the latest model's accuracy per margin bin, to help choose a threshold for manual review."""
    predictions_df = predict_with_latest(examples_df, store, [*EXAMPLE_KEY, "label"])
    binned_df = predictions_df.withColumn(
        "margin_from", floor(col("margin") / bin_width) * bin_width
    )
    return accuracy_by(binned_df, "margin_from")


def prediction_changes(features_df: DataFrame, store: ModelStore) -> DataFrame:
    """Return events whose predicted project differs between the latest model and the previous one."""
    assigned_df, models = with_latest_models(features_df, store, count=2)
    event_cols = [*EVENT_KEY, "summary"]
    filters = {"old": col("model_age") == 1, "new": col("model_age") == 0}
    comparison_df = (
        models.predict(assigned_df, [*event_cols, "model_age"])
        .groupBy(*event_cols)
        .agg(
            *(
                F.max(when(cond, col("predicted_name"))).alias(f"{side}_name")
                for side, cond in filters.items()
            ),
            *(
                F.max(when(cond, col("margin"))).alias(f"{side}_margin")
                for side, cond in filters.items()
            ),
        )
    )
    return comparison_df.filter(col("old_name") != col("new_name"))


def unseen_feature_rates(features_df: DataFrame, store: ModelStore) -> DataFrame:
    """Measure drift as the latest model's out-of-vocabulary rate per UTC week and feature."""
    assigned_df, model = with_latest_models(
        features_df.withColumn("week_start", utc_week("start_tm")), store
    )
    cells = model.match_inputs(assigned_df, ["week_start"]).filter(
        col("feature") != BIAS
    )
    counts = cells.groupBy(
        "week_start", "feature", when(col("idf").isNull(), col("token")).alias("unseen")
    ).agg(F.sum("count").alias("count"))
    rates = counts.groupBy("week_start", "feature").agg(
        F.sum("count").alias("value_count"),
        F.sum(when(col("unseen").isNotNull(), col("count")).otherwise(0)).alias(
            "unseen_count"
        ),
        count("unseen").alias("distinct_unseen"),
    )
    return rates.withColumn("unseen_rate", col("unseen_count") / col("value_count"))


def explain_predictions(
    features_df: DataFrame, store: ModelStore, top_n: int = 3
) -> DataFrame:
    """Return the terms and attributes that contribute most to each event's predicted project."""
    assigned_df, model = with_latest_models(features_df, store)
    explanations_df = model.explain(materialize(assigned_df), EVENT_KEY, top_n)
    return explanations_df.select(
        *EVENT_KEY, "reason_rank", "predicted_name", *INPUT_KEY, "contribution"
    )


def review_queue(
    features_df: DataFrame, store: ModelStore, length: int = 10
) -> DataFrame:
    """Return the `length` events with the lowest prediction margin for each owner.

    Spark also applies the `row_number` limit before the shuffle, so each task emits at most `length` rows per owner.
    """
    rank_window = Window.partitionBy("owner_id").orderBy(
        F.round("margin", _RANKING_DECIMALS), desc("start_tm"), "event_id"
    )
    return (
        predict_with_latest(features_df, store, [*EVENT_KEY, "start_tm", "summary"])
        .withColumn("review_rank", row_number().over(rank_window))
        .filter(col("review_rank") <= length)
        .select(
            "owner_id",
            "review_rank",
            "event_id",
            "start_tm",
            "summary",
            "predicted_name",
            "margin",
        )
    )


def outdated_project_targets(
    features_df: DataFrame, store: ModelStore, projects_df: DataFrame
) -> DataFrame:
    """For each predicted name, report the status of its saved project and how many events depend on it."""
    usage_df = (
        predict_with_latest(features_df, store, EVENT_KEY)
        .groupBy("model_id", "predicted_name")
        .agg(
            count("*").alias("event_count"),
            count_distinct("owner_id").alias("owner_count"),
        )
    )
    status = (
        when(col("candidate_count").isNull(), "unknown")
        .when(col("candidate_count") > 1, "ambiguous")
        .when(col("project_name").isNull(), "deleted")
        .when(col("project_name") != col("predicted_name"), "renamed")
        .otherwise("current")
    )
    return (
        usage_df.join(
            project_targets(store.projects.read()),
            ["model_id", "predicted_name"],
            "left",
        )
        .join(projects_df, col("pid") == col("project_id"), "left")
        .select(
            "predicted_name",
            "pid",
            status.alias("target_status"),
            "event_count",
            "owner_count",
        )
    )


def project_keywords(train_df: DataFrame, length: int = 20) -> DataFrame:
    """Return the top `length` terms for each label, ranked by total TF-IDF weight across its examples."""
    totals_df = (
        Encoder.fit(train_df, TERMS)
        .encode(train_df, [*EXAMPLE_KEY, "label"])
        .groupBy("label", col("token").alias("term"))
        .agg(F.sum("value").alias("total_weight"), count("*").alias("example_count"))
    )
    rank_window = Window.partitionBy("label").orderBy(
        F.round("total_weight", _RANKING_DECIMALS).desc(), "term"
    )
    return (
        totals_df.withColumn("term_rank", row_number().over(rank_window))
        .filter(col("term_rank") <= length)
        .select("label", "term_rank", "term", "total_weight", "example_count")
    )
