"""Labelled examples: logged events with their project, and validation splits stratified by owner and label."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from hourbook.functions.times import add_hours
from hourbook.operators.events import EVENT_KEY, flatten_events
from hourbook.operators.lookback import (
    ENTRY_MARGIN_HOURS,
    TRAINING_LOOKBACK_HOURS,
    overlaps_window,
)
from hourbook.operators.matching import MATCH_KEY, logging_entries
from hourbook.scale.checkpoints import materialize
from hourbook.scale.keyed import deduplicate, split_by_keys
from hourbook.scale.ordered import OrderedGroups, agg_following, agg_preceding

EXAMPLE_KEY = [*EVENT_KEY, "entry_id"]
STRATUM_KEY = ["owner_id", "label"]
TRAIN, TEST = "train", "test"

# Minimum stratum size for holding out its latest example. The rest form the cross-validation folds.
MIN_EXAMPLES_FOR_HOLDOUT = 3
FOLD_COUNT = 3


def with_labels(
    df: DataFrame, projects: DataFrame, aliases: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `label`: the alias of project `pid`, falling back to its name. Aliases are not resolved recursively.

    Spark broadcasts both lookup tables as long as their file sizes are below the broadcast threshold.
    """
    project_names = projects.select(col("project_id").alias("pid"), "project_name")
    joined = df.join(project_names, "pid", how).join(aliases, "project_name", "left")
    return joined.select(
        *df.columns, coalesce("alias_name", "project_name").alias("label")
    )


def is_complete_event() -> Column:
    """Return whether a flattened event has all fields required for training."""
    return expr(
        "summary IS NOT NULL AND creator IS NOT NULL AND event_type IS NOT NULL AND end_tm IS NOT NULL"
    )


def filter_complete_entries(entries: DataFrame) -> DataFrame:
    """Return entries that have all fields required for training. Does not deduplicate."""
    return logging_entries(entries).filter(
        "summary IS NOT NULL AND duration IS NOT NULL AND pid IS NOT NULL"
    )


def get_complete_events(events: DataFrame) -> DataFrame:
    """Return one feature row per eligible event that has all fields required for training."""
    return deduplicate(
        flatten_events(events).filter(is_complete_event()), EVENT_KEY, events
    )


def get_entry_labels(
    entries: DataFrame, projects: DataFrame, aliases: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the match key, ID, duration, label and `extra_cols` of each complete entry with a known project."""
    labels = with_labels(
        filter_complete_entries(entries), projects, aliases
    ).dropDuplicates(["entry_id"])
    return labels.select(*MATCH_KEY, "entry_id", "duration", "label", *extra_cols)


def build_labelled_examples(
    events: DataFrame,
    entries: DataFrame,
    projects: DataFrame,
    aliases: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Join complete events to complete, labelled entries: one example per match, plus the entry's `extra_cols`."""
    return get_complete_events(events).join(
        get_entry_labels(entries, projects, aliases, *extra_cols), MATCH_KEY
    )


def _recency_order() -> list[Column]:
    return [-unix_micros("start_tm"), col("event_id"), col("entry_id")]


def with_split(examples: DataFrame) -> DataFrame:
    """Add `split`, holding out the latest example of each stratum that meets the minimum size.

    This needs only an aggregation; use `with_recency` if recency ranks are needed as well.
    """
    examples = materialize(examples)
    strata = examples.groupBy(*STRATUM_KEY).agg(
        count("*").alias("size"), F.min(struct(*_recency_order())).alias("newest")
    )
    eligible_strata = strata.filter(col("size") >= MIN_EXAMPLES_FOR_HOLDOUT)
    holdout_keys = materialize(
        eligible_strata.select("owner_id", "newest.event_id", "newest.entry_id")
    )
    candidates, remaining = split_by_keys(examples, holdout_keys)
    flagged = candidates.join(
        holdout_keys.withColumn("split", lit(TEST)), EXAMPLE_KEY, "left"
    )
    return flagged.unionByName(remaining, allowMissingColumns=True).fillna(
        {"split": TRAIN}
    )


def with_recency(examples: DataFrame) -> DataFrame:
    """Add `event_order` (0 for a stratum's latest example), `event_count` (its maximum `event_order`) and `split`."""
    running_counts = OrderedGroups.of(
        examples, STRATUM_KEY, _recency_order()
    ).with_running(
        event_order=agg_preceding(F.sum, lit(1)), older=agg_following(F.sum, lit(1))
    )
    ranked = running_counts.rows.fillna(0, ["event_order", "older"])
    max_order = col("event_order") + col("older")
    is_holdout = (col("event_order") == 0) & (max_order + 1 >= MIN_EXAMPLES_FOR_HOLDOUT)
    new_cols = {
        "event_count": max_order,
        "split": when(is_holdout, TEST).otherwise(TRAIN),
    }
    return ranked.withColumns(new_cols).drop("older")


def split_train_test(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test examples as separate DataFrames."""
    return examples.filter(col("split") == TRAIN), examples.filter(col("split") == TEST)


def with_folds(ranked: DataFrame, num_folds: int = FOLD_COUNT) -> DataFrame:
    """Add `fold` to the result of `with_recency`; it is null for test examples.

    Each stratum's training examples are split, latest first, into contiguous folds whose sizes differ by at
    most one. Earlier folds take the extra rows, as with `ntile`.
    """
    holdout_count = (col("event_count") + 1 >= MIN_EXAMPLES_FOR_HOLDOUT).cast("int")
    train_index = col("event_order") - holdout_count
    train_size = col("event_count") + 1 - holdout_count
    min_fold_size = call_function("div", train_size, lit(num_folds))
    fold_starts = (
        min_fold_size * fold + least(train_size % num_folds, lit(fold))
        for fold in range(1, num_folds)
    )
    fold = sum((train_index >= fold_start).cast("int") for fold_start in fold_starts)
    return ranked.withColumn("fold", when(col("split") == TRAIN, fold))


def in_training_window(
    run_at: Column, lookback_hours: int = TRAINING_LOOKBACK_HOURS
) -> Column:
    """Return whether an example falls in both the event and entry windows of a training run."""
    entries_from = add_hours(run_at, -lookback_hours - ENTRY_MARGIN_HOURS)
    return overlaps_window(add_hours(run_at, -lookback_hours), run_at) & (
        col("start_tm") >= entries_from
    )


def with_training_runs(
    examples: DataFrame,
    run_times: Sequence[datetime],
    lookback_hours: int = TRAINING_LOOKBACK_HOURS,
) -> DataFrame:
    """Explode each example into one row per training run (`run_at`) whose event and entry windows include it."""
    run_timestamps = lit(list(run_times)).cast("array<timestamp>")
    matching_runs = F.filter(
        run_timestamps, lambda run_at: in_training_window(run_at, lookback_hours)
    )
    return examples.withColumn("run_at", explode(matching_runs))


def compute_training_window_sizes(
    examples: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Count examples, owners and holdout examples per training run and label."""
    strata = (
        with_training_runs(examples, run_times)
        .groupBy("run_at", *STRATUM_KEY)
        .agg(count("*").alias("size"))
    )
    return strata.groupBy("run_at", "label").agg(
        F.sum("size").alias("example_count"),
        count("*").alias("owner_count"),
        count_if(col("size") >= MIN_EXAMPLES_FOR_HOLDOUT).alias("test_count"),
    )


def find_conflicting_labels(examples: DataFrame) -> DataFrame:
    """Return titles that an owner has logged under multiple labels, with the most frequent and latest label."""
    per_label = examples.groupBy("owner_id", "summary", "label").agg(
        count("*").alias("size"), F.max(struct("start_tm", "entry_id")).alias("latest")
    )
    per_title = per_label.groupBy("owner_id", "summary").agg(
        F.sum("size").alias("example_count"),
        count("*").cast("int").alias("label_count"),
        min_by("label", struct(-col("size"), "label")).alias("top_label"),
        F.max("size").alias("top_count"),
        max_by("label", "latest").alias("latest_label"),
    )
    return per_title.filter(col("label_count") > 1)
