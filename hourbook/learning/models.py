"""Linear classifiers stored as a weights table and scored by joining features to it."""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from hourbook.learning.encoding import (
    ALL_FEATURES,
    BIAS,
    INPUT_KEY,
    TERM,
    FeatureSet,
    explode_features,
)
from hourbook.learning.shards import PackedRows
from hourbook.scale.bounds import (
    broadcast_if_small,
    get_broadcast_limit,
    collect_bounded,
    fits_broadcast_limit,
)
from hourbook.scale.checkpoints import materialize

MAX_LABELS = 2_000


class Target(NamedTuple):
    """The column that a model predicts. The model's labels are that column's values cast to strings."""

    name: str = "label"
    data_type: str = "string"

    def prediction(self) -> Column:
        """Return `predicted_name` cast to the target type and aliased as `predicted_<name>`."""
        return (
            col("predicted_name").cast(self.data_type).alias(f"predicted_{self.name}")
        )


def collect_distinct_labels(df: DataFrame, labels: Column) -> list[str]:
    """Collect the distinct labels in an array column, sorted by code point. There is at most one per project."""
    distinct_df = df.select(explode(labels)).distinct()
    return sorted(
        label for (label,) in collect_bounded(distinct_df, MAX_LABELS, "labels")
    )


def _string_array(values: Sequence[str]) -> Column:
    """Build a string array literal. Passing it as JSON takes one call to Spark instead of one per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def label_index(labels: Sequence[str], label: Column) -> Column:
    """Return the zero-based index of `label` in `labels`."""
    return array_position(_string_array(labels), label).cast("int") - 1


@dataclass(frozen=True)
class LinearModels:
    """A collection of linear classifiers, identified by the `key` column.

    `weights` has one row per model and input: `key`, `feature`, `token`, `idf` and a `weights` array
    with one element per entry of `labels`. A null element is treated as 0, except in the bias row, where
    it means that the model does not have that label. During hyperparameter tuning, the array holds
    the concatenated weights of several `variants` of the model.
    """

    key: str
    labels: Sequence[str]
    weights: DataFrame
    features: FeatureSet = ALL_FEATURES
    target: Target = Target()
    variants: int = 1

    @classmethod
    def from_stored(cls, stored_df: DataFrame, key: str) -> LinearModels:
        """Load models from the model store format, where `weights` is an array of (label, weight) structs."""
        bias_df = stored_df.filter(col("feature") == BIAS).withColumn(
            "label", explode("weights.label")
        )
        configs_agg = collect_set(struct("reads", "predicts"))
        label_rows = collect_bounded(
            bias_df.groupBy("label").agg(configs_agg), MAX_LABELS, "labels"
        )
        labels = sorted(label for label, _ in label_rows)
        configs = [
            config for _, label_configs in label_rows for config in label_configs
        ]
        feature_sets = {
            FeatureSet(spec.text, tuple(spec.categories)) if spec else ALL_FEATURES
            for spec, _ in configs
        }
        targets = {Target(*spec) if spec else Target() for _, spec in configs}
        if len(targets) > 1:
            raise ValueError(
                "Models that predict different columns cannot be scored together."
            )
        # Bind the map to a lambda argument so it is built once. As a column, a filter would rebuild it for every label.
        weight_maps = array(map_from_entries("weights"))
        label_array = _string_array(labels)
        dense = transform(
            weight_maps,
            lambda by_label: transform(label_array, lambda label: by_label[label]),
        )[0]
        weights_df = stored_df.select(
            key, *INPUT_KEY, "idf", dense.cast("array<double>").alias("weights")
        )
        return cls(
            key,
            labels,
            weights_df,
            reduce(operator.or_, feature_sets or [ALL_FEATURES]),
            *targets,
        )

    def to_stored(self) -> DataFrame:
        """Convert to the format read by `from_stored`, dropping zero weights other than intercepts."""
        pairs = arrays_zip(_string_array(self.labels), "weights").cast(
            "array<struct<label: string, weight: double>>"
        )
        is_bias = col("feature") == BIAS
        sparse = F.filter(
            pairs,
            lambda pair: pair["weight"].isNotNull() & (is_bias | (pair["weight"] != 0)),
        )
        text = lit(self.features.text).cast("string")
        categories = _string_array(self.features.categories)
        feature_spec = when(
            is_bias, struct(text.alias("text"), categories.alias("categories"))
        )
        target_spec = when(
            is_bias,
            struct(*(lit(v).alias(k) for k, v in self.target._asdict().items())),
        )
        return self.weights.withColumns(
            {"weights": sparse, "reads": feature_spec, "predicts": target_spec}
        )

    def only(self, key_value: object) -> LinearModels:
        """Filter to the model with the given key."""
        return replace(self, weights=self.weights.filter(col(self.key) == key_value))

    @cached_property
    def _is_small(self) -> bool:
        # Check a lower bound from the row count first, which usually avoids decoding all weights of a large model.
        min_bytes = (
            8 * (len(self.labels) + len(self.weights.columns)) * self.weights.count()
        )
        return min_bytes <= get_broadcast_limit(
            self.weights.sparkSession
        ) and fits_broadcast_limit(self.weights)

    def narrowed_to(self, df: DataFrame) -> LinearModels:
        """Prune large models to the inputs present in a small, materialized `df`, without changing its scores.

        A semi join on those inputs scans the weights table instead of shuffling all of it.
        """
        if self._is_small or not fits_broadcast_limit(
            df.select(self.key, *self.features.columns)
        ):
            return self
        join_keys = [self.key, *INPUT_KEY]
        keys_df = materialize(
            explode_features(df, [self.key], self.features)
            .select(*join_keys)
            .distinct()
        )
        return replace(
            self,
            weights=materialize(
                self.weights.join(broadcast_if_small(keys_df), join_keys, "left_semi")
            ),
        )

    def match_inputs(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Explode `df` into features and join their model's `idf` and `weights`; both are null for unseen inputs."""
        cells = explode_features(df, [*keep_cols, self.key], self.features)
        return cells.join(
            broadcast(self.weights) if self._is_small else self.weights,
            [self.key, *INPUT_KEY],
            "left",
        )

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score each row with the model identified by its `key` column.

        Returns `keep_cols`, which must uniquely identify a row, plus `key`, `predicted_name`, its `score` and its
        `margin` over the second-best label. The last three are null if the row's model does not exist.
        """
        if packed := self.pack(df, keep_cols):
            scores_df = packed.scores(
                self.weights.withColumn("bundle", lit(0)), len(self.labels)
            )
            return self._choose(scores_df, [*keep_cols, self.key])
        return self.best_labels(
            self.match_inputs(df, keep_cols), [*keep_cols, self.key]
        ).drop("text_length")

    def pack(self, df: DataFrame, keep_cols: Sequence[str]) -> PackedRows | None:
        """Pack `df` into shards if it is large and the models are too large to broadcast; otherwise return None."""
        return (
            None
            if self._is_small
            else PackedRows.of(df, self.key, keep_cols, self.features, len(self.labels))
        )

    def best_labels(
        self, matched_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Aggregate matched features into one prediction per group; ties go to the first label."""
        return self._choose(
            self.sum_scores(matched_df, group_cols), group_cols, "text_length"
        )

    def best_labels_by_variant(
        self, scores_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Return one prediction per group and `variant` from `scores` aggregated for all variants in one pass."""
        scores_df = scores_df.withColumn(
            "variant", explode(lit(list(range(self.variants))))
        )
        scores = F.slice(
            "scores", col("variant") * len(self.labels) + 1, len(self.labels)
        )
        return self._choose(
            scores_df.withColumn("scores", scores), [*group_cols, "variant"]
        )

    def sum_scores(self, matched_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Aggregate label scores per group. Terms are summed separately from other inputs so they can be
        L2-normalized in the same pass that computes their norm, `text_length`.
        """
        # Unseen inputs contribute nothing, but keep the bias entry so rows without a model are not dropped.
        values_df = matched_df.filter(
            col("weights").isNotNull() | (col("feature") == BIAS)
        ).withColumns(
            {
                "term_value": when(col("feature") == TERM, col("count") * col("idf")),
                "other_value": when(col("feature") != TERM, 1.0),
            }
        )
        norm_expr = "sqrt(sum(term_value * term_value))"
        score_exprs = (
            f"sum(other_value * get(weights, {i}))"
            f" + coalesce(try_divide(sum(term_value * get(weights, {i})), {norm_expr}), 0)"
            for i in range(max(self.variants * len(self.labels), 1))
        )
        return values_df.groupBy(*group_cols).agg(
            expr(f"array({', '.join(score_exprs)})").alias("scores"),
            expr(norm_expr).alias("text_length"),
        )

    def _choose(
        self, scores_df: DataFrame, group_cols: Sequence[str], *extra_cols: str
    ) -> DataFrame:
        best_score = array_max("scores")
        best_idx = array_position("scores", best_score).cast("int") - 1
        return scores_df.select(
            *group_cols,
            get(_string_array(self.labels), best_idx).alias("predicted_name"),
            best_score.alias("score"),
            (best_score - get(sort_array("scores", asc=False), 1)).alias("margin"),
            *extra_cols,
        )

    def explain(self, df: DataFrame, keep_cols: Sequence[str], top_n: int) -> DataFrame:
        """Return the `top_n` inputs that contribute most to the score of each row's predicted label.

        `df` is read twice, so it should be materialized.
        """
        row_key = [*keep_cols, self.key]
        predictions_df = self.best_labels(self.match_inputs(df, keep_cols), row_key)
        matched_df = self.match_inputs(
            df.join(predictions_df, row_key),
            [*keep_cols, "predicted_name", "text_length"],
        )
        value = when(
            col("feature") == TERM, col("count") * col("idf") / col("text_length")
        ).otherwise(1.0)
        weight = get("weights", label_index(self.labels, col("predicted_name")))
        rank_window = Window.partitionBy(*row_key).orderBy(
            desc("contribution"), *INPUT_KEY
        )
        return (
            matched_df.withColumn("contribution", value * weight)
            .filter((col("feature") != BIAS) & (col("contribution") > 0))
            .withColumn("reason_rank", row_number().over(rank_window))
            .filter(col("reason_rank") <= top_n)
            .select(
                *row_key, "reason_rank", "predicted_name", *INPUT_KEY, "contribution"
            )
        )
