"""Encode events as sparse features: TF-IDF for text and one-hot encoding for categorical columns.

An *input* is a (`feature`, `token`) pair identifying a text term, a categorical value or the constant
bias. A *cell* is a sparse matrix entry holding the count of one input in one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    lit,
    log,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from hourbook.functions.text import tokenize
from hourbook.operators.events import ATTENDEE_COLUMNS
from hourbook.scale.bounds import broadcast_if_small, collect_bounded
from hourbook.scale.checkpoints import materialize
from hourbook.scale.ordered import with_position

INPUT_KEY = ["feature", "token"]
BIAS, TERM = "bias", "term"

# The categorical columns, in the order of their one-hot blocks.
CATEGORICAL_FEATURES = (
    "creator",
    "summary",
    "event_type",
    "color_id",
    "description",
    *ATTENDEE_COLUMNS,
    "attendee_list",
    "event_text",
    "start_hour",
)


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns: an optional text column and the categorical columns."""

    text: str | None = "event_text"
    categories: tuple[str, ...] = CATEGORICAL_FEATURES

    @property
    def columns(self) -> list[str]:
        """The distinct feature column names."""
        return [name for name in dict.fromkeys((self.text, *self.categories)) if name]

    def __or__(self, other: FeatureSet) -> FeatureSet:
        """Return the union of both feature sets."""
        if self.text and other.text and self.text != other.text:
            raise ValueError(
                "Models that read different text columns cannot be scored together."
            )
        return FeatureSet(
            self.text or other.text,
            tuple(dict.fromkeys(self.categories + other.categories)),
        )


ALL_FEATURES = FeatureSet()
TERMS = FeatureSet(categories=())
CATEGORIES = FeatureSet(text=None)


def with_sparse_features(
    df: DataFrame, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Add `cells`, an array of (`feature`, `token`, `count`) structs. A null category has a null token.

    Term counts are computed by run-length encoding each row's sorted tokens, which avoids a shuffle.
    """

    def build_cell_sql(feature: str, token: str, count: str = "1") -> str:
        return (
            f"named_struct('feature', '{feature}', 'token', {token}, 'count', {count})"
        )

    fixed_cells = [
        build_cell_sql(BIAS, "''"),
        *(
            build_cell_sql(name, f"CAST({name} AS string)")
            for name in features.categories
        ),
    ]
    cells_sql = f"array({', '.join(fixed_cells)})"
    if features.text:
        run_ends_sql = "array_remove(transform(_tokens, (token, i) -> if(token <=> get(_tokens, i + 1), -1, i)), -1)"
        df = df.withColumn("_tokens", sort_array(tokenize(features.text))).withColumn(
            "_ends", expr(run_ends_sql)
        )
        term_sql = build_cell_sql(
            TERM, "_tokens[last]", "last - coalesce(get(_ends, run - 1), -1)"
        )
        cells_sql = f"concat({cells_sql}, transform(_ends, (last, run) -> {term_sql}))"
    return df.withColumn("cells", expr(cells_sql)).drop("_tokens", "_ends")


def explode_features(
    df: DataFrame, keep_cols: Sequence[str], features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Explode sparse features into rows of `keep_cols`, `feature`, `token` and `count`, dropping null tokens."""
    # A plain `inline` would make Spark compute the array a second time, to filter out empty ones.
    return (
        with_sparse_features(df, features)
        .select(*keep_cols, inline_outer("cells"))
        .filter(col("token").isNotNull())
    )


def input_idf(doc_count: Column) -> Column:
    """Compute a term's inverse document frequency from its `doc_freq`. Return 1 for any other input.

    The IDF is smoothed and shifted, so a term that appears in every document still has weight 1.
    """
    return when(
        col("feature") == TERM, log((1 + doc_count) / (1 + col("doc_freq"))) + 1
    ).otherwise(1.0)


@dataclass(frozen=True)
class Encoder:
    """Feature encoder. `inputs` is the uncapped training vocabulary, with `doc_freq`, `total_count` and `idf`."""

    features: FeatureSet
    inputs: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, features: FeatureSet = ALL_FEATURES) -> Encoder:
        """Fit the vocabulary in one pass over `train`, using the bias input's document frequency as the row count."""
        input_counts = materialize(
            explode_features(train, [], features)
            .groupBy(*INPUT_KEY)
            .agg(F.count("*").alias("doc_freq"), F.sum("count").alias("total_count"))
        )
        doc_count = (
            input_counts.filter(col("feature") == BIAS).select("doc_freq").scalar()
        )
        return cls(
            features,
            input_counts.filter(col("feature") != BIAS).withColumn(
                "idf", input_idf(doc_count)
            ),
        )

    def numbered(self) -> Encoder:
        """Index the inputs from 0 in code point order: `position` within each feature, and a global `index`.

        The terms come first, then one block per categorical feature.
        """
        ranked_inputs = with_position(self.inputs, ["feature"], ["token"], "position")
        block_names = lit(list(self.block_sizes))
        block_offsets = lit([0, *accumulate(self.block_sizes.values())]).cast(
            "array<bigint>"
        )
        block_offset = element_at(
            block_offsets, array_position(block_names, col("feature")).cast("int")
        )
        return replace(
            self,
            inputs=materialize(
                ranked_inputs.withColumn("index", block_offset + col("position"))
            ),
        )

    @cached_property
    def block_sizes(self) -> dict[str, int]:
        """The vocabulary size of each feature, in block order."""
        block_names = [TERM, *self.features.categories]
        sizes = dict(
            collect_bounded(
                self.inputs.groupBy("feature").count(), len(block_names), "features"
            )
        )
        return {name: sizes.get(name, 0) for name in block_names}

    def encode(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return each row's in-vocabulary inputs with `count` and `value`. `keep_cols` must uniquely identify a row.

        Categorical inputs have value 1. Term values are TF-IDF weights, L2-normalized per row.
        """
        text_col = self.features.text
        categorical_cols = self.features.categories
        if text_col and categorical_cols:
            # Encode separately: terms stay broadcastable at far larger scale, and categories need no normalization.
            df = materialize(
                df.select(*dict.fromkeys([*keep_cols, *self.features.columns]))
            )
            is_term = col("feature") == TERM
            term_encoder = Encoder(
                FeatureSet(text_col, ()), self.inputs.filter(is_term)
            )
            category_encoder = Encoder(
                FeatureSet(None, categorical_cols), self.inputs.filter(~is_term)
            )
            return term_encoder.encode(df, keep_cols).unionByName(
                category_encoder.encode(df, keep_cols)
            )
        tfidf = col("count") * col("idf")
        l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*keep_cols)))
        return self._matched(df, keep_cols, "inner").withColumn(
            "value", tfidf / l2_norm if text_col else lit(1.0)
        )

    def slots(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return each row's sorted input indices as `slots` and the vector size as `width`. Requires `numbered()`."""
        return (
            self._matched(df, keep_cols, "left")
            .groupBy(*keep_cols)
            .agg(sort_array(collect_list("index")).alias("slots"))
            .withColumn("width", lit(sum(self.block_sizes.values())).cast("bigint"))
        )

    def _matched(self, df: DataFrame, keep_cols: Sequence[str], how: str) -> DataFrame:
        return explode_features(df, keep_cols, self.features).join(
            broadcast_if_small(self.inputs), INPUT_KEY, how
        )


def estimate_feature_widths(train: DataFrame) -> DataFrame:
    """Return each feature's exact value count and HyperLogLog cardinality estimate (0.4% typical error)."""
    cells = explode_features(train, []).filter(col("feature") != BIAS)
    # Values are hashed first because the sketch would skip the empty string.
    hashed_values = cells.select("feature", "count", xxhash64("token").alias("hash"))
    zero_counts = train.sparkSession.range(1).select(
        explode(lit([TERM, *CATEGORICAL_FEATURES])).alias("feature"),
        lit(0).alias("count"),
    )
    return (
        hashed_values.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.sum("count").alias("value_count"),
            hll_sketch_estimate(hll_sketch_agg("hash", 16)).alias("distinct_estimate"),
        )
    )
