"""Pack rows into bounded-size shards, storing each distinct input (feature, token) once per shard."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    col,
    count,
    expr,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_type

from hourbook.learning import shard_solver
from hourbook.learning.encoding import INPUT_KEY, FeatureSet, with_sparse_features
from hourbook.learning.shard_solver import (
    compact_cells,
    map_shards,
    pack_shard,
    score_shard,
)
from hourbook.scale.bounds import broadcast_if_small, get_shuffle_partitions
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe

# Large shards have similar distributions, so the solver converges quickly. With many labels they shrink to fit in memory.
SHARD_ROWS = 50_000
SHARD_DUALS = 1_000_000
# An owner's rows are co-located as long as they fill at most this fraction of a shard.
OWNER_SHARE = 0.02
# Minimum average rows per model for packing to pay off when scoring.
MIN_PACKED_ROWS = 10_000

# Pickle the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(shard_solver)


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning scheme for `shard_count` shards across all models, where `model` lists the model key columns."""

    model: Sequence[str]
    shard_count: int

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition each model's shards into consecutive partitions, avoiding skew from hash collisions."""
        # Each model starts at an arbitrary offset, so use extra partitions to reduce overlap between models.
        num_partitions = min(
            max(4 * self.shard_count - 3, 1),
            4 * get_shuffle_partitions(df.sparkSession),
        )
        partition_id = expr(
            f"int(pmod(bigint(hash({', '.join(self.model)})) + shard, {num_partitions}))"
        )
        return df.withColumn("place", partition_id).repartitionById(
            num_partitions, "place"
        )

    def group(self, partitioned_df: DataFrame) -> GroupedData:
        return partitioned_df.groupBy("place", *self.model, "shard")

    def by_shard(self, df: DataFrame) -> GroupedData:
        return self.group(self.place(df))

    def line_up(self, df: DataFrame) -> DataFrame:
        """Repartition and sort `df` so that each shard's rows are contiguous."""
        return self.place(df).sortWithinPartitions(*self.model, "shard")

    def apply(
        self,
        sorted_df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
        preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    ) -> DataFrame:
        """Apply `func` to each shard. Unlike a grouped map, this lets many small shards share one Arrow batch."""
        key_cols = [*self.model, "shard"]
        return sorted_df.mapInArrow(
            lambda batches: map_shards(map(preprocess, batches), key_cols, func), schema
        )

    def deliver(
        self, partitioned_df: DataFrame, other_df: DataFrame
    ) -> PandasCogroupedOps:
        """Cogroup each shard with its rows in `other_df`. Re-aliasing the columns avoids self-join ambiguity."""
        return self.group(partitioned_df).cogroup(
            self.by_shard(other_df.toDF(*other_df.columns))
        )


def required_shard_count(
    row_count_col: str, label_count: int, shard_rows: int = SHARD_ROWS
) -> Column:
    """Return the number of shards a model needs for the row count in `row_count_col`."""
    return ceil(
        col(row_count_col) / min(shard_rows, SHARD_DUALS // max(label_count, 1))
    )


def assign_shards(
    df: DataFrame, key: str, label_count: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Assign each row to one of its model's `shard_count` shards, using its `shuffled` hash and `_circle` group key.

    Rows in a group, such as one owner's meetings, share titles and guests, so co-locating them means few inputs are
    duplicated across shards. Large groups are salted across as many shards as they need.
    """
    max_colocated_rows = max(
        min(shard_rows, SHARD_DUALS // max(label_count, 1)) * OWNER_SHARE, 1
    )
    spans_df = df.groupBy(key, "_circle").agg(
        ceil(count("*") / max_colocated_rows).alias("_span")
    )
    joined_df = join_null_safe(
        df,
        broadcast_if_small(materialize(spans_df.where("_span > 1"))),
        [key, "_circle"],
        "left",
    )
    salted_hash = "hash(_circle) + pmod(shuffled, coalesce(_span, 1))"
    return joined_df.withColumn(
        "shard",
        expr(
            f"int(pmod(if(_span >= shard_count, shuffled, {salted_hash}), shard_count))"
        ),
    )


def pack(
    sharded_df: DataFrame,
    layout: ShardLayout,
    features: FeatureSet,
    constant_cols: Sequence[str] = (),
    feature_filter: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Materialize one row per shard with its `constant_cols`, each row's `kept` value, its cells and its inputs."""
    encoded_df = with_sparse_features(layout.line_up(sharded_df), features)
    header_cols = [*layout.model, "shard", *constant_cols]
    if feature_filter:
        encoded_df = encoded_df.withColumn(
            "cells", F.filter("cells", lambda cell: feature_filter(cell["feature"]))
        )
    payload_type = sharded_df.schema.toNullable()["kept"].dataType
    schema = f"""
        {sharded_df.select(*header_cols).schema.toNullable().toDDL()}, kept array<{payload_type.simpleString()}>, cells binary,
        features array<string>, tokens array<string>, doc_freqs array<int>
    """
    projected_df = encoded_df.select(*header_cols, "shuffled", "kept", "cells")
    arrow_type = to_arrow_type(payload_type)
    return materialize(
        layout.apply(
            projected_df,
            lambda table: pack_shard(table, header_cols, arrow_type),
            schema,
            compact_cells,
        )
    )


def explode_shard_inputs(shards_df: DataFrame, key: str) -> DataFrame:
    """Return one row per shard and input, with the shard-local index `input_no` and document frequency `own_freq`."""
    exploded_inputs = posexplode(arrays_zip("features", "tokens", "doc_freqs")).alias(
        "input_no", "input"
    )
    inputs_df = shards_df.select(key, "shard", exploded_inputs).select(
        key, "shard", "input_no", "input.*"
    )
    return inputs_df.toDF(key, "shard", "input_no", *INPUT_KEY, "own_freq")


def replicate_per_bundle(df: DataFrame, bundle_count: int) -> DataFrame:
    """Replicate each row once per hyperparameter `bundle`."""
    return df.selectExpr("*", f"explode(sequence(0, {bundle_count - 1})) AS bundle")


@dataclass(frozen=True)
class PackedRows:
    """Rows packed for batch scoring with large models. Weights are shuffled once per shard and input, not per cell."""

    key: str
    shards: DataFrame
    shard_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        keep_cols: Sequence[str],
        features: FeatureSet,
        label_count: int,
    ) -> PackedRows | None:
        """Pack `df`, retaining `keep_cols`. Return None if there are no labels or too few rows per model to benefit."""
        sizes_df = materialize(
            df.groupBy(key)
            .count()
            .withColumn("shard_count", required_shard_count("count", label_count))
        )
        mean_size, shard_count = sizes_df.agg(
            avg("count"), F.sum("shard_count")
        ).first()
        if not label_count or (mean_size or 0) < MIN_PACKED_ROWS:
            return None
        row_hash = xxhash64(*keep_cols)
        group_key = col("owner_id") if "owner_id" in df.columns else row_hash
        extra_cols = (
            struct(*keep_cols).alias("kept"),
            row_hash.alias("shuffled"),
            group_key.alias("_circle"),
        )
        projected_df = df.select(*dict.fromkeys([key, *features.columns]), *extra_cols)
        sharded_df = assign_shards(
            join_null_safe(projected_df, broadcast_if_small(sizes_df), [key]),
            key,
            label_count,
        )
        return cls(
            key,
            pack(sharded_df, ShardLayout([key], shard_count), features),
            shard_count,
        )

    def scores(
        self, weights: DataFrame, width: int, bundle_count: int = 1
    ) -> DataFrame:
        """Return each row's retained columns, model key and `scores` per `bundle`, using `weights` of length `width`."""
        model_cols = [self.key, "bundle"]
        schema = self.shards.schema
        layout = ShardLayout(model_cols, self.shard_count * bundle_count)
        inputs_df = explode_shard_inputs(self.shards, self.key)
        # Force a sort-merge join: Spark estimates the inputs' size from the few packed rows and might broadcast them.
        matched_df = (
            inputs_df.hint("merge")
            .join(weights, [self.key, *INPUT_KEY])
            .dropna(subset="weights")
        )
        shards_df = layout.place(
            replicate_per_bundle(
                self.shards.select(self.key, "shard", "kept", "cells"), bundle_count
            )
        )
        cogrouped = layout.deliver(
            shards_df,
            matched_df.select(*model_cols, "shard", "input_no", "idf", "weights"),
        )
        key_type = schema[self.key].dataType
        payload_type = schema["kept"].dataType.elementType
        output_schema = f"{self.key} {key_type.simpleString()}, bundle int, kept {payload_type.simpleString()}, scores array<double>"
        arrow_type = to_arrow_type(payload_type)
        scored_df = cogrouped.applyInArrow(
            lambda shard, inputs: score_shard(
                shard, inputs, model_cols, width, arrow_type
            ),
            output_schema,
        )
        return scored_df.select("kept.*", *model_cols, "scores")
