"""Append-only model store, written by the retraining job and read by the sync job."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    desc,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
    unix_micros,
)

from hourbook.functions.times import from_micros
from hourbook.learning.models import LinearModels
from hourbook.scale.bounds import collect_bounded
from hourbook.sources import schemas
from hourbook.sources.inputs import Inputs
from hourbook.sources.tables import SourceTable, Table

# Enough for decades of nightly retraining.
MAX_VERSIONS = 20_000


class EmptyModelStoreError(LookupError):
    """Raised when a model is required but none has been registered."""


class ModelVersion(NamedTuple):
    """A registered model version. Versions sort from oldest to newest; on a tie, the higher id counts as newer."""

    stored_at: datetime
    model_id: int


@dataclass(frozen=True)
class ModelStore:
    """Model registry backed by three tables: versions, their weights, and the project list saved with each."""

    versions: Table | SourceTable
    features: Table | SourceTable
    projects: Table | SourceTable

    @classmethod
    def of(cls, inputs: Inputs) -> ModelStore:
        """Return a read-only store backed by the input tables."""
        return cls(inputs.model_versions, inputs.model_features, inputs.model_projects)

    @classmethod
    def at(
        cls, spark: SparkSession, directory: str, base: ModelStore | None = None
    ) -> ModelStore:
        """Return a writable store in `directory`. A new store starts empty, or with the models of `base`."""
        return cls(
            Table(
                spark,
                f"{directory}/model_versions",
                schemas.MODEL_VERSIONS,
                base and base.versions,
            ),
            Table(
                spark,
                f"{directory}/model_features",
                schemas.MODEL_FEATURES,
                base and base.features,
            ),
            Table(
                spark,
                f"{directory}/model_projects",
                schemas.MODEL_PROJECTS,
                base and base.projects,
            ),
        )

    def history(self) -> list[ModelVersion]:
        """Return all registered versions, oldest first."""
        rows = collect_bounded(self._stamps(), MAX_VERSIONS, "model versions")
        return sorted(
            ModelVersion(from_micros(stored_at), model_id)
            for stored_at, model_id in rows
        )

    def newest(self, count: int) -> list[ModelVersion]:
        """Return up to `count` versions, newest first. Unlike `history`, this is not bounded by `MAX_VERSIONS`."""
        rows = self._stamps().orderBy(desc("stored_at"), desc("model_id")).take(count)
        return [
            ModelVersion(from_micros(stored_at), model_id)
            for stored_at, model_id in rows
        ]

    def latest(self) -> ModelVersion:
        """Return the latest version, or raise `EmptyModelStoreError` if there is none."""
        versions = self.newest(1)
        if not versions:
            raise EmptyModelStoreError(
                "The model store is empty; train and register a model first."
            )
        return versions[0]

    def fetch(self, model_ids: Sequence[int]) -> LinearModels:
        """Load the models with the given ids."""
        return LinearModels.from_stored(
            self.features.read().filter(col("model_id").isin(*model_ids)), "model_id"
        )

    def fetch_for(self, df: DataFrame) -> LinearModels:
        """Load the models referenced by the `model_id` column of `df`. This triggers one scan of `df`."""
        id_rows = collect_bounded(
            df.select("model_id").dropna().distinct(), MAX_VERSIONS, "model versions"
        )
        return self.fetch([model_id for (model_id,) in id_rows])

    def predict(
        self, model_id: int, df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Score the materialized `df` with one stored model; see `LinearModels.predict`."""
        assigned_df = df.withColumn("model_id", lit(model_id).cast("bigint"))
        return (
            self.fetch([model_id])
            .narrowed_to(assigned_df)
            .predict(assigned_df, keep_cols)
        )

    def register(
        self, model: LinearModels, projects_df: DataFrame, stored_at: datetime
    ) -> ModelVersion:
        """Stage and publish one model and its project list as a new version."""
        versions = self.stage({stored_at: model}, projects_df)
        self.publish(versions)
        return versions[0]

    def stage(
        self, models: Mapping[datetime, LinearModels], projects_df: DataFrame
    ) -> list[ModelVersion]:
        """Write the weights and project lists of one or more models, keyed by timestamp, without publishing them.

        A run that fails before `publish` leaves orphaned rows that readers never query; a retry allocates new ids.
        """
        max_id = self.versions.read().agg(F.max("model_id")).first()[0] or 0
        first_id = max(time.time_ns() // 1_000, max_id + 1)
        versions = [
            ModelVersion(stored_at, model_id)
            for model_id, stored_at in enumerate(sorted(models), first_id)
        ]
        weight_dfs = (
            models[version.stored_at]
            .to_stored()
            .withColumn("model_id", lit(version.model_id))
            for version in versions
        )
        self.features.append(reduce(DataFrame.unionByName, weight_dfs))
        self.projects.append(
            projects_df.withColumn(
                "model_id", explode(lit([version.model_id for version in versions]))
            )
        )
        return versions

    def publish(self, versions: Sequence[ModelVersion]) -> None:
        """Atomically make staged models visible to readers."""
        version_structs = array(*(struct(*map(lit, version)) for version in versions))
        single_row_df = self.versions.spark.range(1, numPartitions=1)
        self.versions.append(
            single_row_df.select(inline(version_structs).alias(*ModelVersion._fields))
        )

    def _stamps(self) -> DataFrame:
        return self.versions.read().select(
            unix_micros("stored_at").alias("stored_at"), "model_id"
        )


def model_id_as_of(history: Sequence[ModelVersion], timestamp_col: str) -> Column:
    """Return the id of the latest model stored at or before `timestamp_col`, or null if there is none."""
    stored_at = lit([version.stored_at for version in history]).cast("array<timestamp>")
    model_ids = lit([version.model_id for version in history]).cast("array<bigint>")
    return get(
        model_ids,
        array_size(F.filter(stored_at, lambda ts: ts <= col(timestamp_col))) - 1,
    )


def with_latest_models(
    df: DataFrame, store: ModelStore, count: int = 1
) -> tuple[DataFrame, LinearModels]:
    """Load up to `count` of the latest models and replicate each row of `df` once per model.

    Adds the columns `model_id` and `model_age`, which is 0 for the latest model.
    """
    model_ids = [version.model_id for version in store.newest(count)]
    exploded_ids = posexplode(lit(model_ids).cast("array<bigint>")).alias(
        "model_age", "model_id"
    )
    return df.select("*", exploded_ids), store.fetch(model_ids)


def predict_with_latest(
    df: DataFrame, store: ModelStore, keep_cols: Sequence[str]
) -> DataFrame:
    """Score `df` with the latest stored model. Return no rows if the store is empty."""
    assigned_df, model = with_latest_models(df, store)
    return model.predict(assigned_df, keep_cols)
