"""Streaming jobs for calendar data: raw page ingestion, current event state and project predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from hourbook.functions.times import parse_timestamp
from hourbook.jobs.ingest import PageLoader
from hourbook.learning.store import ModelStore, model_id_as_of
from hourbook.operators.events import (
    EVENT_KEY,
    flatten_events,
    is_eligible,
    parse_start_time,
)
from hourbook.sources.inputs import Inputs
from hourbook.sources.pages import BAD_PAGE, LOADED, NO_ID, PAGE
from hourbook.sources.tables import KeyedTable, Table
from hourbook.streaming.job import RunningSummary, StreamJob


class PageIngest(StreamJob):
    """Ingests calendar responses as they arrive and reports load counts for every page, including empty ones."""

    def __init__(self, inputs: Inputs, output_dir: str):
        super().__init__(inputs, output_dir)
        self.loader = PageLoader.for_events(self.spark, output_dir)
        schema = "page_id bigint, owner_id bigint, fetched_at timestamp"
        self.received = Table(self.spark, f"{output_dir}/received_pages", schema)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.inputs.event_pages.stream(files_per_batch)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.loader.load(batch_df)
        self.received.append(batch_df.select(*PAGE).distinct(), batch_id)

    def result(self) -> DataFrame:
        outcomes = self.loader.outcomes().select(
            *PAGE, "outcome", is_eligible().alias("is_eligible")
        )
        is_loaded = col("outcome") == LOADED
        return (
            outcomes.unionByName(self.received.read(), allowMissingColumns=True)
            .groupBy(*PAGE)
            .agg(
                (count_if(col("outcome") == BAD_PAGE) > 0).alias("is_bad"),
                count_if(is_loaded).cast("int").alias("loaded_count"),
                count_if(col("outcome") == NO_ID).cast("int").alias("rejected_count"),
                count_if(is_loaded & col("is_eligible"))
                .cast("int")
                .alias("eligible_count"),
            )
        )


class CurrentEvents(RunningSummary):
    """Maintains the latest version of each polled event, with its first and last poll times and sighting count."""

    row_id = "sighting_id"

    def __init__(self, inputs: Inputs, output_dir: str):
        super().__init__(inputs, output_dir)
        event_schema = """
            owner_id bigint, event_id string, version struct<
                updated_tm: timestamp, polled_at: timestamp, sighting_id: bigint,
                summary: string, start_tm: timestamp, is_eligible: boolean
            >
        """
        sighting_schema = f"{event_schema}, sighting_id bigint, polled_at timestamp"
        summary_schema = f"{event_schema}, first_seen timestamp, last_seen timestamp, sighting_count bigint"
        agg_funcs = {
            "version": F.max,
            "first_seen": F.min,
            "last_seen": F.max,
            "sighting_count": F.sum,
        }
        self.seen = Table(
            self.spark,
            f"{output_dir}/seen_sightings",
            sighting_schema,
            sorted_by="polled_at",
            daily=True,
        )
        self.summary = KeyedTable(
            self.spark,
            f"{output_dir}/current_events",
            summary_schema,
            EVENT_KEY,
            agg_funcs,
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        # Versions are ordered by their first three fields; a null `updated` sorts first and counts as oldest.
        version = struct(
            parse_timestamp("updated").alias("updated_tm"),
            "polled_at",
            "sighting_id",
            "summary",
            parse_start_time().alias("start_tm"),
            is_eligible().alias("is_eligible"),
        )
        polls = self.inputs.event_polls.stream(files_per_batch)
        return polls.select(
            *EVENT_KEY, "sighting_id", "polled_at", version.alias("version")
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*EVENT_KEY).agg(
            F.max("version").alias("version"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            count("*").alias("sighting_count"),
        )

    def result(self) -> DataFrame:
        version_columns = (
            f"version.{name}"
            for name in ("sighting_id", "summary", "start_tm", "is_eligible")
        )
        return self.summary.read().select(
            *EVENT_KEY, *version_columns, "first_seen", "last_seen", "sighting_count"
        )


class PolledEventPredictions(StreamJob):
    """Scores each eligible sighting with the model that was current at poll time.

    The model store is reloaded for every batch, so a newly registered model is picked up without a restart.
    """

    def __init__(
        self, inputs: Inputs, output_dir: str, store: ModelStore | None = None
    ):
        super().__init__(inputs, output_dir)
        self.store = store or ModelStore.of(inputs)
        schema = """
            sighting_id bigint, owner_id bigint, event_id string, polled_at timestamp,
            model_id bigint, predicted_name string, score double
        """
        path = f"{output_dir}/sighting_predictions"
        self.predictions = Table(
            self.spark, path, schema, sorted_by="polled_at", daily=True
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        return flatten_events(
            self.inputs.event_polls.stream(files_per_batch), "sighting_id", "polled_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        unscored_df = self.predictions.missing(batch_df, ["sighting_id"])
        scoring_df = unscored_df.withColumn(
            "model_id", model_id_as_of(self.store.history(), "polled_at")
        )
        models = self.store.fetch_for(scoring_df).narrowed_to(scoring_df)
        predictions = models.predict(
            scoring_df.dropDuplicates(["sighting_id"]),
            ["sighting_id", *EVENT_KEY, "polled_at"],
        )
        self.predictions.append(predictions)

    def result(self) -> DataFrame:
        return self.predictions.read()
