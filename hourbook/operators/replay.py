"""Simulate a backlog of scheduled syncs in a single batch instead of run by run.

An owner's runs differ only in trigger time, lookback and active model. Runs with the same *run config*
(lookback and model) always produce the same outcome for an event, so only the first run that fetches it
can upload it. Only failures, which every run retries, are joined to all of their runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from hourbook.functions.times import add_hours, add_micros
from hourbook.operators.events import EVENT_KEY
from hourbook.operators.schedule import run_order
from hourbook.operators.uploads import is_uploaded
from hourbook.scale.checkpoints import materialize
from hourbook.scale.joins import join_null_safe, join_points_to_intervals
from hourbook.scale.ordered import agg_following, aggregate_as_of

_RUN_CONFIG_KEY = ["owner_id", "lookback_hours", "model_id"]
_ENTRY_MATCH_KEY = ["owner_id", "start_tm", "description"]


def join_candidate_run_configs(runs: DataFrame, pending: DataFrame) -> DataFrame:
    """Join each pending event to the run configs whose time range overlaps it.

    A config's range spans the start of its first lookback window to its last trigger time. Either the event
    becomes visible (`at`) within that range, or the range starts between `at` and the event's end.
    """
    run_configs = runs.groupBy(*_RUN_CONFIG_KEY).agg(
        F.min("fired_at").alias("earliest"), F.max("fired_at").alias("latest")
    )
    run_configs = run_configs.withColumn(
        "opens", add_hours("earliest", -col("lookback_hours"))
    )
    events = pending.select(*EVENT_KEY, "end_tm", col("visible_after").alias("at"))
    visible_in_range = join_points_to_intervals(
        events, run_configs, ["owner_id"], "at", ("opens", "latest")
    )
    range_starts_in_event = join_points_to_intervals(
        run_configs, events, ["owner_id"], "opens", ("at", "end_tm")
    )
    return visible_in_range.unionByName(
        range_starts_in_event.filter(col("at") < col("opens"))
    )


def find_first_eligible_runs(runs: DataFrame, pending: DataFrame) -> DataFrame:
    """Find the `first_run` and latest eligible trigger time (`last_moment`) per pending event and run config.

    `runs` must include `model_id`, and `pending` must include `visible_after`.
    """
    candidates = (
        join_candidate_run_configs(runs, pending)
        .withColumn(
            "last_moment", add_micros(add_hours("end_tm", col("lookback_hours")), -1)
        )
        .filter(
            (col("at") < least("latest", "last_moment"))
            & (col("earliest") <= col("last_moment"))
        )
        .select(*_RUN_CONFIG_KEY, "event_id", "at", "last_moment")
    )
    triggers = runs.groupBy(*_RUN_CONFIG_KEY, col("fired_at").alias("at")).agg(
        F.min(run_order()).alias("run")
    )
    with_first_run = aggregate_as_of(
        candidates,
        triggers,
        _RUN_CONFIG_KEY,
        "at",
        first_run=agg_following(F.min, "run"),
    )
    return with_first_run.filter(col("first_run.fired_at") <= col("last_moment")).drop(
        "at"
    )


def build_upload_attempts(
    runs: DataFrame, candidates: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return one row per upload attempt: each run that fetches an event tries it until its match key is uploaded.

    `outcomes` contains the planned upload for each event and model in `candidates`.
    """
    candidates = materialize(
        join_null_safe(candidates, outcomes, [*EVENT_KEY, "model_id"])
    )
    first_uploads = (
        candidates.filter(is_uploaded())
        .groupBy(*_ENTRY_MATCH_KEY)
        .agg(F.min("first_run").alias("upload_run"))
    )
    candidates = join_null_safe(candidates, first_uploads, _ENTRY_MATCH_KEY, "left")

    def is_pending_at(run: Column) -> Column:
        return col("upload_run").isNull() | (run <= col("upload_run"))

    uploads = candidates.filter(is_uploaded() & is_pending_at(col("first_run"))).select(
        *outcomes.columns, "first_run.*"
    )
    retry_windows = candidates.filter(~is_uploaded()).withColumns(
        {
            "first_moment": col("first_run.fired_at"),
            "last_moment": least("last_moment", "upload_run.fired_at"),
        }
    )
    failures = join_points_to_intervals(
        runs,
        retry_windows,
        _RUN_CONFIG_KEY,
        "fired_at",
        ("first_moment", "last_moment"),
    )
    return uploads.unionByName(
        failures.filter(is_pending_at(run_order())).select(*uploads.columns)
    )
