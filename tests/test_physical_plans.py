"""Tests that physical plans include the optimizations needed for large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from hourbook.learning.store import ModelStore, predict_with_latest
from hourbook.operators.audits import duplicate_entries
from hourbook.operators.events import EVENT_KEY, build_event_features
from hourbook.operators.matching import unlogged_events
from hourbook.operators.replay import join_candidate_run_configs
from hourbook.plans.catalog import catalog
from hourbook.scale.bounds import BROADCAST_LIMIT_SETTING
from hourbook.sources import schemas
from hourbook.sources.tables import conform_to_schema, create_empty_df
from tests.support.rows import at, entry, make_keyword_model


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def planned(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    return lambda name: get_physical_plan(catalog()[name](spark, sample_dir))


def test_lookback_filters_are_pushed_down_to_parquet_scan(planned):
    assert "GreaterThanOrEqual(event_end.date_time,2025-03-20T06)" in planned(
        "events_in_lookback"
    )
    assert "LessThan(entry_start,2025-04-17T11)" in planned("entries_in_lookback")


def test_replay_join_fanout_does_not_grow_with_model_history(spark):
    def get_max_fanout(days):
        def make_timestamp_sql(hour):
            return f"timestamp_seconds(86400 * id + 3600 * {hour})"

        calendar = spark.range(days).withColumn("owner_id", lit(1))
        runs = calendar.selectExpr(
            "owner_id",
            "8 AS lookback_hours",
            "id AS model_id",
            f"{make_timestamp_sql(14)} AS fired_at",
        )
        time_exprs = (
            f"{make_timestamp_sql(9)} AS visible_after",
            f"{make_timestamp_sql(33)} AS end_tm",
        )
        pairs = join_candidate_run_configs(
            runs.checkpoint(),
            calendar.selectExpr("owner_id", "id AS event_id", *time_exprs).checkpoint(),
        )
        joins = re.findall(r"Join .*", get_physical_plan(pairs))
        assert joins and all("_bucket" in join for join in joins)
        return pairs.groupBy("event_id").count().agg(F.max("count")).first()[0]

    assert get_max_fanout(365) == get_max_fanout(10) == 2


def test_unused_columns_are_pruned(planned):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (\S+)", planned("daily_reconciliation"))
    )
    assert "is_self" in read_schemas
    assert not re.search("email|html_link|time_zone|color_id|tags", read_schemas)


def test_scoring_with_small_model_adds_no_shuffle_or_python_udf(planned):
    plan = planned("predict_projects")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and not re.search("Python|Arrow", plan)


def test_top_n_limit_is_applied_before_shuffle(planned):
    assert re.search(r"WindowGroupLimit .* 10, Partial", planned("review_queue"))


def test_empty_relation_is_optimized_out_of_join(spark):
    df = create_empty_df(spark, "id bigint").union(spark.range(5))
    assert not re.search(
        "Union|NestedLoop",
        get_physical_plan(df.join(spark.range(3), "id", "left_anti")),
    )


@pytest.fixture
def hot_slot(spark, configure, many_slices):
    """Return events and entries with a third of the rows on one join key, and lower the skew thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            BROADCAST_LIMIT_SETTING: -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    start = lit("2025-04-16T09:00:00Z")
    df = spark.range(9_000, numPartitions=8).withColumns(
        {
            "owner_id": when(col("id") % 3 == 0, 0).otherwise(col("id")),
            **dict.fromkeys(["event_id", "entry_id", "pid"], col("id")),
            "event_start": struct(start, lit(None), lit(None)),
            "entry_start": start,
        }
    )
    return (
        conform_to_schema(df, schemas.CALENDAR_EVENTS).checkpoint(),
        conform_to_schema(df, schemas.TIME_ENTRIES).checkpoint(),
    )


def test_skewed_keys_are_split_across_tasks(hot_slot, make_inputs):
    events, entries = hot_slot
    predictions = predict_with_latest(
        build_event_features(events),
        ModelStore.of(make_inputs(**make_keyword_model())),
        EVENT_KEY,
    )
    for result in (
        unlogged_events(events, entries),
        duplicate_entries(entries),
        predictions,
    ):
        result.toArrow()
        assert "skew=true" in get_physical_plan(result)
