"""Tests that the primitives for large groups match brute-force results and distribute work across partitions."""

import random
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from hourbook.scale.bounds import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    collect_bounded,
)
from hourbook.scale.checkpoints import materialize, get_shared_dir
from hourbook.scale.joins import join_points_to_intervals
from hourbook.scale.ordered import (
    OrderedGroups,
    agg_following,
    agg_preceding,
    aggregate_as_of,
    with_position,
)
from tests.support.compare import values
from tests.support.rows import at, make_df


def test_running_aggregates_span_partitions(many_slices):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, 1, 2, 2, 2, 2, i]), i, rng.choice([None, *range(9)]))
        for i in range(200)
    ]
    result = OrderedGroups.of(
        make_df(rows, "key int, no int, value int"), ["key"], ["no"]
    ).with_running(
        total=agg_preceding(F.sum, "value"),
        largest=agg_preceding(F.max, "value"),
        least_ahead=agg_following(F.min, "value"),
    )
    expected = []
    for key, i, _ in rows:
        preceding, following = (
            [v for k, _, v in frame if k == key and v is not None]
            for frame in (rows[:i], rows[i + 1 :])
        )
        expected.append(
            (
                i,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert values(result.rows, "no", "total", "largest", "least_ahead") == expected


def test_single_group_is_ranked_across_balanced_partitions(spark, many_slices):
    df = spark.range(8_000).withColumn("key", lit("hot"))
    partition_sizes = values(
        OrderedGroups.of(df, ["key"], ["id"]).sliced.groupBy("_slice").count(), "count"
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1_600
    assert (
        with_position(df, [], [-col("id")], "position")
        .filter("position + id <> 7999")
        .isEmpty()
    )


def test_aggregate_as_of_treats_equal_timestamps_as_preceding(many_slices):
    probe_rows = [(1, 5), (1, 10), (1, 10), (1, 15), (1, 30), (2, 10)]
    probe_df = make_df(
        [(*row, i) for i, row in enumerate(probe_rows)], "key int, at int, no int"
    )
    reference_df = make_df(
        [(1, 10, 1), (1, 20, 2), (3, 0, 4)], "key int, at int, value int"
    )
    actual = aggregate_as_of(
        probe_df,
        reference_df,
        ["key"],
        "at",
        so_far=agg_preceding(F.sum, "value"),
        ahead=agg_following(F.min, "value"),
    )
    expected = [
        (0, None, 1),
        (1, 1, 2),
        (2, 1, 2),
        (3, 1, 2),
        (4, 3, None),
        (5, None, None),
    ]
    assert values(actual, "no", "so_far", "ahead") == expected


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(0)
    offsets = [
        timedelta(microseconds=sign * 2**exponent)
        for exponent in range(0, 55, 2)
        for sign in (-1, 1)
    ]
    timestamps = [at("12:00") + offset for offset in offsets]
    points = [(rng.choice([1, None]), ts, i) for i, ts in enumerate(timestamps)]
    intervals = [
        (rng.choice([1, None]), rng.choice(timestamps), rng.choice(timestamps), i)
        for i in range(300)
    ]
    pairs = join_points_to_intervals(
        make_df(points, "key int, at timestamp, point int"),
        make_df(intervals, "key int, first timestamp, last timestamp, span int"),
        ["key"],
        "at",
        ("first", "last"),
    )
    expected = [
        (point_id, interval_id)
        for key, ts, point_id in points
        for interval_key, start, end, interval_id in intervals
        if key == interval_key and start <= ts <= end
    ]
    assert values(pairs, "point", "span") == expected


def test_broadcast_depends_on_measured_size(spark, configure):
    def is_broadcast(text_length):
        df = spark.range(10).select(repeat(lit("x"), text_length).alias("text"))
        return (
            "broadcast"
            in broadcast_if_small(df)._jdf.queryExecution().analyzed().toString()
        )

    configure({BROADCAST_LIMIT_SETTING: 5_000})
    assert is_broadcast(100) and not is_broadcast(1_000)


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_bounded(spark.range(3), 2, "things")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    checkpoint_dirs = []
    fake_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=fake_context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(6):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
        and df.count() == 3
    )
