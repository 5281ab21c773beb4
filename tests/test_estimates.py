"""Tests that sketch estimates match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rand, when

from hourbook.operators.sketches import find_frequent_titles
from hourbook.plans.examples.queries import approx_feature_widths
from hourbook.plans.reconciliation.queries import (
    approx_frequent_unlogged_titles,
    approx_logging_delays,
)
from tests.support.compare import to_records, run_sql, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_feature_widths(spark, data_dir):
    exact_counts = defaultdict(Counter)
    for cell in to_records(run_sql(data_dir, "example_cells")):
        if cell["split"] == "train":
            exact_counts[cell["feature"]][cell["token"]] += cell["times"]
    actual = values(
        approx_feature_widths(spark, data_dir),
        "feature",
        "value_count",
        "distinct_estimate",
    )
    assert [feature for feature, *_ in actual] == sorted(exact_counts)
    for feature, value_count, estimate in actual:
        assert value_count == exact_counts[feature].total()
        assert estimate == pytest.approx(len(exact_counts[feature]), rel=0.01)


def test_logging_delays(spark, data_dir):
    exact_delays = defaultdict(list)
    for pair in to_records(run_sql(data_dir, "logged_pairs")):
        if pair["end_tm"]:
            exact_delays[pair["created_with"]].append(
                int((pair["logged_at"] - pair["end_tm"]) / timedelta(seconds=1))
            )
    actual = to_records(approx_logging_delays(spark, data_dir))
    assert {row["created_with"] for row in actual} == set(exact_delays)
    for row in actual:
        delays = exact_delays[row["created_with"]]
        assert row["pair_count"] == len(delays)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays) / len(delays)
                <= percentile / 100 + 0.001
            )
            assert (
                sum(delay <= estimate for delay in delays) / len(delays)
                >= percentile / 100 - 0.001
            )


def assert_title_estimates(actual, exact_counts):
    total = exact_counts.total()
    estimates = {row["summary"]: row["event_estimate"] for row in actual}
    assert {row["total_events"] for row in actual} == {total}
    assert {
        title for title, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for title, estimate in estimates.items():
        assert (
            exact_counts[title] >= 0.001 * total
            and abs(estimate - exact_counts[title]) <= 0.00025 * total
        )


def test_frequent_unlogged_titles(spark, data_dir):
    exact_counts = Counter(
        title
        for title in values(run_sql(data_dir, "unlogged_events"), "summary")
        if title is not None
    )
    assert_title_estimates(
        to_records(approx_frequent_unlogged_titles(spark, data_dir)), exact_counts
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_id = floor(F.pow(rand(1), 4) * 2_000)
    title = when(col("id") % 3 == 0, -skewed_id).otherwise(col("id"))
    titles = spark.range(300_000).select(title.cast("string").alias("summary"))
    assert_title_estimates(
        to_records(find_frequent_titles(titles)),
        Counter(titles.toArrow()["summary"].to_pylist()),
    )
