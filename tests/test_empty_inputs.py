"""Tests that queries return empty results instead of failing when there are no training examples."""

import pytest

from tests.support.compare import values
from tests.support.rows import event, projects, make_event_poll, write_tables
from tests.support.running import run_queries

LEARNING_QUERIES = [
    "assemble_features",
    "one_hot_categories",
    "per_owner_classifiers",
    "compare_feature_blocks",
]


@pytest.fixture(scope="module")
def nothing_logged(tmp_path_factory):
    standup = event("a", "09:00")
    tables = {
        "calendar_events": [standup],
        "event_polls": [make_event_poll(1, "10:00", standup)],
    }
    return write_tables(
        tmp_path_factory.mktemp("nothing-logged"),
        projects=projects("Delivery"),
        **tables
    )


@pytest.fixture(scope="module")
def runs(spark, nothing_logged):
    return run_queries(
        spark, nothing_logged, [*LEARNING_QUERIES, "approx_feature_widths"]
    )


@pytest.mark.parametrize("name", LEARNING_QUERIES)
def test_returns_no_rows_without_examples(runs, name):
    assert len(runs[name].result()) == 0


def test_reports_zero_width_for_every_feature_without_examples(runs):
    widths = runs["approx_feature_widths"].result()
    assert values(widths, "value_count", "distinct_estimate") == [(0, 0)] * 14
