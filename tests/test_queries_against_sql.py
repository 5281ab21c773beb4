"""Tests that every query with an exact SQL equivalent matches its reference SQL."""

import pytest

from hourbook.plans.catalog import catalog
from hourbook.plans.statements import has_statement
from hourbook.scale.bounds import BROADCAST_LIMIT_SETTING
from tests.support.compare import assert_same_rows, run_sql
from tests.support.running import run_queries

pytestmark = pytest.mark.parametrize(
    "name", [name for name in catalog() if has_statement(name)]
)


def get_selected_query_names(request):
    """Return the query names of the selected tests that use the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_queries(spark, sample_dir, get_selected_query_names(request))


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    """Run queries on edge-case data with large-table plans: no size-based broadcasts, and groups span partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_LIMIT_SETTING, -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return run_queries(session, awkward_dir, get_selected_query_names(request))


def assert_query_result(future, expected):
    assert len(expected) > 0
    assert_same_rows(future.result(), expected)


def test_matches_sql_on_sample_tables(sample_runs, sample_dir, name):
    assert_query_result(sample_runs[name], run_sql(sample_dir, name))


def test_matches_sql_on_edge_case_tables(awkward_runs, awkward_dir, name):
    assert_query_result(awkward_runs[name], run_sql(awkward_dir, name))
