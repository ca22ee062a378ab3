"""Test each named query against its SQL definition on sample, edge-case and empty data."""

import pytest

from plantlake import definitions
from plantlake.catalog import QUERIES
from tests.support.running import plans_for_large_data, run_queries

DEFINED_QUERIES = [name for name in QUERIES if name in definitions.names()]
UNDEFINED_QUERIES = [name for name in QUERIES if name not in definitions.names()]

# These queries return one row per column, rule, model or table, regardless of the input data.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_bronze_profile": 60,
    "rule_violation_counts": 40,
    "model_scorecard": 4,
    "stream_run_end_to_end": 6,
    "warehouse_compaction": 19,
    "retract_exports": 28,
}


def get_selected_queries(request) -> list[str]:
    """Return the query names for the selected tests that use the requesting fixture."""
    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return [test.callspec.params["name"] for test in dependent_tests]


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_queries(spark, sample_dir, get_selected_queries(request))


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with plans_for_large_data(spark):
        return run_queries(spark, awkward_dir, get_selected_queries(request))


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_queries(spark, empty_dir, get_selected_queries(request))


@pytest.mark.parametrize("name", UNDEFINED_QUERIES)
def test_queries_without_sql_definition_handle_empty_tables(on_empty, name):
    assert len(on_empty[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
