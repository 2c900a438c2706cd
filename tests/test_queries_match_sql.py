"""Tests that every query expressible in plain SQL matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from desklens.queries import plain_sql
from desklens.queries.index import all_queries
from tests.helpers import (
    NON_UTC_CONF,
    assert_frames_equal,
    paths_for_large_data,
    session_settings,
)

QUERIES = all_queries()

# The command tests compare full_refresh with its SQL after two interruptions and restarts.
QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in plain_sql.names() and name != "full_refresh"
]


def run_selected_queries(spark, request, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, which is several times faster than serially."""
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_results(spark, request, sample_dir):
    return run_selected_queries(spark, request, sample_dir)


@pytest.fixture(scope="module")
def messy_results(spark, request, messy_dir):
    with paths_for_large_data(spark), session_settings(spark, NON_UTC_CONF):
        return run_selected_queries(spark, request, messy_dir)


@pytest.mark.parametrize(
    "other",
    [
        {"id": ["a", "b"], "rate": [1.0, 2.00001]},
        {"id": ["a", "b"], "rate": [1.0, None]},
        {"id": ["a", "b"], "rate": [1, 2]},
        {"id": ["a", "b", "b"], "rate": [1.0, 2.0, 2.0]},
        {"id": ["b", "a"], "rate": [1.0, 2.0]},
        {"rate": [1.0, 2.0], "id": ["a", "b"]},
    ],
)
def test_assert_frames_equal_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_frames_equal(
            pa.table({"id": ["a", "b"], "rate": [1.0, 2.0]}), pa.table(other)
        )
