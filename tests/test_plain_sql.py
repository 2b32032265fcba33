"""Test that each query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from cupel.catalog import all_queries
from tests.support import assert_same_table, run_sql

QUERIES = all_queries()
# Each reference SQL constant is named after its query, in upper case.
STATEMENTS = {
    name.lower(): statement
    for package in ("plans", "streaming", "audits", "analytics")
    for name, statement in vars(
        importlib.import_module(f"cupel.{package}.plain_sql")
    ).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Results are small, so queries run concurrently."""
    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    data_dirs = {
        fixture_name: request.getfixturevalue(fixture_name) for _, fixture_name in cases
    }

    def run_query(query_name, fixture_name):
        return QUERIES[query_name](spark, data_dirs[fixture_name]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["given_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), STATEMENTS[name])
    assert expected.num_rows or tables == "empty_dir"
    assert_same_table(results[name, tables].result(), expected)
