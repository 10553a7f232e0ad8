"""Check that each built-in query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgermill.registry import discover_queries, load_sql_statements
from tests.support import (
    MAX_CONCURRENT_QUERIES,
    assert_same_rows,
    nothing_is_small,
    run_sql,
)

QUERIES = discover_queries()
SQL_STATEMENTS = load_sql_statements()
EXACT_QUERY_NAMES = [name for name in QUERIES if name in SQL_STATEMENTS]


def start_query_checks(request, spark, data_dir):
    """Submit the queries for all selected tests that use the calling fixture to a thread pool.

    Yield a function that compares a named query's result with that of its reference SQL.
    """

    def run_query(name):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    def assert_matches_sql(name):
        assert_same_rows(
            futures.pop(name).result(), run_sql(data_dir, SQL_STATEMENTS[name])
        )

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {name: pool.submit(run_query, name) for name in query_names}
    yield assert_matches_sql
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_root):
    yield from start_query_checks(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_tables):
    yield from start_query_checks(request, spark, odd_tables)


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, odd_tables):
    with nothing_is_small(spark):
        yield from start_query_checks(request, spark, odd_tables)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_sql_on_sample_data(on_sample_tables, name):
    on_sample_tables(name)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_sql_on_edge_case_data(on_odd_tables, name):
    on_odd_tables(name)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_sql_without_broadcast_joins(without_broadcasts, name):
    without_broadcasts(name)
