"""Compare each named query with its reference SQL statement, where one exists."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.operators.timeline import MIN_SLICE_ROWS_SETTING
from tallyhouse.plans.registry import discover_queries
from tallyhouse.plans.statements import load_statements
from tests.support import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = load_statements()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder, odd_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently. On the edge-case dataset, treat even keys with few rows as skewed."""

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    if folder == odd_dir:
        spark.conf.set(MIN_SLICE_ROWS_SETTING, "1")
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, folder, odd_dir, name):
    result = results[name].result()
    assert_matches_sql(result, folder, SQL_STATEMENTS[name])
    assert result.num_rows > 0 or folder != odd_dir
