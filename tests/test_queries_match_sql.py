"""Test that each query matches its SQL equivalent, if it has one, and runs on empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from beatmart.catalog import all_queries
from beatmart.sql import equivalent_sql, sql_names
from tests.builders import write_folder
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_names()]
# These queries return one row per mart or column, even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "warehouse_catalog": 72,
}


def start_queries(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries in a thread pool, since each leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in tests]
    pool = ThreadPoolExecutor(6)

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def ordinary_results(request, spark, data):
    yield from start_queries(request, spark, data)


@pytest.fixture(scope="module")
def awkward_results(request, shuffling_spark, awkward_data):
    yield from start_queries(request, shuffling_spark, awkward_data)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_data):
    yield from start_queries(request, spark, empty_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(name, ordinary_results, data):
    assert_same_rows(
        ordinary_results[name].result(), run_sql(equivalent_sql(name), data)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts(
    name, awkward_results, awkward_data
):
    assert_same_rows(
        awkward_results[name].result(), run_sql(equivalent_sql(name), awkward_data)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(name, empty_results, empty_data):
    result = empty_results[name].result()
    if name in QUERIES_WITH_SQL:
        assert_same_rows(result, run_sql(equivalent_sql(name), empty_data))
    else:
        assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
