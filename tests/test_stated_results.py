"""Every catalog query that has reference SQL must return the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scalehouse.catalog import discover_queries
from scalehouse.plain_sql import list_statement_names
from tests.comparing import assert_results_equal, run_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in list_statement_names()
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected (folder, query) case. Cases run concurrently because small queries use few cores."""

    def run_query(name, data_dir):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["folder"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, folder, name):
    assert_results_equal(
        results[folder, name].result(),
        run_reference_sql(name, request.getfixturevalue(folder)),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, folder, name
):
    assert results[folder, name].result().num_rows == 0
