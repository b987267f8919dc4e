"""Check every query with an exact result against its DuckDB reference SQL, on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, duckdb_table
from tillworks.crosscheck import load_sql_statements
from tillworks.queries import find_queries

STATEMENTS = load_sql_statements()
QUERIES = find_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since a single query leaves most cores idle on data this small."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["shop"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["shop"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, shop):
    expected = duckdb_table(request.getfixturevalue(shop), STATEMENTS[name])
    assert_same_table(results[name, shop].result(), expected)
    assert (
        expected.num_rows > 0 or shop != "odd_shop"
    ), "the odd rows should reach every query"
