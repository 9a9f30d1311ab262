"""Check every query that has a SQL equivalent against DuckDB, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from strongroom.registry import get_equivalent_sql, get_named_queries
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_equivalent_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_dir):
    """Yield a future per selected comparison, run concurrently because each uses few cores."""
    data_dirs = {"sample": str(data_root / "sf0.001"), "odd": odd_dir}

    def compare(name, dataset):
        query = QUERIES_WITH_SQL[name]
        assert_matches_sql(
            query(spark, data_dirs[dataset]),
            get_equivalent_sql(query),
            data_dirs[dataset],
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name, data):
    comparisons[name, data].result()
