"""Check each Spark query against its DuckDB reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from downrange.plans import named_queries
from downrange.plans.sql import has_statement
from downrange.session import session_settings
from tests.support import CLUSTER_LIKE_SETTINGS, assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in named_queries().items() if has_statement(name)
}
SPARK_CONF_BY_DATASET = {
    "odd_dir": CLUSTER_LIKE_SETTINGS,
    "sample_dir": {},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates on small tables."""
    data_dirs = {
        dataset: request.getfixturevalue(dataset) for dataset in SPARK_CONF_BY_DATASET
    }

    def run_query(name: str, tables: str):
        session = spark.newSession()
        with session_settings(session, SPARK_CONF_BY_DATASET[tables]):
            return QUERIES[name](session, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(name, request.getfixturevalue(tables))
    assert expected.num_rows > 0 or tables == "empty_dir"
    assert_same_rows(results[name, tables].result(), expected)
