"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from kpiwatch.queries.catalog import all_queries
from tests.helpers import assert_tables_equal, run_sql

QUERIES = all_queries()


def find_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), query_name.upper(), None)
    return None


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since a small query uses only a few cores."""

    def run_query(query_name, dataset_dir):
        return QUERIES[query_name](spark, dataset_dir).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    params = [item.callspec.params for item in selected_items]
    cases = [(case["name"], request.getfixturevalue(case["tables"])) for case in params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if find_reference_sql(name)])
def test_query_matches_reference_sql(results, name, tables):
    expected = run_sql(find_reference_sql(name), tables)
    assert expected.num_rows > 0
    assert_tables_equal(results[name, tables].result(), expected)
