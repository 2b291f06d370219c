"""Tests that every query with a SQL spec matches the result of running that spec in DuckDB."""

import pytest

from spokeline.catalog import get_warehouse_queries
from spokeline.specs import load_sql_spec
from tests.comparison import assert_matches_sql
from tests.side_by_side import run_cases

QUERIES_WITH_SPECS = [
    query for query in get_warehouse_queries().values() if load_sql_spec(query)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_warehouse, rough_warehouse):
    def assert_matches_spec(query, tables):
        warehouse = {"small": small_warehouse, "rough": rough_warehouse}[tables]
        assert_matches_sql(query(spark, warehouse), warehouse, load_sql_spec(query))

    return run_cases(request, assert_matches_spec)


@pytest.mark.parametrize("tables", ["small", "rough"])
@pytest.mark.parametrize("query", QUERIES_WITH_SPECS)
def test_query_matches_its_specification(request, comparisons, query, tables):
    comparisons[request.node.nodeid].result()
