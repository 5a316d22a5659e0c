"""Tests that every query with a reference SQL statement matches it on typical, edge-case and empty tables."""

import pytest

from promolift.queries.catalogue import discover_queries
from promolift.queries.statements import has_statement
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import assert_matches_reference_query, get_data_dir

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, pool, tmp_path_factory):
    data_dirs = {
        "ordinary": get_data_dir("sf0.001"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def compare(tables, name):
        assert_matches_reference_query(
            QUERIES[name](spark, data_dirs[tables]), data_dirs[tables], name
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    return {
        (case["tables"], case["name"]): pool.submit(compare, **case) for case in cases
    }


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
