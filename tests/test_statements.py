"""Tests that each query with a reference SQL statement matches its column names, types and rows."""

import pytest

from skyledger.queries.catalog import all_queries
from skyledger.queries.statements import all_statements
from tests.support.tables import assert_same_rows, run_sql


@pytest.mark.parametrize("name", all_statements())
def test_query_matches_reference_sql(spark, snapshot, name):
    actual = all_queries()[name](spark, snapshot).toArrow()
    expected = run_sql(snapshot, all_statements()[name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
