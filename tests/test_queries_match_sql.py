"""Check each deterministic query against the reference SQL of the same name in its sibling `_sql` module."""

import importlib

import pytest

from hazecast.cli import available_queries
from tests.support.frames import assert_same_rows, run_sql

QUERIES = available_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_data(spark, small_data, name):
    assert_same_rows(
        QUERIES[name](spark, small_data), run_sql(small_data, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_large_data_plans(
    spark, odd_data, large_data_plans, name
):
    expected = run_sql(odd_data, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, odd_data), expected)
