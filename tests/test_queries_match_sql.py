"""Test that every query with a SQL equivalent returns the same rows as its reference SQL."""

from __future__ import annotations

import pytest

from siteseer.plans import get_query_catalog, get_sql_statement
from tests.support import assert_same_rows, block_rows, run_sql

QUERIES = {
    name: query
    for name, query in get_query_catalog().items()
    if get_sql_statement(name)
}


def check(spark, name, input_dir):
    expected = run_sql(get_sql_statement(name), input_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, str(input_dir)).toArrow(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_tables(spark, data_dir, name):
    check(spark, name, data_dir / "sf0.01")


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_cases_with_split_series(spark, odd_dir, name):
    with block_rows(spark, 16):
        check(spark, name, odd_dir)
