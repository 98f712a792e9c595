"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from stopline.cli.reports import QUERIES
from stopline.plans import (
    documents_sql,
    frames_sql,
    plates_sql,
    registry_sql,
    shapes_sql,
)
from tests.support.compare import assert_matches_sql

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (documents_sql, frames_sql, plates_sql, registry_sql, shapes_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    expected = [("all", None, 0, 0)] if name == "approx_distinct_plates" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected
