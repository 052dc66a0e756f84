"""Every query with an SQL statement returns the same rows as DuckDB running
that SQL over the same raw tables, on clean-ish and deliberately odd data."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from tallyspark import jobs
from tallyspark.query_sql import query_sql, query_sql_files

NAMES = sorted(n for n in query_sql_files() if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql_statement(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, query_sql(name))
    assert result.columns == cols
    got = [tuple(r) for r in result.collect()]
    assert_same_rows(got, expected, f"{name}@{which}")
