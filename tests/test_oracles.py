"""Each query with reference SQL must return the same rows as DuckDB."""

import pytest

from fieldhouse.catalog import JOBS
from fieldhouse.oracles import all_sql

from .compare import assert_same, duckdb_result
from .conftest import tables_dir

SQL = all_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in SQL if n in JOBS))
def test_matches_reference_sql(spark, name, scale):
    folder = tables_dir(scale)
    assert_same(JOBS[name](spark, folder), duckdb_result(SQL[name], folder))
