"""Each report with reference SQL returns the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from comparison import duck, duck_rows, same_rows, spark_rows
from firelens import jobs
from firelens.operators import reference_sql

NAMES = [n for n in reference_sql.names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, tables)
    con = duck(tables)
    expected = duck_rows(con, reference_sql.load(name))
    ok, why = same_rows(spark_rows(got), expected)
    assert ok, f"{name}: {why}"
