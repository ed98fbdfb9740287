"""Jobs compared with SQL stating their results, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from candlewick.plans import sql_statements, table_jobs
from tests.helpers import bag, duck_rows

SQL = sql_statements.all_queries()
NAMES = sorted(n for n in SQL if hasattr(table_jobs, n))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    got = bag(getattr(table_jobs, name)(spark, tables).collect())
    want = bag(duck_rows(tables, SQL[name]))
    assert got == want
