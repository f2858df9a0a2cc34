"""Every job with reference SQL returns exactly what the SQL states."""

import duckdb
import pytest

from table_rows import sorted_rows
from orderlens import jobs
from orderlens.reference_sql import reference_sql, reference_sql_files

TABLES = ("order_rows", "raw_order_rows", "state_lookup", "report_requests")
NAMES = sorted(n for n in reference_sql_files() if hasattr(jobs, n))


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


# SQL for a result that is not a job of its own; compared in test_io.py.
CHECKED_ELSEWHERE = {"quarantine_clean_lines"}


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    df = getattr(jobs, name)(spark, path)
    rel = con.sql(reference_sql(name))
    assert df.columns == rel.columns
    assert sorted_rows(df.collect()) == sorted_rows(rel.fetchall())
