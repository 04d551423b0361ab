"""Every query with reference SQL returns the same rows as that SQL run by
DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from venuelens import jobs
from venuelens.plans.sql import reference_queries

REFERENCE = reference_queries()


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, scale, name):
    tables = data_dir(scale)
    df = getattr(jobs, name)(spark, tables)
    columns, expected = duckdb_rows(tables, REFERENCE[name])
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected)
