"""Each job with a SQL file beside it equals that SQL run by DuckDB over the same tables."""

import decimal
import glob
import os

import duckdb
import pytest

from kinship.jobs.catalog import JOBS
from kinship.jobs.oracles import oracle_queries

# Every job that has a SQL statement of its result.
WITH_SQL = [n for n in sorted(oracle_queries()) if n in JOBS]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(small_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_equals_sql(spark, duck, small_dir, name):
    df = JOBS[name](spark, small_dir)
    rel = duck.sql(oracle_queries()[name])
    assert df.columns == rel.columns
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    exp = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert got == exp
