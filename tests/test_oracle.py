"""Every job with an independent DuckDB statement returns the same rows."""

import os

import pytest

import oracle
from rawdata import data_dir

NAMES = oracle.oracle_names()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    base = os.path.join(data_dir(), folder)
    df = oracle.job(name)(spark, base)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = oracle.duckdb_rows(base, name)
    assert list(df.columns) == cols
    ok, msg = oracle.compare(rows, expected)
    assert ok, msg
