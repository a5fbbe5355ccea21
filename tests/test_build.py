"""The batch build: models by name, and the quality gate that can fail it."""

import os

import pytest

from rawdata import data_dir
from rollmill.operators.quality import QualityGateError
from rollmill.plans import mill


def test_checked_build_reports_every_check_and_then_fails(spark, scratch):
    build = mill.MillBuild(spark, os.path.join(data_dir(), "odd"), scratch)
    with pytest.raises(QualityGateError):
        build.checked_build()
    report = spark.read.parquet(f"{scratch}/quality_report").collect()
    assert len(report) == 26
    assert not all(r.passed for r in report)


def test_catalog_counts_what_sql_users_read(spark):
    base = os.path.join(data_dir(), "sf0.001")
    rows = {r.model: r.row_count for r in mill.mill_model_catalog(spark, base).collect()}
    assert len(rows) == 12 and all(rows.values())
    assert rows == {name: spark.sql(f"SELECT * FROM {name}").count() for name in rows}
    assert rows["stg_conversion"] == spark.read.parquet(f"{base}/r_cnvact.parquet").count()
