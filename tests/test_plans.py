"""Plans stay inside the JVM and never fall back to a nested-loop join."""

import os

import pytest

from rawdata import data_dir
from rollmill.plans import mill, sensors

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]
JOBS = [
    mill.shift_attribution,
    mill.hourly_coil_production,
    mill.shift_calendar_anomalies,
    mill.coil_shift_version_asof,
    sensors.shift_signal_summary,
    sensors.coil_signal_profile,
    sensors.signal_session_bursts,
    sensors.signal_gap_detection,
    sensors.signal_lookback_refresh,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_nested_loop_or_python(spark, job):
    df = job(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in FORBIDDEN if k in plan]


def test_scan_reads_only_needed_columns(spark):
    df = sensors.signal_hourly_rollup(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "source_file" not in plan and "arrived_at" not in plan
