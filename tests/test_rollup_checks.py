"""The rollup checks find faults that the test plants, and none in a whole rollup."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollmill.operators.quality import QualityGateError
from rollmill.plans import rollup_checks
from rollmill.plans import signals as sig
from rollmill.sources.raw import SIGNALS

T0 = dt.datetime(2026, 1, 1, 5)


def test_planted_faults_are_found(spark):
    times = [T0 + dt.timedelta(minutes=m, seconds=s) for m in range(9) for s in (0, 20)]
    readings = spark.createDataFrame([("mill-1", "force", t, float(i), 1, "f", t) for i, t in enumerate(times)], SIGNALS)
    master = spark.createDataFrame([("mill-1", "force")], "device_id string, signal_id string")
    hourly = sig.hourly_rollup(readings)
    rollup = sig.rollup_1min_extended(readings, T0)

    def failures(stored):
        report = rollup_checks.rollup_report(stored, readings, master, hourly)
        return report, {r["check"]: r.failures for r in report.collect() if not r.passed}

    report, found = failures(rollup)
    assert found == {} and report.count() == 9
    rollup_checks.enforce(report)

    minute = F.minute("event_time_minute")
    faulty = rollup.where(minute != 0).withColumns(
        {
            "max_value": F.when(minute == 1, None).otherwise(F.col("max_value")),
            "avg_value": F.when(minute == 2, -1.0).otherwise(F.col("avg_value")),
            "last_event_timestamp": F.when(minute == 3, F.lit(T0).cast("timestamp_ntz")).otherwise(F.col("last_event_timestamp")),
            "record_count": F.when(minute == 4, 1).otherwise(F.col("record_count")),
            "signal_id": F.when(minute == 5, "FORCE").when(minute == 6, None).otherwise(F.col("signal_id")),
        }
    )
    report, found = failures(faulty.union(faulty.where(minute == 7)))
    assert found == {
        "no_value": 1, "value_order": 1, "event_range": 1, "incomplete": 1, "repeated_key": 1, "null_key": 1,
        "unmapped": 2, "absent": 3, "hourly_total": 1,
    }
    with pytest.raises(QualityGateError, match="absent: 3, event_range: 1"):
        rollup_checks.enforce(report)
