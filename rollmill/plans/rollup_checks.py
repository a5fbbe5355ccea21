"""Checks of the live minute rollup, run after each ingestion.

The rollup is compared with its key, the readings it was made from, the signal master and the
hourly rollup. Every check is reported, with the number of buckets (device, signal, minute)
that violate it, before ``enforce`` fails the run; the ingested data stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollmill.operators.joins import broadcast_if_small
from rollmill.operators.quality import QualityGateError
from rollmill.plans import signals as sig

#: How far a mean may lie outside its minimum and maximum, relative to them.
ROUNDING = 1e-9


def _violations() -> dict[str, Column]:
    """What is wrong with one stored row; NULL values pass."""
    size = F.greatest(F.abs("min_value"), F.abs("max_value"), F.abs("avg_value")) * ROUNDING
    end = F.col("event_time_minute") + F.expr("INTERVAL 1 MINUTE")
    first, last = F.col("first_event_timestamp"), F.col("last_event_timestamp")
    outside = [(t < F.col("event_time_minute")) | (t >= end) for t in (first, last)]
    return {
        "null_key": F.col("device_id").isNull() | F.col("signal_id").isNull() | F.col("event_time_minute").isNull(),
        "value_order": (F.col("min_value") > F.col("avg_value") + size)
        | (F.col("avg_value") > F.col("max_value") + size)
        | (F.col("min_value") > F.col("max_value")),
        "event_range": F.coalesce(outside[0], F.lit(False)) | F.coalesce(outside[1], F.lit(False)) | (first > last),
        "no_value": F.col("max_value").isNull(),
    }


def rollup_report(rollup: DataFrame, readings: DataFrame, signal_master: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row for each check: ``check``, ``failures`` and ``passed``."""
    violations = _violations()
    stored = rollup.groupBy(*sig.BUCKET).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.coalesce("record_count", F.lit(0))).alias("least_count"),
        F.sum("record_count").alias("record_count"),
        *[F.bool_or(F.coalesce(wrong, F.lit(False))).alias(name) for name, wrong in violations.items()],
    )
    received = sig.with_minute(sig.usable(readings)).groupBy(*sig.BUCKET).agg(F.count(F.lit(1)).alias("received"))
    mapped = broadcast_if_small(signal_master.select(*sig.PAIR).distinct().withColumn("mapped", F.lit(True)))
    buckets = stored.join(received, sig.BUCKET, "full_outer").join(mapped, sig.PAIR, "left")
    is_stored = F.col("copies").isNotNull()
    counts = {
        **{name: F.col(name) for name in violations},
        "repeated_key": F.col("copies") > 1,
        "unmapped": is_stored & F.col("mapped").isNull(),
        "absent": ~is_stored,
        "incomplete": F.col("least_count") < F.col("received"),
    }
    by_bucket = buckets.agg(*[F.count_if(wrong).alias(name) for name, wrong in counts.items()])

    hour = F.date_trunc("hour", "event_time_minute").cast("timestamp_ntz").alias("hour")
    minutes = stored.groupBy(*sig.PAIR, hour).agg(F.sum("record_count").alias("recorded"))
    totals = hourly.join(minutes, [*sig.PAIR, "hour"], "left")
    differing = F.col("reading_count") != F.coalesce("recorded", F.lit(0))
    by_hour = totals.agg(F.count_if(differing).alias("hourly_total"))

    return (
        by_bucket.unpivot([], list(counts), "check", "failures")
        .unionByName(by_hour.unpivot([], ["hourly_total"], "check", "failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def enforce(report: DataFrame) -> None:
    """Fail when any check has failures, naming all that have."""
    failed = report.where("NOT passed").orderBy("check").collect()
    if failed:
        raise QualityGateError(", ".join(f"{r['check']}: {r['failures']}" for r in failed))
