"""The signal star schema: a signal dimension and a minute fact keyed to signal and shift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollmill.operators.joins import broadcast_if_small, point_in_interval_join
from rollmill.plans import signals as sig
from rollmill.plans.coils import open_shift_keys

MEASURES = ["max_value", "min_value", "avg_value", "record_count"]


def dim_signal(signal_master: DataFrame) -> DataFrame:
    """The signal master with a key for each device and signal."""
    key = F.md5(F.concat("device_id", F.lit("-"), "signal_id")).alias("signal_key")
    return signal_master.select(key, *signal_master.columns)


def fact_signal_minute(rollup: DataFrame, signals: DataFrame, live_shifts: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """One row per bucket of ``rollup`` and live shift that it falls in.

    A bucket outside all shifts, or of a signal that ``signals`` (``dim_signal``) lacks, stays
    with a NULL key; one in overlapping shifts counts in each.
    """
    keys = broadcast_if_small(signals.select("signal_key", *sig.PAIR).distinct())
    shifts = live_shifts.select(
        F.col("shift_id").alias("_open_shift_id"),
        F.col("shift_start_timestamp_utc").alias("_start"),
        F.col("shift_end_timestamp_utc").alias("_end"),
    )
    shifts = shifts.join(open_shift_keys(dim_shift), "_open_shift_id", "left")
    placed = point_in_interval_join(rollup, shifts, "event_time_minute", "_start", "_end")
    return placed.join(keys, sig.PAIR, "left").select(*sig.BUCKET, "signal_key", "shift_key", *MEASURES)
