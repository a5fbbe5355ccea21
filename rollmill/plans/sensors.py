"""The sensor jobs, each a function of ``(spark, input_dir)``.

The jobs replay whole histories, so their rollup tables are Parquet folders
partitioned by the UTC date of the bucket's minute. ``keyed_upsert`` rewrites
only the dates an update touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rollmill.operators import sinks
from rollmill.plans import batches
from rollmill.plans import signals as sig
from rollmill.plans.staging import latest_extract
from rollmill.session import new_work_dir, prepare
from rollmill.sources.raw import read_raw
from rollmill.streaming import rollups as stream_ops

# Run time stamped on rows by jobs that are not given one.
DEFAULT_RUN_TS = dt.datetime(2026, 4, 15)
# Consecutive ingestion batches (arrival minutes) replayed per upsert run.
REPLAY_RUN_MINUTES = 7 * 1440


def _signals(spark: SparkSession, input_dir: str) -> DataFrame:
    prepare(spark)
    return read_raw(spark, input_dir, "signals")


def upsert_rollup(spark: SparkSession, table: str, updates: DataFrame, work_dir: str) -> DataFrame:
    """Upsert rollup rows by bucket; returns the stored table without its partition column."""
    partition = sig.HISTORY_PARTITION
    updates = sig.with_rollup_partition(updates, partition)
    return sinks.keyed_upsert(spark, table, updates, sig.BUCKET, [partition], work_dir).drop(partition)


def signal_rollup_statement(spark: SparkSession, input_dir: str, warehouse: str | None = None) -> DataFrame:
    """Full refresh of the minute rollup from all readings, upserted by bucket."""
    readings = _signals(spark, input_dir)
    wh = warehouse or new_work_dir(spark, "signal-rollup")
    return upsert_rollup(spark, f"{wh}/stg_signal_1min", sig.rollup_1min(readings), wh)


def signal_affected_minutes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Buckets each ingestion batch touches, with reading counts."""
    return sig.affected_minutes(_signals(spark, input_dir))


def signal_batch_upsert(
    spark: SparkSession,
    input_dir: str,
    warehouse: str | None = None,
    run_minutes: int = REPLAY_RUN_MINUTES,
) -> DataFrame:
    """Incremental rollup replayed over the history in increasing batch order.

    Each run takes a range of consecutive batches, recomputes the buckets
    they touch over all readings up to the range's last batch and upserts
    them. Taking one batch per run gives the same table; grouping consecutive
    batches only saves scheduling overhead when replaying history.
    """
    readings = _signals(spark, input_dir)
    wh = warehouse or new_work_dir(spark, "signal-batch-upsert")
    # A replay into an existing warehouse receives the history anew.
    store, table = new_work_dir(spark, "received-readings"), f"{wh}/stg_signal_1min"
    batches.receive(readings, store, sig.HISTORY_PARTITION)
    for first, last in batches.runs(spark, store, run_minutes):
        batches.refresh(spark, store, table, first, last, wh, sig.HISTORY_PARTITION)
    if not sinks.path_exists(spark, table):
        return sig.rollup_1min(readings.limit(0))
    stored = sig.with_rollup_partition(sig.rollup_1min(readings), sig.HISTORY_PARTITION).schema
    return sinks.read_table(spark, table, stored).drop(sig.HISTORY_PARTITION)


def signal_minute_stats(spark: SparkSession, input_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The extended minute rollup over all readings."""
    return sig.rollup_1min_extended(_signals(spark, input_dir), run_ts)


def signal_lookback_refresh(spark: SparkSession, input_dir: str, warehouse: str | None = None) -> DataFrame:
    """The rollup left by the every-minute lookback refresh over the history.

    Written to a rollup table by bucket. The single scheduled run is
    ``signals.lookback_refresh_run``; its whole schedule reduces to one
    aggregation (see ``signals.lookback_schedule_result``).
    """
    readings = _signals(spark, input_dir)
    wh = warehouse or new_work_dir(spark, "signal-lookback")
    return upsert_rollup(spark, f"{wh}/signal_1min_extended", sig.lookback_schedule_result(readings), wh)


def signal_hourly_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hourly rollup per device and signal."""
    return sig.hourly_rollup(_signals(spark, input_dir))


def signal_daily_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Minutes with usable readings per signal and day."""
    return sig.daily_completeness(_signals(spark, input_dir))


def signal_gap_detection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silent periods over five minutes per signal."""
    return sig.gap_detection(_signals(spark, input_dir))


def signal_top_extremes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top 10 readings per device and signal."""
    return sig.top_extremes(_signals(spark, input_dir))


def signal_reading_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct readings with copies and first delivery."""
    return sig.reading_dedup(_signals(spark, input_dir))


def signal_master_mapping(spark: SparkSession, input_dir: str) -> DataFrame:
    """Minute rollup with unit and description from the signal master."""
    readings = _signals(spark, input_dir)
    return sig.master_mapping(sig.rollup_1min(readings), read_raw(spark, input_dir, "signal_master"))


def late_arrival_monitor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Late readings and those beyond the lookback, per signal."""
    return sig.late_arrival_monitor(_signals(spark, input_dir))


def unmapped_signal_monitor(spark: SparkSession, input_dir: str) -> DataFrame:
    """Signal pairs missing from the master."""
    return sig.unmapped_signal_monitor(_signals(spark, input_dir), read_raw(spark, input_dir, "signal_master"))


def lake_file_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per lake file: rows, pairs, time ranges, batches."""
    return sig.lake_file_inventory(_signals(spark, input_dir))


def shift_signal_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readings and value statistics per live shift and signal."""
    readings = _signals(spark, input_dir)
    shifts = latest_extract(read_raw(spark, input_dir, "r_shift"))
    return sig.shift_signal_summary(readings, shifts)


def signal_hourly_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate hourly value percentiles per signal."""
    return sig.hourly_quantiles_approx(_signals(spark, input_dir))


def arrival_delay_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per signal and day."""
    return sig.arrival_delay_quantiles_approx(_signals(spark, input_dir))


def signal_watermark_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay of the bounded-state watermark rollup, one micro-batch per batch id."""
    return stream_ops.watermark_rollup_replay(_signals(spark, input_dir))


def signal_sliding_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Five-minute moving average sliding every minute, over the whole history."""
    return stream_ops.sliding_average(_signals(spark, input_dir))


def signal_session_bursts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bursts of readings per signal (30-second session gap)."""
    return stream_ops.session_bursts(_signals(spark, input_dir))


def signal_stream_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay of the watermarked stream dedup, one micro-batch per batch id."""
    return stream_ops.dedup_replay(_signals(spark, input_dir))


def coil_signal_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per coil and signal, statistics of the readings taken while it was rolled."""
    from rollmill.plans.staging import stg_tracking

    return sig.coil_signal_profile(
        _signals(spark, input_dir),
        stg_tracking(read_raw(spark, input_dir, "r_trkact")),
        read_raw(spark, input_dir, "signal_master"),
    )


# Readings before this time train the anomaly profile; later ones are scored.
ANOMALY_CUTOFF = dt.datetime(2026, 3, 15)


def signal_anomaly_model(spark: SparkSession, input_dir: str, cutoff: dt.datetime = ANOMALY_CUTOFF) -> DataFrame:
    """Readings from ``cutoff`` on, scored against each signal's learned range."""
    from rollmill.plans import models

    return models.signal_anomaly_model(_signals(spark, input_dir), read_raw(spark, input_dir, "signal_master"), cutoff)


def coil_reject_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Held-out coils scored by a rejection model trained on the others."""
    from rollmill.plans import models
    from rollmill.plans.staging import stg_tracking

    prepare(spark)
    return models.coil_reject_model(read_raw(spark, input_dir, "r_cnvact"), stg_tracking(read_raw(spark, input_dir, "r_trkact")))


def signal_quality_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Checks of the rollup that the lookback refresh keeps, one row for each."""
    from rollmill.plans.rollup_checks import rollup_report

    rollup, readings = signal_lookback_refresh(spark, input_dir), _signals(spark, input_dir)
    return rollup_report(rollup, readings, read_raw(spark, input_dir, "signal_master"), sig.hourly_rollup(readings))


def ingest_run_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Files by outcome, rows, bytes, duration and lag of each ingestion run in the manifest."""
    from rollmill.plans.manifest import run_metrics

    prepare(spark)
    return run_metrics(read_raw(spark, input_dir, "ingest_manifest"))
