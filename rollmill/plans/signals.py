"""Sensor rollups and monitors over raw readings.

A bucket is (device_id, signal_id, minute of event_timestamp). Readings with a
NULL part can never be upserted and are left out. Text keys compare exactly:
``roll_force`` and ``ROLL_FORCE `` are different signals, which the unmapped
signal monitor reports.

Rollups replace whole buckets: every refresh recomputes a touched bucket from
all of its readings, so a late reading can never leave a partial row behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollmill.functions.columns import EPOCH, elapsed_seconds_double, epoch_to_null, time_bucket
from rollmill.operators.joins import broadcast_if_small, point_in_interval_join
from rollmill.operators.sequence import with_previous_time

PAIR = ["device_id", "signal_id"]
BUCKET = ["device_id", "signal_id", "event_time_minute"]
# Storage partitions of rollup tables. One that is kept current every minute is stored by hour,
# the number yyyyMMddHH, so that a run rewrites an hour or two; one that takes weeks of history
# at a time is stored by date.
ROLLUP_PARTITION = "event_hour"
HISTORY_PARTITION = "event_date"
# Ingestion runs every minute; the lookback refresh recomputes 15 minutes.
INGEST_PERIOD_SECONDS = 60
LOOKBACK_MINUTES = 15
ROLLUP_COLUMNS = ["device_id", "signal_id", "event_time_minute", "max_value", "min_value", "batch_id"]
EXTENDED_COLUMNS = [
    "device_id",
    "signal_id",
    "event_time_minute",
    "max_value",
    "min_value",
    "avg_value",
    "record_count",
    "first_event_timestamp",
    "last_event_timestamp",
    "latest_batch_id",
    "updated_at",
]


def usable(readings: DataFrame) -> DataFrame:
    """Readings that belong to a bucket: device, signal and time all set."""
    return readings.where(
        F.col("device_id").isNotNull()
        & F.col("signal_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
    )


def with_minute(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_time_minute", time_bucket("minute", "event_timestamp"))


def affected_minutes(readings: DataFrame) -> DataFrame:
    """Per ingestion batch, the buckets its readings touch, with counts."""
    return (
        with_minute(usable(readings))
        .groupBy("batch_id", *BUCKET)
        .agg(F.count(F.lit(1)).alias("reading_count"))
    )


def rollup_1min(readings: DataFrame) -> DataFrame:
    """Max, min and latest batch per bucket (the implemented rollup)."""
    return (
        with_minute(usable(readings))
        .groupBy(*BUCKET)
        .agg(
            F.max("value").alias("max_value"),
            F.min("value").alias("min_value"),
            F.max("batch_id").alias("batch_id"),
        )
    )


def extended_aggs() -> list[F.Column]:
    return [
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("avg_value"),
        F.count(F.lit(1)).cast("int").alias("record_count"),
        F.min("event_timestamp").alias("first_event_timestamp"),
        F.max("event_timestamp").alias("last_event_timestamp"),
        F.max("batch_id").alias("latest_batch_id"),
    ]


def rollup_1min_extended(readings: DataFrame, updated_at: dt.datetime | F.Column) -> DataFrame:
    """The designed rollup: adds mean, count, first and last time, run time."""
    ts = updated_at if isinstance(updated_at, F.Column) else F.lit(updated_at).cast("timestamp_ntz")
    return (
        with_minute(usable(readings))
        .groupBy(*BUCKET)
        .agg(*extended_aggs())
        .withColumn("updated_at", ts)
    )


def with_rollup_partition(
    rows: DataFrame, partition: str = ROLLUP_PARTITION, time: str = "event_time_minute"
) -> DataFrame:
    """Add the storage partition of a rollup row or reading: the UTC hour or date of its time."""
    if partition == HISTORY_PARTITION:
        return rows.withColumn(partition, F.to_date(time))
    return rows.withColumn(partition, F.date_format(time, "yyyyMMddHH").cast("long"))


def touched_buckets(batch: DataFrame) -> DataFrame:
    return with_minute(usable(batch)).select(*BUCKET).distinct()


def recompute_touched(all_readings: DataFrame, batch: DataFrame, extended: bool, updated_at=None) -> DataFrame:
    """Recompute every bucket ``batch`` touches over ``all_readings``.

    The touched keys are usually few; they drive a semi-join that keeps only
    the readings of those buckets before the aggregation.
    """
    keys = touched_buckets(batch)
    rows = with_minute(usable(all_readings)).join(keys, BUCKET, "left_semi")
    if extended:
        return rows.groupBy(*BUCKET).agg(*extended_aggs()).withColumn(
            "updated_at", F.lit(updated_at).cast("timestamp_ntz")
        )
    return rows.groupBy(*BUCKET).agg(
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.max("batch_id").alias("batch_id"),
    )


def lookback_refresh_run(readings: DataFrame, as_of: dt.datetime, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """One scheduled run at ``as_of``: the buckets of the last ``lookback``
    minutes, from the readings that have arrived by then.

    The window start is floored to the minute so that no bucket is recomputed
    from half of its readings.
    """
    end = as_of.replace(second=0, microsecond=0)
    start = end - dt.timedelta(minutes=lookback_minutes)
    m = F.col("event_time_minute")
    rows = with_minute(usable(readings)).where(
        (F.col("arrived_at") <= F.lit(as_of).cast("timestamp_ntz"))
        & (m >= F.lit(start).cast("timestamp_ntz"))
        & (m < F.lit(end).cast("timestamp_ntz"))
    )
    return rows.groupBy(*BUCKET).agg(*extended_aggs()).withColumn(
        "updated_at", F.lit(as_of).cast("timestamp_ntz")
    )


def lookback_schedule_result(readings: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """The rollup left by running ``lookback_refresh_run`` every minute.

    Runs fall on every whole minute from the first arrival through the last
    arrival plus ``lookback + 1`` minutes. The last run covering bucket m is
    at R = min(m + lookback, last run) and sees the readings arrived by R, so
    the final table is one aggregation: each bucket over its readings with
    ``arrived_at <= R``, stamped with R. Buckets that no run covers (clock
    resets, readings arriving after R) are absent.
    """
    # The run schedule is two scalars: the first and the last run.
    first, last = readings.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if first is None:
        return rollup_1min_extended(readings.limit(0), F.lit(None).cast("timestamp_ntz"))
    first_run = first.replace(second=0, microsecond=0)
    if first_run < first:
        first_run += dt.timedelta(minutes=1)
    last_run = (last + dt.timedelta(minutes=lookback_minutes + 1)).replace(second=0, microsecond=0)
    m = F.col("event_time_minute")
    run = F.least(
        m + F.expr(f"INTERVAL {lookback_minutes} MINUTES"), F.lit(last_run).cast("timestamp_ntz")
    )
    rows = (
        with_minute(usable(readings))
        .withColumn("_run", run)
        .where(
            (F.col("_run") >= F.lit(first_run).cast("timestamp_ntz"))
            & (F.col("_run") >= m + F.expr("INTERVAL 1 MINUTE"))
            & (F.col("arrived_at") <= F.col("_run"))
        )
    )
    return rows.groupBy(*BUCKET).agg(*extended_aggs(), F.max("_run").alias("updated_at"))


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Per device, signal and UTC hour: counts, min, max and mean."""
    rows = usable(readings).withColumn("hour", time_bucket("hour", "event_timestamp"))
    return rows.groupBy(*PAIR, "hour").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Minutes with usable readings per signal and day, and the share of 1440."""
    rows = with_minute(usable(readings).where(F.col("value").isNotNull()))
    minutes = rows.groupBy(*PAIR, "event_time_minute").agg(F.lit(1).alias("_one"))
    return (
        minutes.groupBy(*PAIR, F.to_date("event_time_minute").alias("day"))
        .agg(F.count(F.lit(1)).alias("minutes_with_data"))
        .withColumn("coverage", F.col("minutes_with_data") / F.lit(1440))
    )


def gap_detection(readings: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Silent periods: consecutive distinct reading times over ``gap_seconds`` apart."""
    times = usable(readings).select(*PAIR, "event_timestamp").distinct()
    prev = with_previous_time(times, PAIR, "event_timestamp", "gap_start")
    secs = elapsed_seconds_double("gap_start", "event_timestamp")
    return prev.where(F.col("gap_start").isNotNull() & (secs > gap_seconds)).select(
        *PAIR,
        "gap_start",
        F.col("event_timestamp").alias("gap_end"),
        secs.alias("gap_seconds"),
    )


def top_extremes(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k highest readings per device and signal.

    Filtering on ``row_number() <= k`` lets Spark keep only k rows per key and
    task before the shuffle, so a hot signal ships k rows per task.
    """
    rows = readings.where(
        F.col("device_id").isNotNull() & F.col("signal_id").isNotNull() & F.col("value").isNotNull()
    )
    w = Window.partitionBy(*PAIR).orderBy(
        F.desc("value"), F.asc_nulls_last("event_timestamp"), F.asc("batch_id")
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*PAIR, "rank", "value", "event_timestamp", "batch_id")
    )


def reading_dedup(readings: DataFrame) -> DataFrame:
    """One row per distinct reading with its copies and first delivery."""
    return readings.groupBy("device_id", "signal_id", "event_timestamp", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("batch_id").alias("first_batch_id"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.min(F.struct("arrived_at", "source_file")).getField("source_file").alias("first_source_file"),
    )


def master_mapping(rollup: DataFrame, signal_master: DataFrame) -> DataFrame:
    """Minute rollup rows with the unit and description of their signal."""
    master = broadcast_if_small(signal_master.select(*PAIR, "unit", "description").distinct())
    return rollup.join(master, PAIR, "left")


def delay_seconds() -> F.Column:
    return elapsed_seconds_double("event_timestamp", "arrived_at")


def late_arrival_monitor(readings: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Per device and signal: late readings, those past the lookback, worst delay."""
    rows = readings.where(F.col("event_timestamp").isNotNull()).withColumn("_delay", delay_seconds())
    return rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(F.col("_delay") > INGEST_PERIOD_SECONDS).alias("late_count"),
        F.count_if(F.col("_delay") > lookback_minutes * 60).alias("beyond_lookback_count"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def unmapped_signal_monitor(readings: DataFrame, signal_master: DataFrame) -> DataFrame:
    """Pairs sending readings that the master does not list exactly."""
    pairs = (
        readings.where(F.col("device_id").isNotNull())
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.min("event_timestamp").alias("first_event_timestamp"),
            F.max("event_timestamp").alias("last_event_timestamp"),
        )
    )
    master = broadcast_if_small(signal_master.select(*PAIR).distinct())
    return pairs.join(master, PAIR, "left_anti")


def lake_file_inventory(readings: DataFrame) -> DataFrame:
    """Per lake file: rows, pairs, time ranges and batches it holds."""
    # The distinct counts multiply their input, so they run over groups, not readings.
    groups = readings.groupBy("source_file", *PAIR, "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return groups.groupBy("source_file").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct(F.struct(*PAIR)).alias("pair_count"),
        F.min("first_event").alias("first_event_timestamp"),
        F.max("last_event").alias("last_event_timestamp"),
        F.min("first_arrival").alias("first_arrived_at"),
        F.max("last_arrival").alias("last_arrived_at"),
        F.count_distinct("batch_id").alias("batch_count"),
    )


def late_repair(readings: DataFrame, rollup: DataFrame, run_ts: dt.datetime, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """The extended rollup's rows to write where ``rollup`` lacks late readings.

    ``missed_count`` is the number of readings that came after the bucket's last
    lookback refresh, ``was_absent`` whether the bucket had no row at all.
    """
    late = F.col("arrived_at") > F.col("event_time_minute") + F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES")
    rows = with_minute(usable(readings))
    # Few buckets have late readings; only theirs are aggregated.
    incomplete = rows.where(late).select(*BUCKET).distinct()
    fresh = rows.join(incomplete, BUCKET, "left_semi").groupBy(*BUCKET).agg(
        *extended_aggs(), F.count_if(late).alias("missed_count")
    )
    stored = rollup.select(*BUCKET, F.col("record_count").alias("stored_count"))
    return (
        fresh.join(stored, BUCKET, "left")
        .where(F.coalesce("stored_count", F.lit(0)) < F.col("record_count"))
        .withColumn("updated_at", F.lit(run_ts).cast("timestamp_ntz"))
        .select(*EXTENDED_COLUMNS, "missed_count", F.col("stored_count").isNull().alias("was_absent"))
    )


def shift_signal_summary(readings: DataFrame, live_shifts: DataFrame) -> DataFrame:
    """Per shift and signal: readings and value statistics during the shift."""
    rows = readings.where(F.col("device_id").isNotNull() & F.col("event_timestamp").isNotNull())
    iv = live_shifts.select(
        F.col("c_shiftcode").alias("shift_id"),
        F.col("gt_starttime").alias("_start"),
        F.col("gt_endtime").alias("_end"),
    ).distinct()
    j = point_in_interval_join(rows, iv, "event_timestamp", "_start", "_end", how="inner")
    return j.groupBy("shift_id", *PAIR).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def hourly_quantiles_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of each signal's values per hour.

    Spark's quantile sketch returns actual values with rank error at most
    n / accuracy and merges partial sketches before the shuffle.
    """
    rows = usable(readings).where(F.col("value").isNotNull()).withColumn(
        "hour", time_bucket("hour", "event_timestamp")
    )
    agg = rows.groupBy(*PAIR, "hour").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        *PAIR, "hour", "value_count",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )


def arrival_delay_quantiles_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p99 of arrival delay per signal and arrival day."""
    rows = readings.where(
        F.col("device_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).withColumn("_delay", delay_seconds())
    agg = rows.groupBy(*PAIR, F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.percentile_approx("_delay", [0.5, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        *PAIR, "day", "reading_count",
        F.col("_q")[0].alias("p50_delay_seconds"), F.col("_q")[1].alias("p99_delay_seconds"),
    )


#: Cells of the coil profile are at most 2**32 microseconds (72 minutes) wide.
WIDEST_CELL = 32


def _microseconds(time: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(time))


def _span_parts(spans: DataFrame) -> DataFrame:
    """Cut each coil's span at the borders of time cells about as wide as the span.

    A cell is ``2**scale`` microseconds wide. The first part of a span is the end of a cell
    (``side`` -1), the others are beginnings of cells (``side`` 1). With the time of a reading
    multiplied by ``side``, a part holds the readings of its cell up to ``reach``.
    """
    scaled = (
        spans.select("coil_id", _microseconds("_start").alias("_from"), _microseconds("_end").alias("_to"))
        .withColumn("scale", F.least(F.length(F.bin(F.col("_to") - F.col("_from"))) - 1, F.lit(WIDEST_CELL)))
        .withColumn("_first", F.expr("shiftright(_from, scale)"))
        .withColumn("_last", F.expr("shiftright(_to - 1, scale)"))
    )
    ends = scaled.select("coil_id", "scale", F.lit(-1).alias("side"), F.col("_first").alias("cell"), (-F.col("_from")).alias("reach"))
    beginnings = (
        scaled.where("_last > _first")
        .withColumn("cell", F.explode(F.sequence(F.col("_first") + 1, F.col("_last"))))
        .select("coil_id", "scale", F.lit(1).alias("side"), "cell", F.expr("least(_to, shiftleft(cell + 1, scale)) - 1").alias("reach"))
    )
    return ends.unionByName(beginnings)


def _merged_moments(total: F.Column, part: F.Column) -> F.Column:
    """Count, mean and sum of squared deviations of two sets of values together."""
    n, apart = total["n"] + part["n"], part["mean"] - total["mean"]
    return F.struct(
        n.alias("n"),
        (total["mean"] + apart * part["n"] / n).alias("mean"),
        (total["squares"] + part["squares"] + apart * apart * total["n"] * part["n"] / n).alias("squares"),
    )


def coil_signal_profile(readings: DataFrame, tracking: DataFrame, signal_master: DataFrame) -> DataFrame:
    """Per coil and signal: statistics of the readings taken while the coil
    was rolled, from furnace extraction to coiler off.

    Each coil's rolling span is the union of its tracking rows; an epoch
    furnace time means the time is missing. Many spans can overlap, so readings are not
    paired with coils: running statistics of each signal over a time cell, once forwards
    and once backwards, give those of any span that begins or ends in it.
    """
    spans = (
        tracking.select(
            "coil_id",
            epoch_to_null("fce_extract_timestamp_utc").alias("_s"),
            F.col("dc_z_off_timestamp_utc").alias("_e"),
        )
        .where(F.col("_s").isNotNull() & F.col("_e").isNotNull() & (F.col("_e") > F.col("_s")))
        .groupBy("coil_id")
        .agg(F.min("_s").alias("_start"), F.max("_e").alias("_end"))
    )
    parts = _span_parts(spans)
    cell = ["side", "scale", "cell"]
    # At most one number for each scale reaches the driver.
    scales = sorted(r[0] for r in parts.select("scale").distinct().collect()) or [WIDEST_CELL]
    rows = (
        usable(readings)
        .select(*PAIR, "event_timestamp", "value", F.explode(F.array(*map(F.lit, scales))).alias("scale"))
        .withColumn("side", F.explode(F.array(F.lit(-1), F.lit(1))))
        .withColumn("reach", _microseconds("event_timestamp"))
        .withColumn("cell", F.expr("shiftright(reach, scale)"))
        .withColumn("reach", F.col("side") * F.col("reach"))
        .join(parts.select(*cell).distinct(), cell, "left_semi")
    )
    asked = parts.join(rows.select(*cell, *PAIR).distinct(), cell)
    so_far = Window.partitionBy(*cell, *PAIR).orderBy("reach")
    running = {
        "reading_count": F.count("event_timestamp"),
        "value_count": F.count("value"),
        "sum_value": F.sum("value"),
        "variance": F.var_pop("value"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "first_event_timestamp": F.min("event_timestamp"),
        "last_event_timestamp": F.max("event_timestamp"),
    }
    found = (
        rows.unionByName(asked, allowMissingColumns=True)
        .select("coil_id", *PAIR, *[f.over(so_far).alias(name) for name, f in running.items()])
        .where("coil_id IS NOT NULL AND reading_count > 0")
    )
    n = F.col("value_count").cast("double")
    moments = F.struct(n.alias("n"), (F.col("sum_value") / n).alias("mean"), (F.col("variance") * n).alias("squares"))
    none = F.struct(*[F.lit(0.0).alias(c) for c in ("n", "mean", "squares")])
    spread = F.sqrt(F.aggregate("_moments", none, _merged_moments)["squares"] / (F.col("value_count") - 1))
    agg = (
        found.groupBy("coil_id", *PAIR)
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("value_count").alias("value_count"),
            F.sum("sum_value").alias("sum_value"),
            F.collect_list(F.when(n > 0, moments)).alias("_moments"),
            *[F.min(c).alias(c) for c in ("min_value", "first_event_timestamp")],
            *[F.max(c).alias(c) for c in ("max_value", "last_event_timestamp")],
        )
        .select(
            "coil_id",
            *PAIR,
            "reading_count",
            "value_count",
            F.when(F.col("value_count") > 0, F.col("sum_value") / F.col("value_count")).alias("mean_value"),
            # Equal values don't deviate, whatever rounding makes of their means.
            F.when(F.col("value_count") > 1, F.when(F.col("max_value") - F.col("min_value") == 0, 0.0).otherwise(spread)).alias("stddev_value"),
            "min_value",
            "max_value",
            "first_event_timestamp",
            "last_event_timestamp",
        )
    )
    master = broadcast_if_small(signal_master.select(*PAIR, "unit").distinct())
    return agg.join(master, PAIR, "left").select("coil_id", *PAIR, *agg.columns[3:], "unit")
