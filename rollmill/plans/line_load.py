"""How busy the rolling line was in each shift.

A coil is on the line from its furnace extraction to the end of coiling. Times on the line
are cut at shift changes, so a coil that runs over one counts in both shifts. The work within
a shift is bounded by what the line can roll in eight hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollmill.functions.columns import elapsed_seconds, epoch_to_null
from rollmill.operators.joins import broadcast_if_small, expand_to_bins, valid_interval

BIN_SECONDS = 3600


def merged_spans(spans: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``, its spans ``[start, end)`` with those that overlap or touch joined."""
    before = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    return (
        spans.withColumn("begins", begins.cast("int"))
        .withColumn("run", F.sum("begins").over(so_far))
        .groupBy(*key, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def coils_in_shifts(tracking: DataFrame, shifts: DataFrame) -> DataFrame:
    """``shift_id``, ``coil_id`` and the spans that the coil was on the line during the shift."""
    times = tracking.select(
        "coil_id",
        epoch_to_null("fce_extract_timestamp_utc").alias("on"),
        epoch_to_null("dc_z_off_timestamp_utc").alias("off"),
    )
    runs = expand_to_bins(times, "on", "off", BIN_SECONDS, "bin")
    calendar = broadcast_if_small(expand_to_bins(shifts, "shift_start", "shift_end", BIN_SECONDS, "bin"))
    overlap = (F.col("on") < F.col("shift_end")) & (F.col("off") > F.col("shift_start"))
    spans = runs.join(calendar, "bin").where(overlap).select(
        "shift_id", "coil_id", F.greatest("on", "shift_start").alias("start"), F.least("off", "shift_end").alias("end")
    )
    # A run and a shift may share several bins.
    return merged_spans(spans.distinct(), ["shift_id", "coil_id"])


def shift_line_load(tracking: DataFrame, live_shifts: DataFrame) -> DataFrame:
    """One row per shift with a valid interval: coils, busy and idle time, most coils at once."""
    shifts = live_shifts.select(
        "shift_id",
        "group_name",
        F.col("shift_start_timestamp_utc").alias("shift_start"),
        F.col("shift_end_timestamp_utc").alias("shift_end"),
    ).where(valid_interval(F.col("shift_start"), F.col("shift_end")))
    spans = coils_in_shifts(tracking, shifts)

    changes = spans.select("shift_id", "coil_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
    )).alias("c")).select("shift_id", "coil_id", "c.*")
    # A coil leaves before another one enters at the same moment.
    in_order = Window.partitionBy("shift_id").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, 0)
    coils = (
        changes.withColumn("on_line", F.sum("change").over(in_order))
        .groupBy("shift_id")
        .agg(F.count_distinct("coil_id").alias("coil_count"), F.max("on_line").alias("peak_coils"))
    )

    # The shift's start and end bound its idle times like busy spans without length.
    busy = merged_spans(spans.select("shift_id", "start", "end"), ["shift_id"])
    edges = shifts.select("shift_id", F.explode(F.array("shift_start", "shift_end")).alias("start")).withColumn("end", F.col("start"))
    next_start = F.lead("start").over(Window.partitionBy("shift_id").orderBy("start", "end"))
    times = (
        busy.unionByName(edges)
        .withColumn("idle", elapsed_seconds(F.col("end"), next_start))
        .groupBy("shift_id")
        .agg(
            F.sum(elapsed_seconds("start", "end")).cast("decimal(18,6)").alias("busy_seconds"),
            F.greatest(F.max("idle"), F.lit(0)).cast("decimal(18,6)").alias("longest_idle_seconds"),
        )
    )
    length = elapsed_seconds("shift_start", "shift_end").cast("double")
    return shifts.join(times, "shift_id").join(coils, "shift_id", "left").select(
        "shift_id",
        "group_name",
        F.coalesce("coil_count", F.lit(0)).cast("long").alias("coil_count"),
        "busy_seconds",
        "longest_idle_seconds",
        F.coalesce("peak_coils", F.lit(0)).cast("long").alias("peak_coils"),
        (F.col("busy_seconds").cast("double") / length).alias("utilisation"),
    )
