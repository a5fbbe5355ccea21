"""Coil model: length, durations, shift attribution and the published facts.

The fact builder reads each staged input once. Length, weight, attribution
time and duration are columns of the conversion-tracking join, so a fact needs
three joins (tracking, shift calendar, open dimension version) instead of a
chain of self-joins on ``coil_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollmill.functions.columns import elapsed_seconds, time_bucket
from rollmill.operators.joins import broadcast_if_small, point_in_interval_join

# Aluminium density: 2.7 g/cm3, i.e. 2700 kg/m3. With thickness and width in
# mm and weight in kg, length in m = weight * 1e6 / (thickness * width * 2700).
DENSITY_KG_M3 = 2700.0
# Eject happens about 35 minutes after the slab leaves the furnace.
FALLBACK_MINUTES = 35
DURATION_NAME = "coil_completion_duration"

FACT_COLUMNS = [
    "coil_id",
    "shift_key",
    "coil_completion_timestamp",
    "coil_weight",
    "coil_length",
    "coil_width",
    "coil_thickness",
    "coil_completion_duration",
]


def length_column(weight, thickness, width, density_kg_m3: float = DENSITY_KG_M3) -> F.Column:
    """Metres of strip: ``weight * 1e6 / (thickness * width * density_kg_m3)``.

    Computed in double precision. NULL when any input is NULL or a dimension
    is zero, so a bad measurement never fails the job.
    """
    t, w = thickness.cast("double"), width.cast("double")
    return F.when(
        (t != 0) & (w != 0),
        weight.cast("double") * F.lit(1e6) / (t * w * F.lit(float(density_kg_m3))),
    )


def coil_length(conversion: DataFrame, density_kg_m3: float = DENSITY_KG_M3) -> DataFrame:
    """Per staged conversion row: thickness, width, weight and length."""
    weight = F.coalesce("coil_weight_actual", "coil_weight_calculated")
    return conversion.select(
        "coil_id",
        F.col("fm_del_thickness_average").alias("thickness"),
        F.col("fm_del_width_average").alias("width"),
        weight.alias("weight"),
        length_column(
            weight,
            F.col("fm_del_thickness_average"),
            F.col("fm_del_width_average"),
            density_kg_m3,
        ).alias("length"),
    )


def process_duration(tracking: DataFrame) -> DataFrame:
    """Seconds from furnace extraction to coiler off, in long format.

    Negative and NULL durations are kept; the quality checks report them.
    """
    return tracking.select(
        "coil_id",
        F.lit(DURATION_NAME).alias("process_duration_name"),
        elapsed_seconds("fce_extract_timestamp_utc", "dc_z_off_timestamp_utc").alias(
            "process_duration_seconds"
        ),
    )


def attribution_time(minutes: int = FALLBACK_MINUTES) -> F.Column:
    """Eject time, else furnace extraction plus the fallback, else NULL."""
    return F.coalesce(
        F.col("eject_timestamp_utc"),
        F.col("fce_extract_timestamp_utc") + F.expr(f"INTERVAL {int(minutes)} MINUTES"),
    )


def attribution_timestamp(
    conversion: DataFrame, tracking: DataFrame, minutes: int = FALLBACK_MINUTES
) -> DataFrame:
    """Each conversion row with each tracking row of its coil (or none)."""
    return conversion.select("coil_id", "eject_timestamp_utc").join(
        tracking, "coil_id", "left"
    ).select(
        "coil_id",
        "eject_timestamp_utc",
        "fce_extract_timestamp_utc",
        "dc_z_off_timestamp_utc",
        attribution_time(minutes).alias("shift_attribution_timestamp_utc"),
    )


def attribute_to_shifts(points: DataFrame, shifts: DataFrame, time_col: str) -> DataFrame:
    """Left-join points to the live shifts whose ``[start, end)`` holds them."""
    iv = shifts.select(
        F.col("shift_id"),
        F.col("shift_start_timestamp_utc").alias("_shift_start"),
        F.col("shift_end_timestamp_utc").alias("_shift_end"),
    )
    return point_in_interval_join(points, iv, time_col, "_shift_start", "_shift_end").drop(
        "_shift_start", "_shift_end"
    )


def shift_attribution(
    conversion: DataFrame, tracking: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Coil to shift by the point-in-interval join, with the attribution time."""
    pts = attribution_timestamp(conversion, tracking).select(
        "coil_id", "shift_attribution_timestamp_utc"
    )
    return attribute_to_shifts(pts, shifts, "shift_attribution_timestamp_utc")


def open_shift_keys(dim_shift: DataFrame) -> DataFrame:
    """shift_id to the key of its currently open dimension version."""
    return broadcast_if_small(
        dim_shift.where(F.col("dbt_valid_to").isNull()).select(
            F.col("shift_id").alias("_open_shift_id"), "shift_key"
        )
    )


def coil_enriched(
    conversion: DataFrame, tracking: DataFrame, shifts: DataFrame, dim_shift: DataFrame
) -> DataFrame:
    """Attribution rows carrying everything both facts publish.

    Rows: each conversion row x each tracking row of its coil (or none) x each
    live shift containing its time (or none).
    """
    conv = conversion.select(
        "coil_id",
        "is_rejected",
        "eject_timestamp_utc",
        "coil_weight_actual",
        "coil_weight_calculated",
        F.col("fm_del_width_average").alias("coil_width"),
        F.col("fm_del_thickness_average").alias("coil_thickness"),
    )
    rows = conv.join(tracking, "coil_id", "left").select(
        "coil_id",
        "is_rejected",
        attribution_time().alias("coil_completion_timestamp"),
        "coil_weight_actual",
        "coil_weight_calculated",
        length_column(
            F.coalesce("coil_weight_actual", "coil_weight_calculated"),
            F.col("coil_thickness"),
            F.col("coil_width"),
        )
        .try_cast("decimal(12,4)")
        .alias("coil_length"),
        "coil_width",
        "coil_thickness",
        elapsed_seconds("fce_extract_timestamp_utc", "dc_z_off_timestamp_utc").alias(
            "coil_completion_duration"
        ),
    )
    attributed = attribute_to_shifts(rows, shifts, "coil_completion_timestamp")
    keys = open_shift_keys(dim_shift)
    return attributed.join(keys, F.col("shift_id") == F.col("_open_shift_id"), "left")


def fact_coil_completion_rows(enriched: DataFrame) -> DataFrame:
    """Non-rejected rows; a NULL or undecodable flag counts as completed."""
    return enriched.where(~F.col("is_rejected").eqNullSafe(True)).select(
        "coil_id",
        "shift_key",
        "coil_completion_timestamp",
        F.coalesce("coil_weight_actual", "coil_weight_calculated").alias("coil_weight"),
        "coil_length",
        "coil_width",
        "coil_thickness",
        "coil_completion_duration",
    )


def fact_coil_rejection_rows(enriched: DataFrame) -> DataFrame:
    """Rejected rows; the weight is the weighed weight only."""
    return enriched.where(F.col("is_rejected").eqNullSafe(True)).select(
        "coil_id",
        "shift_key",
        "coil_completion_timestamp",
        F.col("coil_weight_actual").alias("coil_weight"),
        "coil_length",
        "coil_width",
        "coil_thickness",
        "coil_completion_duration",
    )


def with_dim_shift(fact: DataFrame, dim_shift: DataFrame, *cols: str) -> DataFrame:
    """Left-join a fact to the dimension on ``shift_key`` for ``cols``."""
    d = broadcast_if_small(dim_shift.select(F.col("shift_key").alias("_dim_key"), *cols))
    return fact.join(d, F.col("shift_key") == F.col("_dim_key"), "left").drop("_dim_key")


def _base_row(t: str) -> F.Column:
    """Ordering of the hour's base row: time, coil id, shift id with NULL last."""
    return F.struct(
        F.col(t),
        F.col("coil_id"),
        F.col("shift_id").isNull(),
        F.col("shift_id"),
        F.col("group_name"),
    )


def hourly_coil_production(fact_completion: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """Per UTC hour: base shift and crew, coil count and sums.

    The whole hour goes to the shift of its earliest completed coil. One
    aggregation does it: partial aggregates per hour are combined before the
    shuffle, so no fact row is read twice or shuffled whole.
    """
    rows = with_dim_shift(fact_completion, dim_shift, "shift_id", "group_name").withColumn(
        "hour", time_bucket("hour", "coil_completion_timestamp")
    )
    agg = rows.groupBy("hour").agg(
        F.min(_base_row("coil_completion_timestamp")).alias("_base"),
        F.count("coil_id").alias("coil_count"),
        F.sum("coil_weight").alias("coil_weight"),
        F.sum("coil_length").alias("coil_length"),
        F.sum("coil_completion_duration").alias("coil_completion_process_duration"),
    )
    has_hour = F.col("hour").isNotNull()
    return agg.select(
        "hour",
        F.when(has_hour, F.col("_base.shift_id")).alias("shift_id"),
        F.when(has_hour, F.col("_base.group_name")).alias("group_name"),
        "coil_count",
        "coil_weight",
        "coil_length",
        "coil_completion_process_duration",
    )


def base_shift_per_hour(fact_completion: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """Per production hour, the shift and crew of its earliest completed coil."""
    rows = with_dim_shift(fact_completion, dim_shift, "shift_id", "group_name").withColumn(
        "hour", time_bucket("hour", "coil_completion_timestamp")
    )
    agg = rows.groupBy("hour").agg(F.min(_base_row("coil_completion_timestamp")).alias("_b"))
    return agg.select("hour", F.col("_b.shift_id").alias("shift_id"), F.col("_b.group_name").alias("group_name"))


def fact_shift_star_join(fact_completion: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """The completion fact widened with shift id, crew and local times."""
    cols = [c for c in FACT_COLUMNS if c != "shift_key"]
    wide = with_dim_shift(
        fact_completion,
        dim_shift,
        "shift_id",
        "group_name",
        "shift_start_timestamp_local",
        "shift_end_timestamp_local",
    )
    return wide.select(
        *cols,
        "shift_id",
        "group_name",
        "shift_start_timestamp_local",
        "shift_end_timestamp_local",
    )


def split_attribution(attribution: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Matched rows, and unmatched rows with the reason they got no shift."""
    matched = attribution.where(F.col("shift_id").isNotNull())
    unmatched = attribution.where(F.col("shift_id").isNull()).select(
        "coil_id",
        "shift_attribution_timestamp_utc",
        F.when(F.col("shift_attribution_timestamp_utc").isNull(), F.lit("no_time"))
        .otherwise(F.lit("no_shift"))
        .alias("reason"),
    )
    return matched, unmatched
