"""Coils against the production plans they were rolled to.

A coil's plan is its latest record that isn't marked faulty; its measurement is
its latest conversion record. Records of one coil and time are copies of each
other, so it doesn't matter which of them is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _latest(records: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
    """Per coil, the given columns of its latest record."""
    return records.groupBy("coil_id").agg(*[F.max_by(value, F.col("timestamp_utc")).alias(name) for name, value in columns.items()])


def current_plans(pdi: DataFrame) -> DataFrame:
    """The plan of each planned coil, from staged production input data."""
    valid = pdi.where(~F.coalesce("is_error_data", F.lit(False)))
    return _latest(
        valid,
        {
            "slab_id": F.col("slab_id"),
            "slab_weight": F.col("slab_weight"),
            "planned_thickness": F.col("fm_del_thickness_target"),
            "planned_width": F.col("fm_del_width_target"),
            "planned_routing_code": F.col("routing_code"),
        },
    )


def current_measurements(conversion: DataFrame) -> DataFrame:
    """The measurement of each finished coil, from staged conversion records."""
    return _latest(
        conversion,
        {
            "measured_thickness": F.col("fm_del_thickness_average"),
            "measured_width": F.col("fm_del_width_average"),
            "actual_routing_code": F.col("routing_code"),
            "coil_weight": F.coalesce("coil_weight_actual", "coil_weight_calculated"),
        },
    )


def coil_plan_vs_actual(pdi: DataFrame, conversion: DataFrame) -> DataFrame:
    """Planned against measured dimensions and routing, with unmatched coils of both sides."""
    plans = current_plans(pdi).withColumn("planned", F.lit(True))
    measurements = current_measurements(conversion).withColumn("measured", F.lit(True))
    status = F.when(F.col("measured").isNull(), "not_produced").when(F.col("planned").isNull(), "unplanned").otherwise("produced")
    return plans.join(measurements, "coil_id", "full").select(
        "coil_id",
        status.alias("status"),
        "planned_thickness",
        "measured_thickness",
        (F.col("measured_thickness") - F.col("planned_thickness")).alias("thickness_deviation"),
        "planned_width",
        "measured_width",
        (F.col("measured_width") - F.col("planned_width")).alias("width_deviation"),
        "planned_routing_code",
        "actual_routing_code",
        (F.col("planned_routing_code") != F.col("actual_routing_code")).alias("is_rerouted"),
    )


def slab_metal_yield(pdi: DataFrame, conversion: DataFrame) -> DataFrame:
    """Per slab, the weight of its coils over its own.

    The ratio is missing until every coil planned from the slab has a weight.
    """
    coils = current_plans(pdi).where(F.col("slab_id").isNotNull()).join(current_measurements(conversion), "coil_id", "left")
    slabs = coils.groupBy("slab_id").agg(
        F.max("slab_weight").alias("slab_weight"),
        F.count(F.lit(1)).alias("planned_coils"),
        F.count("coil_weight").alias("weighed_coils"),
        F.sum("coil_weight").alias("coil_weight"),
    )
    complete = (F.col("weighed_coils") == F.col("planned_coils")) & (F.col("slab_weight") > 0)
    ratio = F.col("coil_weight").cast("double") / F.col("slab_weight").cast("double")
    return slabs.withColumn("yield_ratio", F.when(complete, ratio))
