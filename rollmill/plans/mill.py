"""The mill's batch jobs, each a function of ``(spark, input_dir)``.

``MillBuild`` runs the batch build in the order the models depend on each
other: stage the raw tables, apply every shift extract as a snapshot run
(persisting the history after each), then fully rebuild the shift dimension,
both coil facts and the hourly aggregate. Staging and intermediate models are
also registered as temporary views for SQL users.

Each job writes its tables into a fresh folder below the cluster's shared
folder (``spark.checkpoint.dir``) unless a warehouse folder is passed.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.operators import quality as q
from rollmill.operators import sinks
from rollmill.plans import coil_reports as reports
from rollmill.plans import coil_plans, coils, line_load, shifts, signal_mart, staging
from rollmill.plans import signals as sig
from rollmill.session import new_work_dir, prepare
from rollmill.sources.raw import read_raw

AS_OF_DEFAULT = dt.datetime(2026, 3, 15)

#: The models of the batch build by layer and kind.
MODELS = {
    ("staging", "view"): ["stg_conversion", "stg_tracking", "stg_shift"],
    ("snapshot", "table"): ["snap_shift"],
    ("intermediate", "view"): [
        "int_coil_length",
        "int_coil_process_duration",
        "int_shift_attribution_timestamp",
        "int_coil_shift_attribution",
    ],
    ("marts", "table"): ["dim_shift", "fact_coil_completion", "fact_coil_rejection"],
    ("aggregates", "view"): ["agg_hourly_coil_production"],
}


class MillBuild:
    """The staged, intermediate and published coil models of one input."""

    def __init__(self, spark: SparkSession, input_dir: str, warehouse: str | None = None):
        self.spark = prepare(spark)
        self.input_dir = input_dir
        self.warehouse = warehouse or new_work_dir(spark, "mill")

    # Raw and staged inputs ------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.input_dir, name)

    @cached_property
    def conversion(self) -> DataFrame:
        return staging.stg_conversion(self.raw("r_cnvact"))

    @cached_property
    def tracking(self) -> DataFrame:
        return staging.stg_tracking(self.raw("r_trkact"))

    @cached_property
    def pdi(self) -> DataFrame:
        return staging.stg_pdi(self.raw("r_pdi"))

    @cached_property
    def shifts(self) -> DataFrame:
        return staging.stg_shift(self.raw("r_shift"))

    # Intermediate models ---------------------------------------------------
    @cached_property
    def coil_length(self) -> DataFrame:
        return coils.coil_length(self.conversion)

    @cached_property
    def process_duration(self) -> DataFrame:
        return coils.process_duration(self.tracking)

    @cached_property
    def attribution_timestamp(self) -> DataFrame:
        return coils.attribution_timestamp(self.conversion, self.tracking)

    @cached_property
    def shift_attribution(self) -> DataFrame:
        return coils.attribute_to_shifts(
            self.attribution_timestamp, self.shifts, "shift_attribution_timestamp_utc"
        )

    # Persisted models ------------------------------------------------------
    @cached_property
    def shift_history(self) -> DataFrame:
        return shifts.snapshot_all_extracts(
            self.spark, self.raw("r_shift"), f"{self.warehouse}/snap_shift"
        )

    @cached_property
    def dim_shift(self) -> DataFrame:
        return sinks.overwrite_table(
            shifts.dim_shift(self.shift_history), f"{self.warehouse}/dim_shift"
        )

    @cached_property
    def _enriched(self) -> DataFrame:
        return coils.coil_enriched(self.conversion, self.tracking, self.shifts, self.dim_shift)

    @cached_property
    def fact_coil_completion(self) -> DataFrame:
        return sinks.overwrite_table(
            coils.fact_coil_completion_rows(self._enriched),
            f"{self.warehouse}/fact_coil_completion",
        )

    @cached_property
    def fact_coil_rejection(self) -> DataFrame:
        return sinks.overwrite_table(
            coils.fact_coil_rejection_rows(self._enriched),
            f"{self.warehouse}/fact_coil_rejection",
        )

    @cached_property
    def hourly(self) -> DataFrame:
        return coils.hourly_coil_production(self.fact_coil_completion, self.dim_shift)

    def register_views(self) -> None:
        """Expose staging and intermediate models as named views."""
        views = {
            "stg_conversion": self.conversion,
            "stg_tracking": self.tracking,
            "stg_shift": self.shifts,
            "int_coil_length": self.coil_length,
            "int_coil_process_duration": self.process_duration,
            "int_shift_attribution_timestamp": self.attribution_timestamp,
            "int_coil_shift_attribution": self.shift_attribution,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def build(self) -> DataFrame:
        """The whole batch build; returns the hourly aggregate.

        Every model can then be read in SQL by its name. Rerunning on the same
        warehouse replaces the dimension and facts and replays the last snapshot
        run, which changes nothing.
        """
        self.register_views()
        tables = {
            "snap_shift": self.shift_history,
            "dim_shift": self.dim_shift,
            "fact_coil_completion": self.fact_coil_completion,
            "fact_coil_rejection": self.fact_coil_rejection,
            "agg_hourly_coil_production": self.hourly,
        }
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return self.hourly

    def checked_build(self) -> DataFrame:
        """``build``, failing when any quality check does.

        All checks are reported first, in the warehouse's ``quality_report``.
        """
        hourly = self.build()
        q.enforce(sinks.overwrite_table(self.quality_report(), f"{self.warehouse}/quality_report"))
        return hourly

    def catalog(self) -> DataFrame:
        """Build all models; one row for each with the rows that SQL users find in it."""
        self.build()
        counts = [
            self.spark.table(model).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(model).alias("model"), F.lit(layer).alias("layer"), F.lit(kind).alias("kind"), "row_count"
            )
            for (layer, kind), models in MODELS.items()
            for model in models
        ]
        return reduce(DataFrame.unionByName, counts)

    # Quality gate ------------------------------------------------------------
    def quality_checks(self) -> tuple[dict[str, DataFrame], list[q.Check]]:
        a, t, ln, d = (
            "int_coil_shift_attribution",
            "int_shift_attribution_timestamp",
            "int_coil_length",
            "int_coil_process_duration",
        )
        fc, fr, h = "fact_coil_completion", "fact_coil_rejection", "agg_hourly_coil_production"
        models = {
            # Written once: its uniqueness checks would each repeat the range join.
            a: sinks.materialize(self.shift_attribution, self.warehouse, "checked-attribution"),
            t: self.attribution_timestamp,
            ln: self.coil_length,
            d: self.process_duration,
            fc: self.fact_coil_completion,
            fr: self.fact_coil_rejection,
            h: self.hourly,
        }
        balance = F.abs(reports.mass_balance_deviation()) < F.lit(reports.MASS_TOLERANCE_KG)
        checks = [
            q.unique_combination(a, "shift_id", "coil_id"),
            q.not_null(a, "shift_id"),
            q.not_null(a, "coil_id"),
            q.unique(a, "coil_id"),
            q.not_null(t, "coil_id"),
            q.not_null(t, "shift_attribution_timestamp_utc"),
            q.expression(ln, "mass_balance", balance),
            q.not_null(ln, "coil_id"),
            q.unique(ln, "coil_id"),
            q.not_null(ln, "thickness"),
            q.non_negative(ln, "thickness"),
            q.unique_combination(d, "coil_id", "process_duration_name"),
            q.not_null(d, "coil_id"),
            q.not_null(d, "process_duration_name"),
            q.not_null(d, "process_duration_seconds"),
            q.non_negative(d, "process_duration_seconds"),
            q.not_null(fc, "coil_id"),
            q.unique(fc, "coil_id"),
            q.not_null(fc, "coil_completion_timestamp"),
            q.accepted_range_above(fc, "coil_weight", 0),
            q.accepted_range_above(fc, "coil_completion_duration", 0),
            q.not_null(fr, "coil_id"),
            q.unique(fr, "coil_id"),
            q.not_null(fr, "shift_key"),
            q.accepted_range_above(fr, "coil_completion_duration", 0),
            q.not_null(h, "hour"),
        ]
        return models, checks

    def quality_report(self) -> DataFrame:
        models, checks = self.quality_checks()
        return q.evaluate(models, checks)


# Jobs of (spark, input_dir) ----------------------------------------------------


def stg_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed, cleaned conversion records; every raw row is kept."""
    return MillBuild(spark, input_dir).conversion


def stg_tracking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed tracking records; only the coiler-off epoch is cleared."""
    return MillBuild(spark, input_dir).tracking


def stg_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """The live shift calendar (newest extract), typed."""
    return MillBuild(spark, input_dir).shifts


def coil_length(spark: SparkSession, input_dir: str) -> DataFrame:
    """Strip length in metres derived from weight and measured dimensions."""
    return MillBuild(spark, input_dir).coil_length


def process_duration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Furnace-to-coiler-off seconds per tracked coil, in long format."""
    return MillBuild(spark, input_dir).process_duration


def attribution_timestamp(spark: SparkSession, input_dir: str) -> DataFrame:
    """The time each coil is attributed to a shift by."""
    return MillBuild(spark, input_dir).attribution_timestamp


def shift_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coil to live shift by point-in-interval join."""
    return MillBuild(spark, input_dir).shift_attribution.select("coil_id", "shift_id")


def shift_snapshot_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shift history after applying every extract as a snapshot run."""
    return MillBuild(spark, input_dir).shift_history


def dim_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """The shift dimension, written as a table replaced in full."""
    return MillBuild(spark, input_dir).dim_shift


def fact_coil_completion(spark: SparkSession, input_dir: str) -> DataFrame:
    """One fact row per completed coil attribution, written in full."""
    b = MillBuild(spark, input_dir)
    b.register_views()
    return b.fact_coil_completion


def fact_coil_rejection(spark: SparkSession, input_dir: str) -> DataFrame:
    """One fact row per rejected coil attribution, written in full."""
    b = MillBuild(spark, input_dir)
    b.register_views()
    return b.fact_coil_rejection


def hourly_coil_production(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per UTC hour: base shift and crew, coil count, weight, length, duration."""
    return MillBuild(spark, input_dir).hourly


def mill_batch_build(spark: SparkSession, input_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole batch build, returning the hourly aggregate."""
    return MillBuild(spark, input_dir, warehouse).build()


def base_shift_per_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per hour, the shift and crew of its earliest completed coil."""
    b = MillBuild(spark, input_dir)
    return coils.base_shift_per_hour(b.fact_coil_completion, b.dim_shift)


def fact_shift_star_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """The completion fact widened with shift id, crew and local times."""
    b = MillBuild(spark, input_dir)
    return coils.fact_shift_star_join(b.fact_coil_completion, b.dim_shift)


def attribution_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coils that got no shift, with the reason; matched rows go to their own table."""
    b = MillBuild(spark, input_dir)
    matched, unmatched = coils.split_attribution(b.shift_attribution)
    sinks.overwrite_table(matched, f"{b.warehouse}/attribution_matched")
    return sinks.overwrite_table(unmatched, f"{b.warehouse}/attribution_quarantine")


def mill_quality_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate all declared checks on the built models; one row per check.

    The report is returned, not enforced; ``MillBuild.checked_build`` fails a
    build whose checks fail.
    """
    return MillBuild(spark, input_dir).quality_report()


def mill_model_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """All models of the batch build, published by name, with their row counts."""
    return MillBuild(spark, input_dir).catalog()


def stg_pdi(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed, cleaned production plan records; every raw row is kept."""
    return MillBuild(spark, input_dir).pdi


def coil_plan_vs_actual(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per coil, planned against measured thickness, width and routing."""
    b = MillBuild(spark, input_dir)
    return coil_plans.coil_plan_vs_actual(b.pdi, b.conversion)


def slab_metal_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per slab, the share of its weight that became coils."""
    b = MillBuild(spark, input_dir)
    return coil_plans.slab_metal_yield(b.pdi, b.conversion)


def shift_calendar_as_of(spark: SparkSession, input_dir: str, at: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The shift calendar as it was known at ``at``."""
    return shifts.shift_calendar_as_of(MillBuild(spark, input_dir).shift_history, at)


def shift_change_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the calendar changed between successive extracts."""
    return shifts.shift_change_log(MillBuild(spark, input_dir).raw("r_shift"))


def shift_calendar_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gaps, overlaps, open, inverted and conflicting calendar entries."""
    return shifts.shift_calendar_anomalies(MillBuild(spark, input_dir).raw("r_shift"))


def coil_shift_version_asof(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shift version at completion time against the one the fact uses."""
    b = MillBuild(spark, input_dir)
    return reports.coil_shift_version_asof(b.fact_coil_completion, b.dim_shift)


def coil_mass_balance_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coils whose derived length fails the mass balance."""
    return reports.coil_mass_balance_check(MillBuild(spark, input_dir).conversion)


def duplicate_coil_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coil ids repeated in the conversion or tracking records."""
    b = MillBuild(spark, input_dir)
    return reports.duplicate_coil_check(b.raw("r_cnvact"), b.raw("r_trkact"))


def negative_duration_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tracked coils with coiler-off before furnace extraction."""
    return reports.negative_duration_check(MillBuild(spark, input_dir).tracking)


def conversion_input_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw records failing staging rules, written to a quarantine table."""
    b = MillBuild(spark, input_dir)
    return sinks.overwrite_table(
        reports.conversion_rule_violations(b.raw("r_cnvact")),
        f"{b.warehouse}/conversion_quarantine",
    )


def conversion_latest_record(spark: SparkSession, input_dir: str) -> DataFrame:
    """The latest conversion record of each coil."""
    return reports.conversion_latest_record(MillBuild(spark, input_dir).raw("r_cnvact"))


def coil_tracking_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Coils with conversion but no tracking records, or the reverse."""
    b = MillBuild(spark, input_dir)
    return reports.coil_tracking_orphans(b.raw("r_cnvact"), b.raw("r_trkact"))


def reject_rate_by_routing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rejected, completed and undecided records per routing code."""
    return reports.reject_rate_by_routing(MillBuild(spark, input_dir).raw("r_cnvact"))


def coil_weight_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weighed against calculated weight per routing code."""
    return reports.coil_weight_reconciliation(MillBuild(spark, input_dir).raw("r_cnvact"))


def reject_reason_pareto(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ranked rejection reasons with shares."""
    return reports.reject_reason_pareto(MillBuild(spark, input_dir).raw("r_cnvact"))


def shift_production_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per shift: completed and rejected coils and reject ratio."""
    b = MillBuild(spark, input_dir)
    return reports.shift_production_summary(b.fact_coil_completion, b.fact_coil_rejection, b.dim_shift)


def daily_coil_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per UTC day: completed and rejected coils and reject ratio."""
    b = MillBuild(spark, input_dir)
    return reports.daily_coil_yield(b.fact_coil_completion, b.fact_coil_rejection)


def crew_group_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per crew group: production totals and shifts worked."""
    b = MillBuild(spark, input_dir)
    return reports.crew_group_summary(b.fact_coil_completion, b.dim_shift)


def hour_shift_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per hour and shift: completed coils and which shift the hour credits."""
    b = MillBuild(spark, input_dir)
    return reports.hour_shift_split(b.fact_coil_completion, b.dim_shift)


def coil_duration_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per crew: median and 95th percentile of process duration."""
    b = MillBuild(spark, input_dir)
    return reports.coil_duration_percentiles(b.fact_coil_completion, b.dim_shift)


def shift_line_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per shift: coils handled, time with and without a coil on the line, most coils at once."""
    b = MillBuild(spark, input_dir)
    return line_load.shift_line_load(b.tracking, b.shifts)


def signal_mart_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """The minute fact of the signal star schema, written with its dimensions, each replaced in full."""
    b = MillBuild(spark, input_dir)
    signals = sinks.overwrite_table(signal_mart.dim_signal(b.raw("signal_master")), f"{b.warehouse}/dim_signal")
    rollup = sig.rollup_1min_extended(b.raw("signals"), F.lit(None).cast("timestamp_ntz"))
    fact = signal_mart.fact_signal_minute(rollup, signals, b.shifts, b.dim_shift)
    return sinks.overwrite_table(fact, f"{b.warehouse}/fact_signal_minute")
