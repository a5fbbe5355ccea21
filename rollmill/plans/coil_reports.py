"""Reports and checks over the coil data and the published facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollmill.functions.columns import (
    EPOCH,
    compact_timestamp,
    elapsed_seconds,
    measure,
    time_bucket,
    zero_to_null,
)
from rollmill.operators.joins import broadcast_if_small
from rollmill.operators.sequence import exact_quantiles
from rollmill.plans.coils import base_shift_per_hour, coil_length, with_dim_shift
from rollmill.sources.raw import R_CNVACT

FLAG_COLUMNS = ["b_weightopeflag", "b_isrejected", "b_inspectcomp", "b_holdmove", "b_insprequest"]
# Mass per millimetre of width and thickness and metre of length, in kg.
MASS_FACTOR = 0.0027
MASS_TOLERANCE_KG = 0.01


def reject_rate_by_routing(r_cnvact: DataFrame) -> DataFrame:
    """Rejected, completed and undecided records per routing code."""
    flag = F.col("b_isrejected")
    agg = r_cnvact.groupBy(F.col("i_routingcode").alias("routing_code")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(flag == 1).alias("rejected"),
        F.count_if(flag == 0).alias("completed"),
    )
    return agg.select(
        "routing_code",
        "records",
        "rejected",
        "completed",
        (F.col("records") - F.col("rejected") - F.col("completed")).alias("undecided"),
        (F.col("rejected") / F.col("records")).alias("reject_ratio"),
    )


def coil_weight_reconciliation(r_cnvact: DataFrame) -> DataFrame:
    """How the weighed weight departs from the calculated one, per routing code."""
    act, cal = measure("f_coilactwt"), measure("f_coilcalwt")
    diff = (act - cal).cast("decimal(13,4)")
    rows = r_cnvact.where((act != 0) & (cal != 0)).select(
        F.col("i_routingcode").alias("routing_code"), diff.alias("d")
    )
    return rows.groupBy("routing_code").agg(
        F.count(F.lit(1)).alias("pairs"),
        # Exact decimal sums divided once, so the means keep full precision.
        (F.sum("d").cast("double") / F.count(F.lit(1))).alias("mean_difference"),
        (F.sum(F.abs("d")).cast("double") / F.count(F.lit(1))).alias("mean_abs_difference"),
        F.max(F.abs("d")).cast("decimal(13,4)").alias("max_abs_difference"),
        F.count_if(F.abs("d") > 50).alias("over_50kg"),
    )


def _repeats(df: DataFrame, source: str) -> DataFrame:
    """Ids in more than one row, with the number of distinct full rows."""
    repeated = df.where(F.col("c_coilid").isNotNull()).groupBy("c_coilid").count().where(F.col("count") > 1)
    full = df.join(repeated, "c_coilid", "left_semi").groupBy(*df.columns).count()
    return (
        full.groupBy("c_coilid")
        .agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(F.lit(source).alias("source"), F.col("c_coilid").alias("coil_id"), "n", "distinct_rows")
    )


def duplicate_coil_check(r_cnvact: DataFrame, r_trkact: DataFrame) -> DataFrame:
    """Coil ids occurring in more than one row of conversion or tracking."""
    return _repeats(r_cnvact, "r_cnvact").unionByName(_repeats(r_trkact, "r_trkact"))


def negative_duration_check(tracking: DataFrame) -> DataFrame:
    """Tracked coils whose coiler-off time precedes furnace extraction."""
    secs = elapsed_seconds("fce_extract_timestamp_utc", "dc_z_off_timestamp_utc")
    return tracking.select(
        "coil_id",
        "fce_extract_timestamp_utc",
        "dc_z_off_timestamp_utc",
        secs.alias("process_duration_seconds"),
    ).where(F.col("process_duration_seconds") < 0)


def mass_balance_deviation() -> F.Column:
    """Weight minus the mass implied by the dimensions and derived length."""
    implied = (
        F.col("thickness").cast("double")
        * F.col("width").cast("double")
        * F.col("length")
        * F.lit(MASS_FACTOR)
    )
    return F.col("weight").cast("double") - implied


def coil_mass_balance_check(conversion: DataFrame) -> DataFrame:
    """Coils whose derived length does not reproduce their weight within 0.01 kg."""
    rows = coil_length(conversion).withColumn("deviation", mass_balance_deviation())
    return rows.where(F.abs("deviation") >= MASS_TOLERANCE_KG).select(
        "coil_id", "weight", "thickness", "width", "length", "deviation"
    )


def conversion_rule_violations(r_cnvact: DataFrame) -> DataFrame:
    """Each raw record with every staging rule it breaks (one row per rule).

    Rules: bad_local_time, bad_flag, missing_weight, zero_dimension,
    epoch_eject and repeated_row. Records are identified by coil id and
    record time.
    """
    c = F.col
    bad_flag = reduce(
        lambda a, b: a | b,
        [c(f).isNotNull() & ~c(f).isin(0, 1) for f in FLAG_COLUMNS],
    )
    rules = [
        ("bad_local_time", compact_timestamp("c_historykeytm").isNull()),
        ("bad_flag", bad_flag),
        (
            "missing_weight",
            zero_to_null("f_coilactwt").isNull() & zero_to_null("f_coilcalwt").isNull(),
        ),
        (
            "zero_dimension",
            c("f_fmdelthkave").isNull()
            | (c("f_fmdelthkave") == 0)
            | c("f_fmdelwidave").isNull()
            | (c("f_fmdelwidave") == 0),
        ),
        ("epoch_eject", c("gt_ejecttm") == F.lit(EPOCH).cast("timestamp_ntz")),
    ]
    failing = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    per_row = (
        r_cnvact.select("c_coilid", "gt_historykeytm", F.explode(failing).alias("rule"))
        .groupBy("c_coilid", "gt_historykeytm", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    repeated = (
        r_cnvact.groupBy("c_coilid", "gt_historykeytm")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select("c_coilid", "gt_historykeytm", F.lit("repeated_row").alias("rule"), "rows")
    )
    return per_row.unionByName(repeated)


def conversion_latest_record(r_cnvact: DataFrame) -> DataFrame:
    """One raw record per coil: its latest re-inspection, with the row count.

    A grouped ``max_by`` keeps the aggregation partial before the shuffle,
    so a coil id with very many records does not load one task.
    """
    cols = [f.name for f in R_CNVACT.fields]
    agg = (
        r_cnvact.where(F.col("c_coilid").isNotNull())
        .groupBy("c_coilid")
        .agg(
            F.max_by(F.struct(*cols), F.col("gt_historykeytm")).alias("_r"),
            F.count(F.lit(1)).alias("record_count"),
        )
    )
    return agg.select(*[F.col(f"_r.{c}").alias(c) for c in cols], "record_count")


def coil_tracking_orphans(r_cnvact: DataFrame, r_trkact: DataFrame) -> DataFrame:
    """Coil ids present in conversion or tracking but not both."""
    conv = r_cnvact.where(F.col("c_coilid").isNotNull()).groupBy(F.col("c_coilid").alias("coil_id")).agg(
        F.count(F.lit(1)).alias("n_conv")
    )
    trk = r_trkact.where(F.col("c_coilid").isNotNull()).groupBy(F.col("c_coilid").alias("coil_id")).agg(
        F.count(F.lit(1)).alias("n_trk")
    )
    j = conv.join(trk, "coil_id", "full")
    return j.where(F.col("n_conv").isNull() | F.col("n_trk").isNull()).select(
        "coil_id",
        F.when(F.col("n_trk").isNull(), F.lit("no_tracking")).otherwise(F.lit("no_conversion")).alias("side"),
        F.coalesce("n_conv", "n_trk").alias("rows"),
    )


def _both_facts(fact_completion: DataFrame, fact_rejection: DataFrame) -> DataFrame:
    return fact_completion.withColumn("_rejected", F.lit(False)).unionByName(
        fact_rejection.withColumn("_rejected", F.lit(True))
    )


def _yield_aggs() -> list[F.Column]:
    rej = F.col("_rejected")
    return [
        F.count_if(~rej).alias("completed_count"),
        F.count_if(rej).alias("rejected_count"),
        F.sum(F.when(~rej, F.col("coil_weight"))).alias("completed_weight"),
        F.sum(F.when(rej, F.col("coil_weight"))).alias("rejected_weight"),
    ]


def _ratio() -> F.Column:
    return (F.col("rejected_count") / (F.col("completed_count") + F.col("rejected_count"))).alias(
        "reject_ratio"
    )


def shift_production_summary(
    fact_completion: DataFrame, fact_rejection: DataFrame, dim_shift: DataFrame
) -> DataFrame:
    """Per shift worked: completed and rejected counts, weights and reject ratio."""
    rows = with_dim_shift(
        _both_facts(fact_completion, fact_rejection).where(F.col("shift_key").isNotNull()),
        dim_shift,
        "shift_id",
    )
    rej = F.col("_rejected")
    agg = rows.groupBy("shift_id").agg(
        *_yield_aggs(),
        F.sum(F.when(~rej, F.col("coil_length"))).alias("completed_length"),
    )
    crews = broadcast_if_small(
        dim_shift.where(F.col("dbt_valid_to").isNull()).select(
            F.col("shift_id").alias("_sid"), "group_name"
        )
    )
    return agg.join(crews, F.col("shift_id") == F.col("_sid"), "left").select(
        "shift_id",
        "group_name",
        "completed_count",
        "rejected_count",
        "completed_weight",
        "rejected_weight",
        "completed_length",
        _ratio(),
    )


def daily_coil_yield(fact_completion: DataFrame, fact_rejection: DataFrame) -> DataFrame:
    """Per UTC day: completed and rejected counts, weights and reject ratio."""
    rows = _both_facts(fact_completion, fact_rejection).where(
        F.col("coil_completion_timestamp").isNotNull()
    )
    agg = rows.groupBy(F.to_date("coil_completion_timestamp").alias("day")).agg(*_yield_aggs())
    return agg.select(
        "day", "completed_count", "rejected_count", "completed_weight", "rejected_weight", _ratio()
    )


# Leading and trailing white space in any script, including the ideographic
# space U+3000 that Japanese terminals emit.
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def normalise_code(c: F.Column) -> F.Column:
    """Trim white space (Unicode) and upper-case; empty becomes NULL."""
    code = F.upper(F.regexp_replace(c, _EDGE_SPACE, ""))
    return F.when(code != "", code)


def reject_reason_pareto(r_cnvact: DataFrame) -> DataFrame:
    """Rejected records per normalised reason code, ranked, with shares.

    Ranking runs over the per-code totals, one row per code, so the single
    window it needs is bounded by the code list, not by the record count.
    """
    rows = r_cnvact.where(F.col("b_isrejected") == 1).select(
        normalise_code(F.col("c_rejectreasoncode")).alias("reject_reason_code"),
        zero_to_null("f_coilactwt").alias("w"),
    )
    per_code = rows.groupBy("reject_reason_code").agg(
        F.count(F.lit(1)).alias("reject_count"), F.sum("w").alias("reject_weight")
    )
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.desc("reject_count"), F.asc_nulls_last("reject_reason_code"))
    out = per_code.withColumn(
        "share", F.col("reject_count") / F.sum("reject_count").over(everything)
    ).withColumn("rank", F.row_number().over(ranked))
    cum = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("cumulative_share", F.sum("share").over(cum)).select(
        "reject_reason_code", "reject_count", "reject_weight", "share", "rank", "cumulative_share"
    )


def crew_group_summary(fact_completion: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """Per crew: completed coils, weight, length, mean duration, shifts worked."""
    rows = with_dim_shift(fact_completion, dim_shift, "shift_id", "group_name")
    return rows.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("coil_count"),
        F.sum("coil_weight").alias("total_weight"),
        F.sum("coil_length").alias("total_length"),
        F.avg(F.col("coil_completion_duration").cast("double")).alias("mean_duration_seconds"),
        F.count_distinct("shift_id").alias("shift_count"),
    )


def hour_shift_split(fact_completion: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """Completed coils per hour and attributed shift, flagging the credited one."""
    timed = fact_completion.where(F.col("coil_completion_timestamp").isNotNull())
    rows = with_dim_shift(timed, dim_shift, "shift_id").withColumn(
        "hour", time_bucket("hour", "coil_completion_timestamp")
    )
    counts = rows.groupBy("hour", "shift_id").agg(F.count(F.lit(1)).alias("coil_count"))
    base = base_shift_per_hour(timed, dim_shift).select(
        F.col("hour").alias("_h"), F.col("shift_id").alias("_base")
    )
    return counts.join(base, F.col("hour") == F.col("_h")).select(
        "hour",
        "shift_id",
        "coil_count",
        F.col("shift_id").eqNullSafe(F.col("_base")).alias("is_base_shift"),
    )


def coil_duration_percentiles(fact_completion: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """Per crew: exact median and 95th percentile of process duration.

    Percentiles interpolate linearly between neighbouring ranks.
    """
    rows = with_dim_shift(
        fact_completion.where(F.col("coil_completion_duration").isNotNull()),
        dim_shift,
        "group_name",
    )
    d = "coil_completion_duration"
    quantiles = exact_quantiles(rows, "group_name", d, {"median_seconds": 0.5, "p95_seconds": 0.95}, slice_width=60)
    ends = rows.groupBy(F.col("group_name").alias("_g")).agg(F.min(d).alias("min_seconds"), F.max(d).alias("max_seconds"))
    return quantiles.join(ends, F.col("group_name").eqNullSafe(F.col("_g"))).select(
        "group_name", "n", "median_seconds", "p95_seconds", "min_seconds", "max_seconds"
    )


def coil_shift_version_asof(fact_completion: DataFrame, dim_shift: DataFrame) -> DataFrame:
    """Shift version valid at each coil's completion against the current one."""
    rows = with_dim_shift(
        fact_completion.where(F.col("shift_key").isNotNull()), dim_shift, "shift_id"
    )
    versions = broadcast_if_small(
        dim_shift.select(
            F.col("shift_id").alias("_v_shift"),
            F.col("shift_key").alias("asof_shift_key"),
            F.col("dbt_valid_from").alias("_from"),
            F.col("dbt_valid_to").alias("_to"),
        )
    )
    t = F.col("coil_completion_timestamp")
    cond = (
        (F.col("shift_id") == F.col("_v_shift"))
        & (F.col("_from") <= t)
        & (F.col("_to").isNull() | (t < F.col("_to")))
    )
    j = rows.join(versions, cond, "left")
    return j.select(
        "coil_id",
        "coil_completion_timestamp",
        "shift_id",
        F.col("shift_key").alias("current_shift_key"),
        "asof_shift_key",
        F.coalesce(F.col("asof_shift_key") == F.col("shift_key"), F.lit(False)).alias("same_version"),
    )
