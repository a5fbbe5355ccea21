"""Shift calendar jobs: history runs, the shift dimension and calendar audits.

The calendar arrives as successive full extracts. Each extract is applied as
one snapshot run in extract-time order, giving a versioned history from which
the dimension, an as-of calendar and a change log are derived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollmill.functions.columns import surrogate_key
from rollmill.operators import history as hist
from rollmill.operators.joins import time_bin, valid_interval
from rollmill.plans.staging import SHIFT_COLUMNS, stage_shift_rows

SHIFT_KEY = "shift_id"
CHECK_COLUMNS = SHIFT_COLUMNS[1:]
HISTORY_COLUMNS = SHIFT_COLUMNS + hist.SCD_COLUMNS
RAW_COMPARED = [
    "gt_starttime",
    "gt_endtime",
    "i_shiftno",
    "c_groupname",
    "c_locstarttime",
    "c_locendtime",
]


def extract_times(r_shift: DataFrame) -> list[dt.datetime]:
    """The extract times in increasing order: the schedule of snapshot runs.

    One value per extract of the calendar, so the list stays tiny whatever
    the volume of other data.
    """
    rows = r_shift.select("gt_extracttm").distinct().orderBy("gt_extracttm").collect()
    return [r[0] for r in rows]


def staged_extract(r_shift: DataFrame, at: dt.datetime) -> DataFrame:
    """Staged rows of one extract, exact repeats once."""
    one = r_shift.where(F.col("gt_extracttm") == F.lit(at).cast("timestamp_ntz"))
    return stage_shift_rows(one).select(*SHIFT_COLUMNS).distinct()


def snapshot_all_extracts(spark: SparkSession, r_shift: DataFrame, history_root: str) -> DataFrame:
    """Apply every extract not yet applied as a snapshot run, oldest first.

    Runs already persisted under ``history_root`` are skipped, except that
    the newest is replayed, which must change nothing. Returns the history
    after the last run.
    """
    applied = set(hist.applied_runs(spark, history_root))
    times = extract_times(r_shift)
    result = None
    for i, at in enumerate(times):
        label = hist._label(at)
        if label in applied and i < len(times) - 1:
            continue
        result = hist.apply_snapshot_run(
            spark, history_root, staged_extract(r_shift, at), SHIFT_KEY, CHECK_COLUMNS, at
        )
    if result is None:
        raise ValueError("the shift table holds no extract")
    return result.select(*HISTORY_COLUMNS)


def dim_shift(history: DataFrame) -> DataFrame:
    """Every version of the shift history with its surrogate key."""
    return history.select(
        surrogate_key("shift_id", "dbt_valid_from").alias("shift_key"), *HISTORY_COLUMNS
    )


def shift_calendar_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The calendar as known at ``at``: each shift's version valid then."""
    t = F.lit(at).cast("timestamp_ntz")
    return dim_shift(hist.versions_as_of(history, t)).select(
        "shift_id", "shift_key", *SHIFT_COLUMNS[1:], "dbt_valid_from"
    )


def _extract_sequence(r_shift: DataFrame) -> DataFrame:
    """Each extract time with the previous one (NULL for the first).

    One row per extract, so ordering them in one window is bounded by the
    number of extracts, not by data volume.
    """
    w = Window.orderBy("gt_extracttm")
    return (
        r_shift.select("gt_extracttm")
        .distinct()
        .withColumn("prev_extracttm", F.lag("gt_extracttm").over(w))
    )


def shift_change_log(r_shift: DataFrame) -> DataFrame:
    """Shifts added, removed, edited or conflicting between successive extracts."""
    rows = r_shift.select("gt_extracttm", "c_shiftcode", *RAW_COMPARED).distinct()
    seq = F.broadcast(_extract_sequence(r_shift))
    body = F.struct(*RAW_COMPARED)
    cur = rows.groupBy("gt_extracttm", "c_shiftcode").agg(
        F.count(F.lit(1)).alias("n_cur"), F.min(body).alias("cur")
    )
    prev = (
        rows.withColumnRenamed("gt_extracttm", "_prev")
        .join(seq, F.col("_prev") == F.col("prev_extracttm"))
        .groupBy("gt_extracttm", "c_shiftcode")
        .agg(F.count(F.lit(1)).alias("n_prev"), F.min(body).alias("prev"))
    )
    j = cur.join(prev, ["gt_extracttm", "c_shiftcode"], "full")
    differs = [
        F.when(~F.col(f"cur.{c}").eqNullSafe(F.col(f"prev.{c}")), F.lit(c))
        for c in sorted(RAW_COMPARED)
    ]
    empty = F.array().cast("array<string>")
    kind = (
        F.when((F.col("n_cur") > 1) | (F.col("n_prev") > 1), F.lit("conflict"))
        .when(F.col("n_prev").isNull(), F.lit("new"))
        .when(F.col("n_cur").isNull(), F.lit("removed"))
        .when(F.size(F.array_compact(F.array(*differs))) > 0, F.lit("changed"))
    )
    out = j.select(
        "gt_extracttm",
        "c_shiftcode",
        kind.alias("kind"),
        F.when(kind == "changed", F.array_compact(F.array(*differs)))
        .otherwise(empty)
        .alias("changed_columns"),
    )
    return out.where(F.col("kind").isNotNull())


def shift_calendar_anomalies(r_shift: DataFrame, bin_seconds: int = 86400) -> DataFrame:
    """Open, inverted, overlapping, uncovered and conflicting calendar entries."""
    rows = r_shift.select(
        "gt_extracttm", "c_shiftcode", "gt_starttime", "gt_endtime", *RAW_COMPARED[2:]
    ).distinct()
    s, e = F.col("gt_starttime"), F.col("gt_endtime")
    null_ts = F.lit(None).cast("timestamp_ntz")
    null_id = F.lit(None).cast("string")

    def finding(df: DataFrame, kind: str, sid, oid, ps, pe) -> DataFrame:
        return df.select(
            "gt_extracttm",
            F.lit(kind).alias("kind"),
            sid.alias("shift_id"),
            oid.alias("other_shift_id"),
            ps.alias("period_start"),
            pe.alias("period_end"),
        )

    open_ = finding(rows.where(e.isNull()), "open", F.col("c_shiftcode"), null_id, s, null_ts)
    inverted = finding(
        rows.where(e.isNotNull() & (e <= s)), "inverted", F.col("c_shiftcode"), null_id, s, e
    )

    conflict = finding(
        rows.groupBy("gt_extracttm", "c_shiftcode").count().where("count > 1"),
        "conflict",
        F.col("c_shiftcode"),
        null_id,
        null_ts,
        null_ts,
    )

    valid = rows.where(valid_interval(s, e)).select(
        "gt_extracttm", "c_shiftcode", "gt_starttime", "gt_endtime"
    ).distinct()
    # Overlaps: a range self-join made an equi-join on (extract, day bin). A
    # pair is emitted only in the bin where its intersection starts, so each
    # overlapping pair appears once.
    last = e - F.expr("INTERVAL 1 MICROSECOND")
    binned = valid.withColumn(
        "_bin", F.explode(F.sequence(time_bin(s, bin_seconds), time_bin(last, bin_seconds)))
    )
    a = binned.select(*[F.col(c).alias(f"a_{c}") for c in binned.columns])
    b = binned.select(*[F.col(c).alias(f"b_{c}") for c in binned.columns])
    inter_start = F.greatest("a_gt_starttime", "b_gt_starttime")
    inter_end = F.least("a_gt_endtime", "b_gt_endtime")
    pairs = a.join(
        b,
        (F.col("a_gt_extracttm") == F.col("b_gt_extracttm"))
        & (F.col("a__bin") == F.col("b__bin"))
        & (F.col("a_c_shiftcode") < F.col("b_c_shiftcode"))
        & (F.col("a_gt_starttime") < F.col("b_gt_endtime"))
        & (F.col("b_gt_starttime") < F.col("a_gt_endtime")),
    ).where(F.col("a__bin") == time_bin(inter_start, bin_seconds))
    overlap = finding(
        pairs.withColumnRenamed("a_gt_extracttm", "gt_extracttm"),
        "overlap",
        F.col("a_c_shiftcode"),
        F.col("b_c_shiftcode"),
        inter_start,
        inter_end,
    ).distinct()

    # Gaps: islands of covered time per extract. An interval starting after
    # the latest end of all earlier-starting intervals opens a gap.
    w = Window.partitionBy("gt_extracttm").orderBy("gt_starttime", "gt_endtime").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered = valid.withColumn("_reach", F.max("gt_endtime").over(w))
    gap = finding(
        covered.where(F.col("_reach").isNotNull() & (F.col("gt_starttime") > F.col("_reach"))),
        "gap",
        null_id,
        null_id,
        F.col("_reach"),
        F.col("gt_starttime"),
    ).distinct()
    return (
        open_.unionByName(inverted)
        .unionByName(overlap)
        .unionByName(gap)
        .unionByName(conflict)
    )
