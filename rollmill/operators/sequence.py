"""Ordered operators per key that stay balanced under a hot key.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; one sensor may carry a large share of all readings. These operators
split each key's timeline into fixed time slices and window within
``(key, slice)``. Only a per-slice summary (one row per key and slice) is
ordered per key, to carry the previous slice's last value across the border.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollmill.operators.joins import time_bin

SLICE = "_slice"


def with_previous_time(
    df: DataFrame, keys: list[str], ts: str, out: str = "prev_ts", slice_seconds: int = 3600
) -> DataFrame:
    """Add the time of the previous row of the same key (NULL for the first).

    Rows with equal times are consecutive, so a repeat's previous time is its
    own time. ``ts`` must be non-NULL.
    """
    sliced = df.withColumn(SLICE, time_bin(F.col(ts), slice_seconds))
    w = Window.partitionBy(*keys, SLICE).orderBy(ts)
    inner = sliced.withColumn(out, F.lag(ts).over(w))
    last_per_slice = sliced.groupBy(*keys, SLICE).agg(F.max(ts).alias("_slice_last"))
    wk = Window.partitionBy(*keys).orderBy(SLICE)
    carry = last_per_slice.select(
        *keys, SLICE, F.lag("_slice_last").over(wk).alias("_carry")
    )
    return (
        inner.join(carry, [*keys, SLICE], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
        .drop("_carry")
    )


def session_starts(
    df: DataFrame,
    keys: list[str],
    ts: str,
    gap_seconds: float,
    out: str = "session_start",
    slice_seconds: int = 3600,
) -> DataFrame:
    """Tag each row with the start time of its session.

    A row opens a new session when it comes ``gap_seconds`` or more after the
    previous row of its key; otherwise it joins the current one. Sessions
    running across slice borders are stitched through per-slice summaries.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds * 1_000_000)} MICROSECONDS")
    prev = with_previous_time(df, keys, ts, "_prev", slice_seconds)
    tagged = prev.withColumn(
        "_is_start", F.col("_prev").isNull() | (F.col(ts) >= F.col("_prev") + gap)
    )
    start_if = F.when(F.col("_is_start"), F.col(ts))
    # A range, so that rows with equal times find the same start.
    w = Window.partitionBy(*keys, SLICE).orderBy(ts).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = tagged.withColumn("_inner_start", F.max(start_if).over(w))
    per_slice = tagged.groupBy(*keys, SLICE).agg(F.max(start_if).alias("_slice_start"))
    wk = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(*keys, SLICE, F.max("_slice_start").over(wk).alias("_carry"))
    return (
        inner.join(carry, [*keys, SLICE], "left")
        .withColumn(out, F.coalesce(F.col("_inner_start"), F.col("_carry")))
        .drop("_prev", "_is_start", "_inner_start", "_carry", SLICE)
    )


def exact_quantiles(df: DataFrame, key: str, value: str, quantiles: dict[str, float], slice_width: float) -> DataFrame:
    """For each ``key``, ``n`` rows and the named ``quantiles`` of ``value``, interpolated linearly.

    Rows are counted by value, then by slices of ``slice_width``. The slices tell where the
    wanted ranks lie, so only the values in those slices are put in order. ``value`` must be
    non-NULL; a NULL key is a key of its own.
    """
    counts = df.groupBy(key, F.col(value).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_count"))
    counts = counts.withColumn(SLICE, F.floor(F.col("_value") / slice_width))
    of_key = Window.partitionBy(key)
    slices = (
        counts.groupBy(key, SLICE)
        .agg(F.sum("_count").alias("_in_slice"))
        .withColumn("n", F.sum("_in_slice").over(of_key))
        .withColumn("_end", F.sum("_in_slice").over(of_key.orderBy(SLICE)))
    )
    # Each quantile lies between two ranks (from 0), nearer to the one of greater share.
    ranks = []
    for name, q in quantiles.items():
        at = F.lit(q) * (F.col("n") - 1)
        upper = at - F.floor(at)
        for rank, share in ((F.floor(at), 1 - upper), (F.floor(at) + 1, upper)):
            ranks.append(F.struct(F.lit(name).alias("name"), rank.alias("rank"), share.alias("share")))
    wanted = (
        slices.withColumn("_wanted", F.explode(F.array(*ranks)))
        .where("_wanted.share > 0 AND _wanted.rank < _end AND _wanted.rank >= _end - _in_slice")
        .select(F.col(key).alias("_key"), F.col(SLICE).alias("_wanted_slice"), "n", "_wanted", (F.col("_end") - F.col("_in_slice")).alias("_before"))
    )
    found = counts.join(wanted, F.col(key).eqNullSafe(F.col("_key")) & (F.col(SLICE) == F.col("_wanted_slice")))
    through = F.col("_before") + F.sum("_count").over(Window.partitionBy(key, "_wanted").orderBy("_value"))
    values = (
        found.withColumn("_through", through)
        .where("_through > _wanted.rank")
        .groupBy(key, "n", "_wanted")
        .agg(F.min("_value").alias("_value"))
    )
    part = F.col("_wanted.share") * F.col("_value")
    return values.groupBy(key, "n").agg(*[F.sum(F.when(F.col("_wanted.name") == name, part)).alias(name) for name in quantiles])
