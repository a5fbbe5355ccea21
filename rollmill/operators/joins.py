"""Join operators.

``point_in_interval_join`` attributes points (coil times, readings) to the
intervals that contain them. Written as a bare range predicate, Spark can only
plan a nested-loop join costing points x intervals. Here every interval is
expanded to the fixed-width time bins it touches, so the join gets an equality
key (the bin) and plans as a hash join; the range test then runs only against
the few intervals of the point's own bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollmill.functions.columns import EPOCH

DAY_SECONDS = 86400


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it small.

    The count stops at ``max_rows + 1`` rows, so the check costs little even
    on a big input. Past the bound the planner keeps its own strategy
    (sort-merge join, adjusted at run time by adaptive execution).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def time_bin(c: Column, bin_seconds: int) -> Column:
    """Index of the ``bin_seconds`` wide bin holding wall-clock time ``c``."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), c)
    return F.floor(micros / F.lit(bin_seconds * 1_000_000)).cast("long")


def valid_interval(start: Column, end: Column) -> Column:
    """A usable interval has both ends and ends after it starts."""
    return start.isNotNull() & end.isNotNull() & (end > start)


def expand_to_bins(
    intervals: DataFrame, start: str, end: str, bin_seconds: int, bin_col: str
) -> DataFrame:
    """One row per (interval, bin it overlaps); invalid intervals are dropped.

    The end is exclusive, so an interval ending exactly on a bin boundary does
    not reach into the next bin.
    """
    s, e = F.col(start), F.col(end)
    last = e - F.expr("INTERVAL 1 MICROSECOND")
    return intervals.where(valid_interval(s, e)).withColumn(
        bin_col, F.explode(F.sequence(time_bin(s, bin_seconds), time_bin(last, bin_seconds)))
    )


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    point_time: str,
    start: str,
    end: str,
    how: str = "left",
    bin_seconds: int = DAY_SECONDS,
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """Pair each point with every interval where ``start <= t < end``.

    With ``how='left'`` a point matching nothing (NULL time, a gap, only
    invalid intervals) stays once with NULL interval columns; a point inside
    k overlapping intervals appears k times. Column names of the two sides
    must not collide. Intervals are the small side (a calendar); they are
    broadcast when a bounded count shows they fit.
    """
    pbin, ibin = "_point_bin", "_interval_bin"
    iv = broadcast_if_small(
        expand_to_bins(intervals, start, end, bin_seconds, ibin), broadcast_rows
    )
    pts = points.withColumn(pbin, time_bin(F.col(point_time), bin_seconds))
    t = F.col(point_time)
    cond = (F.col(pbin) == F.col(ibin)) & (F.col(start) <= t) & (t < F.col(end))
    return pts.join(iv, cond, how).drop(pbin, ibin)
