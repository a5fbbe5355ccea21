"""Scalar column expressions.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source systems write this instant when a time is missing.
EPOCH = dt.datetime(1970, 1, 1, 0, 0, 0)

# Stand-in for a NULL part of a surrogate key, so that NULL and '' differ.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Local time strings are 14 digits: year, month, day, hour, minute, second.
COMPACT_FORMAT = "yyyyMMddHHmmss"

MEASURE_TYPE = "decimal(12,4)"
SECONDS_TYPE = "decimal(18,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tristate_flag(c: str | Column) -> Column:
    """0/1 flag to boolean: 1 is true, 0 is false, anything else NULL.

    A plain cast would turn 2, -1 or 9 into true.
    """
    c = _col(c)
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))


def measure(c: str | Column) -> Column:
    """A floating-point measurement as ``decimal(12,4)``.

    Spark converts a double through its shortest decimal text and rounds half
    away from zero, so 2.00005 becomes 2.0001.
    """
    return _col(c).cast(MEASURE_TYPE)


def zero_to_null(c: str | Column) -> Column:
    """A weight as ``decimal(12,4)``, NULL when it rounds to zero (missing)."""
    m = measure(c)
    return F.when(m != 0, m)


def epoch_to_null(c: str | Column) -> Column:
    """A time, NULL when it is exactly the epoch sentinel."""
    c = _col(c)
    return F.when(c != F.lit(EPOCH).cast("timestamp_ntz"), c)


def compact_timestamp(c: str | Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` wall-clock string; invalid text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(COMPACT_FORMAT)).cast("timestamp_ntz")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Signed seconds from ``start`` to ``end`` with the microsecond fraction.

    Computed exactly as ``decimal(18,6)``; NULL when either time is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return (micros.cast("decimal(20,0)") / F.lit(1000000)).cast(SECONDS_TYPE)


def elapsed_seconds_double(start: str | Column, end: str | Column) -> Column:
    """Signed seconds from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1e6)


def time_bucket(unit: str, c: str | Column) -> Column:
    """Truncate a wall-clock time to ``unit`` ('minute', 'hour', 'day')."""
    return F.date_trunc(unit, _col(c)).cast("timestamp_ntz")


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 of the parts as text joined by '-', a NULL part as a fixed token.

    Timestamps print as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it
    is not zero, trailing zeros dropped.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def null_safe_equal_all(left: list[Column], right: list[Column]) -> Column:
    """True when every pair is equal, NULL counting as equal to NULL."""
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)])
