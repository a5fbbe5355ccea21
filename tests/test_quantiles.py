"""Approximate percentiles stay within their rank-error bound."""

import bisect
import os

import pandas as pd

from rawdata import data_dir
from rollmill.plans import sensors


def _within(values: list[float], got: float, q: float, tol: float = 0.01) -> bool:
    """``got`` is one of ``values`` and some rank it takes is within tol*n of q*n.

    One extra rank is allowed: ranks are whole numbers, so for a small group
    (one value: rank 1 against q*n = 0.5) no value could meet tol*n alone.
    """
    v = sorted(values)
    n = len(v)
    lo = bisect.bisect_left(v, got) + 1
    hi = bisect.bisect_right(v, got)
    if lo > hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= tol * n + 1 + 1e-9


def test_hourly_value_quantiles(spark):
    base = os.path.join(data_dir(), "odd")
    got = sensors.signal_hourly_quantiles_approx(spark, base).toPandas()
    raw = pd.read_parquet(os.path.join(base, "signals.parquet"))
    raw = raw.dropna(subset=["device_id", "signal_id", "event_timestamp", "value"])
    raw["hour"] = raw["event_timestamp"].dt.floor("h")
    groups = {k: g["value"].tolist() for k, g in raw.groupby(["device_id", "signal_id", "hour"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.device_id, r.signal_id, r.hour)]
        assert r.value_count == len(vals)
        for q, col in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _within(vals, col, q), (r, q)


def test_arrival_delay_quantiles(spark):
    base = os.path.join(data_dir(), "odd")
    got = sensors.arrival_delay_quantiles_approx(spark, base).toPandas()
    raw = pd.read_parquet(os.path.join(base, "signals.parquet"))
    raw = raw.dropna(subset=["device_id", "event_timestamp"])
    raw["delay"] = (raw["arrived_at"] - raw["event_timestamp"]).dt.total_seconds()
    raw["day"] = raw["arrived_at"].dt.date
    groups = {k: g["delay"].tolist() for k, g in raw.groupby(["device_id", "signal_id", "day"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.device_id, r.signal_id, r.day)]
        assert r.reading_count == len(vals)
        assert _within(vals, r.p50_delay_seconds, 0.5) and _within(vals, r.p99_delay_seconds, 0.99)
