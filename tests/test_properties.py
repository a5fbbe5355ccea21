"""Properties of the operators, checked against brute force on small inputs
that the tests build, including odd rows (NULLs, repeats, borders)."""

import datetime as dt
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from rawdata import data_dir
from rollmill.operators import sinks
from rollmill.operators.joins import point_in_interval_join
from rollmill.operators.sequence import exact_quantiles, session_starts, with_previous_time
from rollmill.plans import mill, sensors
from rollmill.plans import signals as sig
from rollmill.streaming.watermarks import batch_watermarks

T0 = dt.datetime(2026, 1, 1)
READING_SCHEMA = (
    "device_id string, signal_id string, event_timestamp timestamp_ntz, value double, "
    "batch_id long, source_file string, arrived_at timestamp_ntz"
)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_binned_interval_join_equals_direct_range_join(spark):
    rnd = random.Random(7)
    points = [(i, at(rnd.uniform(0, 4 * 86400))) for i in range(300)] + [(900, None), (901, at(86400))]
    intervals = []
    for j in range(40):
        s = rnd.uniform(0, 4 * 86400)
        intervals.append((f"I{j}", at(s), at(s + rnd.uniform(600, 40000))))
    intervals += [("open", at(10), None), ("inverted", at(5000), at(4000)), ("edge", at(0), at(86400))]
    p = spark.createDataFrame(points, "pid int, t timestamp_ntz")
    iv = spark.createDataFrame(intervals, "iid string, s timestamp_ntz, e timestamp_ntz")
    binned = sorted(map(tuple, point_in_interval_join(p, iv, "t", "s", "e").select("pid", "iid").collect()), key=str)
    expected = []
    for pid, t in points:
        hits = [iid for iid, s, e in intervals if t is not None and e is not None and s <= t < e]
        expected += [(pid, h) for h in hits] or [(pid, None)]
    assert binned == sorted(expected, key=str)


def test_keyed_upsert_replaces_only_touched_keys_and_replay_is_a_no_op(spark, scratch):
    schema = "k string, d date, v long"
    base = spark.createDataFrame([("a", dt.date(2026, 1, 1), 1), ("b", dt.date(2026, 1, 1), 2), ("c", dt.date(2026, 1, 2), 3)], schema)
    table = scratch + "/t"
    sinks.keyed_upsert(spark, table, base, ["k", "d"], ["d"], scratch)
    upd = spark.createDataFrame([("a", dt.date(2026, 1, 1), 10), ("z", dt.date(2026, 1, 1), 26)], schema)
    first = sorted(map(tuple, sinks.keyed_upsert(spark, table, upd, ["k", "d"], ["d"], scratch).select("k", "d", "v").collect()))
    assert first == [("a", dt.date(2026, 1, 1), 10), ("b", dt.date(2026, 1, 1), 2), ("c", dt.date(2026, 1, 2), 3), ("z", dt.date(2026, 1, 1), 26)]
    again = sorted(map(tuple, sinks.keyed_upsert(spark, table, upd, ["k", "d"], ["d"], scratch).select("k", "d", "v").collect()))
    assert again == first
    dup = spark.createDataFrame([("a", dt.date(2026, 1, 1), 1), ("a", dt.date(2026, 1, 1), 2)], schema)
    with pytest.raises(sinks.DuplicateKeyError):
        sinks.keyed_upsert(spark, table, dup, ["k", "d"], ["d"], scratch)


def test_facts_partition_attribution_rows_and_hours_add_up(spark):
    base = os.path.join(data_dir(), "odd")
    b = mill.MillBuild(spark, base)
    n_attr = b.shift_attribution.count()
    n_done, n_rej = b.fact_coil_completion.count(), b.fact_coil_rejection.count()
    assert n_done + n_rej == n_attr
    assert b.hourly.agg(F.sum("coil_count")).first()[0] == n_done
    assert b.hourly.where(F.col("hour").isNull()).count() <= 1


def test_each_shift_has_one_open_version(spark):
    h = mill.shift_snapshot_run(spark, os.path.join(data_dir(), "odd"))
    bad = h.groupBy("shift_id").agg(F.count_if(F.col("dbt_valid_to").isNull()).alias("n")).where("n != 1")
    assert bad.count() == 0


def _readings(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def _made_up_readings(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = rnd.uniform(0, 3 * 3600)
        late = rnd.choice([0, 0, 0, 120, 700, 1500, 4000])
        arrived = at(t + 5 + late)
        dev = rnd.choice(["d1", "d1", "d2", None])
        sigid = rnd.choice(["s", "s", "S "])
        value = rnd.choice([rnd.uniform(0, 100), None, -9999.0])
        ts = at(t) if rnd.random() > 0.02 else None
        batch = int((arrived - dt.datetime(1970, 1, 1)).total_seconds() // 60)
        rows.append((dev, sigid, ts, value, batch, f"f{batch % 7}", arrived))
    rows += rows[:20]
    return rows


def test_lookback_schedule_equals_running_every_minute(spark, scratch):
    rows = _made_up_readings(250)
    df = _readings(spark, rows).cache()
    first = min(r[6] for r in rows)
    last = max(r[6] for r in rows)
    run = first.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
    state = {}
    collected = df.collect()
    # Brute force: apply every scheduled run in order, keeping the last row per bucket.
    while run <= last + dt.timedelta(minutes=16):
        lo, hi = run - dt.timedelta(minutes=15), run
        groups = {}
        for r in collected:
            if r.device_id is None or r.signal_id is None or r.event_timestamp is None or r.arrived_at > run:
                continue
            m = r.event_timestamp.replace(second=0, microsecond=0)
            if lo <= m < hi:
                groups.setdefault((r.device_id, r.signal_id, m), []).append(r)
        for k, g in groups.items():
            vals = [x.value for x in g if x.value is not None]
            state[k] = (max(vals) if vals else None, min(vals) if vals else None, len(g), max(x.batch_id for x in g), run)
        run += dt.timedelta(minutes=1)
    got = {
        (r.device_id, r.signal_id, r.event_time_minute): (r.max_value, r.min_value, r.record_count, r.latest_batch_id, r.updated_at)
        for r in sig.lookback_schedule_result(df).collect()
    }
    assert got == state


def test_single_lookback_run_floors_the_window(spark):
    rows = [("d", "s", at(59), 1.0, 1, "f", at(60)), ("d", "s", at(61), 2.0, 1, "f", at(62))]
    out = sig.lookback_refresh_run(_readings(spark, rows), at(16 * 60 + 30), 15).collect()
    assert {r.event_time_minute for r in out} == {at(60)}


def _brute_watermarks(rows, delay=15):
    batches = sorted({r[4] for r in rows})
    seen = None
    marks = {}
    for b in batches:
        marks[b] = None if seen is None else seen - dt.timedelta(minutes=delay)
        mx = [r[2] for r in rows if r[4] == b and r[2] is not None]
        if mx:
            seen = max(mx) if seen is None else max(seen, max(mx))
    return marks


def test_batch_watermarks_match_brute_force(spark):
    rows = _made_up_readings(300)
    got = {r.batch_id: r.watermark for r in batch_watermarks(_readings(spark, rows), 15, block=7).collect()}
    assert got == _brute_watermarks(rows)


def _coarse(rows, minutes=10):
    """Group arrival minutes into batches of ``minutes`` to keep streams short."""
    return [(a, b, c, d, e // minutes, f, g) for a, b, c, d, e, f, g in rows]


def _write_batches(spark, rows, folder):
    """One file per batch, modification times in batch order."""
    df = _readings(spark, rows)
    for i, b in enumerate(sorted({r[4] for r in rows})):
        path = f"{folder}/b{i:04d}"
        df.where(F.col("batch_id") == b).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return df


def _brute_sessions(times, gap):
    out, start, last = [], None, None
    for t in sorted(times):
        if last is None or (t - last).total_seconds() >= gap:
            if start is not None:
                out.append(start)
            start = t
        last = t
    if start is not None:
        out.append(start)
    return out


def test_slice_stitched_sessions_and_gaps_match_brute_force(spark):
    rnd = random.Random(2)
    t, times = 0.0, []
    for _ in range(500):
        t += rnd.choice([0, 0.5, 5, 29.999, 30, 31, 400, 7200])
        times.append(at(t))
    df = spark.createDataFrame([("d", "s", x) for x in times], "device_id string, signal_id string, ts timestamp_ntz")
    got = sorted({r.session_start for r in session_starts(df, ["device_id", "signal_id"], "ts", 30, slice_seconds=600).collect()})
    assert got == _brute_sessions(times, 30)
    prev = with_previous_time(df, ["device_id", "signal_id"], "ts", "p", slice_seconds=600).collect()
    ordered = sorted(times)
    expected = sorted(zip(ordered, [None] + ordered[:-1]), key=str)
    assert sorted(((r.ts, r.p) for r in prev), key=str) == expected


def test_top_extremes_plans_a_partial_limit(spark):
    plan = sig.top_extremes(_readings(spark, _made_up_readings(50)))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_reject_model_learns_a_planted_rule(spark):
    rnd = random.Random(4)
    from rollmill.plans import models
    from rollmill.sources.raw import RAW_SCHEMAS

    rows = []
    for i in range(3000):
        thick = rnd.uniform(1.5, 4.0)
        dev = rnd.gauss(0, 0.05)
        rejected = 1 if dev > 0.06 else 0
        row = {f.name: None for f in RAW_SCHEMAS["r_cnvact"].fields}
        row.update(c_coilid=f"H{i:09d}", c_piecename="p", c_historykeytm="20260101000000", gt_historykeytm=T0,
                   f_fmdelthktarg=thick, f_fmdelthkave=thick + dev, f_fmdelwidtarg=1500.0, f_fmdelwidave=1500.0,
                   f_coilcalwt=10000.0, f_coilactwt=10000.0, i_routingcode=11, b_isrejected=rejected)
        rows.append(tuple(row[f.name] for f in RAW_SCHEMAS["r_cnvact"].fields))
    conv = spark.createDataFrame(rows, RAW_SCHEMAS["r_cnvact"])
    trk = spark.createDataFrame([], "coil_id string, fce_extract_timestamp_utc timestamp_ntz, dc_z_off_timestamp_utc timestamp_ntz")
    scored = models.coil_reject_model(conv, trk).collect()
    correct = sum(1 for r in scored if r.prediction == r.label)
    assert len(scored) > 400 and correct / len(scored) > 0.9


def test_anomaly_model_flags_spikes_and_faults(spark):
    from rollmill.plans import models

    rnd = random.Random(8)
    rows = [("d", "s", at(i * 10), rnd.gauss(50, 1), 1, "f", at(i * 10)) for i in range(500)]
    cut = at(4000)
    rows += [("d", "s", at(4100), 90.0, 1, "f", at(4100)), ("d", "s", at(4110), -9999.0, 1, "f", at(4110))]
    master = spark.createDataFrame([("d", "s", "u", "x")], "device_id string, signal_id string, unit string, description string")
    out = models.signal_anomaly_model(_readings(spark, rows), master, cut).where("is_anomaly").collect()
    assert {(r.value, r.reason) for r in out} >= {(90.0, "out_of_range"), (-9999.0, "fault_code")}
    assert len(out) <= 4


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rnd = random.Random(4)
    values = {k: [rnd.choice([rnd.uniform(-500, 5000), 60.0, 1e12]) for _ in range(n)] for k, n in (("a", 1), ("b", 2), (None, 301), ("c", 1000))}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "crew string, seconds double")
    got = exact_quantiles(df, "crew", "seconds", {"low": 0.0, "mid": 0.5, "high": 0.95, "top": 1.0}, 60).collect()
    assert {r.crew: r.n for r in got} == {k: len(vs) for k, vs in values.items()}
    for r in got:
        assert np.allclose([r.low, r.mid, r.high, r.top], np.quantile(values[r.crew], [0, 0.5, 0.95, 1]), rtol=1e-9)


def test_rollup_statement_rerun_changes_nothing(spark, scratch):
    base = os.path.join(data_dir(), "sf0.001")
    first = sorted(map(tuple, sensors.signal_rollup_statement(spark, base, scratch + "/wh").collect()), key=str)
    second = sorted(map(tuple, sensors.signal_rollup_statement(spark, base, scratch + "/wh").collect()), key=str)
    assert first == second and first


def test_coil_signal_profile_counts_readings_inside_each_rolling_span(spark):
    trk = spark.createDataFrame(
        [
            ("C1", at(100), at(400)),
            ("C2", at(300), at(900)),
            ("C2", at(310), at(950)),  # a re-sent row widens the span
            ("C3", dt.datetime(1970, 1, 1), at(500)),  # epoch furnace time: span unknown
            ("C4", at(700), at(600)),  # coiler off before extraction: no span
        ],
        "coil_id string, fce_extract_timestamp_utc timestamp_ntz, dc_z_off_timestamp_utc timestamp_ntz",
    )
    times = [50, 100, 250, 300, 399.999, 400, 600, 949.999, 950, 2000]
    readings = _readings(spark, [("d", "s", at(t), float(t), 1, "f", at(t)) for t in times] + [("d", "s", None, 1.0, 1, "f", at(0))])
    master = spark.createDataFrame([("d", "s", "mm", "x")], "device_id string, signal_id string, unit string, description string")
    got = {r.coil_id: (r.reading_count, r.min_value, r.max_value, r.unit) for r in sig.coil_signal_profile(readings, trk, master).collect()}
    spans = {"C1": (100, 400), "C2": (300, 950)}
    expected = {}
    for coil, (s, e) in spans.items():
        inside = [t for t in times if s <= t < e]
        expected[coil] = (len(inside), float(min(inside)), float(max(inside)), "mm")
    assert got == expected


def test_coil_signal_profile_of_overlapping_spans_equals_brute_force(spark):
    rng = random.Random(5)
    second = [rng.choice([0, 64, 1800, 1801.5, 5000]) + rng.randrange(3600) for _ in range(40)]
    spans = [(f"C{i}", s, s + rng.choice([0.000001, 1, 700, 1900, 2100, 20000])) for i, s in enumerate(second)]
    trk = spark.createDataFrame(
        [(c, at(s), at(e)) for c, s, e in spans],
        "coil_id string, fce_extract_timestamp_utc timestamp_ntz, dc_z_off_timestamp_utc timestamp_ntz",
    )
    taken = [(rng.choice("ab"), s, rng.choice([None, 0.1, 5.0, rng.random()])) for s in second + [rng.randrange(30000) for _ in range(300)]]
    readings = _readings(spark, [("d", g, at(s), v, 1, "f", at(s)) for g, s, v in taken])
    master = spark.createDataFrame([], "device_id string, signal_id string, unit string, description string")
    profile = sig.coil_signal_profile(readings, trk, master)
    expected = {}
    for coil, start, end in spans:
        for g in "ab":
            inside = [(s, v) for name, s, v in taken if name == g and at(start) <= at(s) < at(end)]
            values = [v for _, v in inside if v is not None]
            if inside:
                expected[coil, g] = (
                    len(inside), len(values),
                    pytest.approx(statistics.mean(values)) if values else None,
                    pytest.approx(statistics.stdev(values)) if len(values) > 1 else None,
                    min(values, default=None), max(values, default=None), at(min(inside, key=lambda r: r[0])[0]), at(max(inside, key=lambda r: r[0])[0]),
                )
    assert {(r.coil_id, r.signal_id): tuple(r)[3:11] for r in profile.collect()} == expected
    # Pairing each reading with each coil around it would grow with the square of both.
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "<" in line]
