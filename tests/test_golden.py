"""Hand-computed cases: six coils over two shifts, a two-run shift history,
and a late sensor reading."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from rawdata import EPOCH, conversion_row, day, shift_row, write_tables
from rollmill.operators import history as hist
from rollmill.plans import batches, mill


@pytest.fixture()
def coils_dir(spark, scratch):
    conv = [
        conversion_row("C1", day(14, 10), 0, 5300.0, 5400.0),
        conversion_row("C2", day(14, 30), None, 2700.0, 0.0),
        conversion_row("C3", EPOCH, 0, 0.0, 10800.0),
        conversion_row("C4", day(15, 20), 1, 5400.0, 0.0),
        conversion_row("C5", day(22, 30), 2, 0.0, 0.0),
        conversion_row("C6", EPOCH, 0, 5400.0, 5400.0),
    ]
    trk = [
        {"c_coilid": "C1", "gt_fceextracttm": day(13, 35), "gt_dczdotm": day(14, 9, 30)},
        {"c_coilid": "C2", "gt_fceextracttm": day(13, 55), "gt_dczdotm": day(14, 29, 0.5)},
        {"c_coilid": "C3", "gt_fceextracttm": day(14, 40), "gt_dczdotm": EPOCH},
        {"c_coilid": "C4", "gt_fceextracttm": day(14, 45), "gt_dczdotm": day(15, 19)},
    ]
    ext = dt.datetime(2024, 1, 2)
    shifts = [
        shift_row("S1", day(6, 30), day(14, 30), 2, "A", ext),
        shift_row("S2", day(14, 30), day(22, 30), 3, "B", ext),
    ]
    return write_tables(spark, scratch + "/in", r_cnvact=conv, r_trkact=trk, r_shift=shifts)


def _facts(spark, base):
    b = mill.MillBuild(spark, base)
    dim = {r["shift_key"]: r["shift_id"] for r in b.dim_shift.collect()}
    def rows(df):
        return {
            r["coil_id"]: (
                dim.get(r["shift_key"]),
                r["coil_completion_timestamp"],
                r["coil_weight"],
                r["coil_length"],
                r["coil_completion_duration"],
            )
            for r in df.collect()
        }
    return rows(b.fact_coil_completion), rows(b.fact_coil_rejection), b


def test_coil_facts(spark, coils_dir):
    done, rejected, _ = _facts(spark, coils_dir)
    D = Decimal
    assert done == {
        "C1": ("S1", day(14, 10), D("5400.0000"), D("1000.0000"), D("2070.000000")),
        "C2": ("S2", day(14, 30), D("2700.0000"), D("500.0000"), D("2040.500000")),
        "C3": ("S2", day(15, 15), D("10800.0000"), D("2000.0000"), None),
        "C5": (None, day(22, 30), None, None, None),
        "C6": (None, None, D("5400.0000"), D("1000.0000"), None),
    }
    assert rejected == {"C4": ("S2", day(15, 20), None, D("1000.0000"), D("2040.000000"))}


def test_hourly_aggregate(spark, coils_dir):
    rows = {r["hour"]: tuple(r)[1:] for r in mill.hourly_coil_production(spark, coils_dir).collect()}
    D = Decimal
    assert rows == {
        day(14): ("S1", "A", 2, D("8100.0000"), D("1500.0000"), D("4110.500000")),
        day(15): ("S2", "B", 1, D("10800.0000"), D("2000.0000"), None),
        day(22): (None, None, 1, None, None, None),
        None: (None, None, 1, D("5400.0000"), D("1000.0000"), None),
    }


def test_quality_gate_finds_the_planted_faults(spark, coils_dir):
    report = {(r["model"], r["check"], r["columns"]): r["failures"] for r in mill.mill_quality_gate(spark, coils_dir).collect()}
    assert len(report) == 26
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        ("int_coil_shift_attribution", "not_null", "shift_id"): 2,
        ("int_shift_attribution_timestamp", "not_null", "shift_attribution_timestamp_utc"): 1,
        ("int_coil_process_duration", "not_null", "process_duration_seconds"): 1,
        ("fact_coil_completion", "not_null", "coil_completion_timestamp"): 1,
        ("agg_hourly_coil_production", "not_null", "hour"): 1,
    }


def test_quality_gate_enforce_fails_after_reporting(spark, coils_dir):
    from rollmill.operators.quality import QualityGateError, enforce

    with pytest.raises(QualityGateError, match="5 of 26 checks failed"):
        enforce(mill.mill_quality_gate(spark, coils_dir))


def test_batch_build_rerun_is_stable(spark, coils_dir, scratch):
    wh = scratch + "/wh"
    first = sorted(map(tuple, mill.mill_batch_build(spark, coils_dir, wh).collect()), key=str)
    second = sorted(map(tuple, mill.mill_batch_build(spark, coils_dir, wh).collect()), key=str)
    assert first == second
    assert spark.catalog.tableExists("stg_conversion")


def _extract(spark, rows):
    return spark.createDataFrame(rows, "shift_id string, shift_start_timestamp_utc timestamp_ntz, shift_end_timestamp_utc timestamp_ntz, shift_no int, group_name string, shift_start_timestamp_local timestamp_ntz, shift_end_timestamp_local timestamp_ntz")


def test_two_run_snapshot(spark, scratch):
    t1, t2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 2, 1)
    a = day(6)
    def rows(pairs):
        return [(s, a, a, 1, g, a, a) for s, g in pairs]
    root = scratch + "/snap"
    cols = ["shift_start_timestamp_utc", "shift_end_timestamp_utc", "shift_no", "group_name",
            "shift_start_timestamp_local", "shift_end_timestamp_local"]
    hist.apply_snapshot_run(spark, root, _extract(spark, rows([("S1", "A"), ("S2", "B"), ("S3", None), ("S4", "D")])), "shift_id", cols, t1)
    run2 = _extract(spark, rows([("S1", "A"), ("S2", "C"), ("S3", "A"), ("S5", "B")]))
    h = hist.apply_snapshot_run(spark, root, run2, "shift_id", cols, t2)
    got = sorted(((r["shift_id"], r["group_name"], r["dbt_valid_from"], r["dbt_valid_to"]) for r in h.collect()), key=str)
    assert got == sorted([
        ("S1", "A", t1, None),
        ("S2", "B", t1, t2),
        ("S2", "C", t2, None),
        ("S3", "A", t2, None),
        ("S3", None, t1, t2),
        ("S4", "D", t1, None),
        ("S5", "B", t2, None),
    ], key=str)
    again = hist.apply_snapshot_run(spark, root, run2, "shift_id", cols, t2)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, h.collect()), key=str)
    with pytest.raises(hist.SnapshotError):
        hist.apply_snapshot_run(spark, root, run2, "shift_id", cols, t1)
    conflicting = _extract(spark, rows([("S1", "A"), ("S1", "B")]))
    with pytest.raises(ValueError):
        hist.apply_snapshot_run(spark, root, conflicting, "shift_id", cols, dt.datetime(2024, 1, 3))


def _readings(spark, rows):
    return spark.createDataFrame(
        [(d, s, t, v, b, "f", t) for d, s, t, v, b in rows],
        "device_id string, signal_id string, event_timestamp timestamp_ntz, value double, batch_id long, source_file string, arrived_at timestamp_ntz",
    )


def test_late_reading_recomputes_whole_bucket(spark, scratch):
    ts = lambda m, s: dt.datetime(2024, 1, 1, 10, m, int(s), int(round((s - int(s)) * 1e6)))
    first = [("device-001", "temperature", ts(0, 5), 80.0, 1), ("device-001", "temperature", ts(0, 59.999), 82.0, 1),
             ("device-001", "temperature", ts(1, 0), 79.0, 1)]
    late = [("device-001", "temperature", ts(0, 30), 81.0, 2)]
    readings = _readings(spark, first + late)
    table = scratch + "/rollup"
    wh = scratch + "/wh"
    store = scratch + "/received"
    batches.receive(readings, store)
    assert batches.runs(spark, store) == [(1, 1), (2, 2)]
    refreshed = lambda: sorted(map(tuple, spark.read.parquet(table).drop("event_hour").collect()))
    for batch in (1, 2):
        batches.refresh(spark, store, table, batch, batch, wh)
    stored = refreshed()
    got = {r[2].minute: (r[3], r[4], r[5]) for r in stored}
    assert got == {0: (82.0, 80.0, 2), 1: (79.0, 79.0, 1)}
    # Aggregating the late batch alone would give (81, 81, 2); replaying changes nothing.
    batches.refresh(spark, store, table, 2, 2, wh)
    assert refreshed() == stored


def test_a_batch_reads_and_rewrites_only_the_hours_it_touches(spark, scratch):
    at = lambda hour, minute: dt.datetime(2024, 1, 1, hour, minute)
    first = [("d", "s", at(h, 0), float(h), 1) for h in range(8, 12)]
    second = [("d", "s", at(9, 0), 90.0, 2), ("d", "s", at(11, 30), 1.0, 2), (None, "s", at(8, 0), 1.0, 2)]
    store, table = scratch + "/received", scratch + "/rollup"
    batches.receive(_readings(spark, first), store)
    batches.refresh(spark, store, table, 1, 1, scratch)
    before = {f.parent.name: f.name for f in Path(table).glob("*/*.parquet")}
    batches.receive(_readings(spark, second), store)
    seen = batches.seen_readings(spark, store, 2, 2, "event_hour")
    assert {Path(f).parent.name for f in seen.inputFiles()} == {"event_hour=2024010109", "event_hour=2024010111"}
    batches.refresh(spark, store, table, 2, 2, scratch)
    after = {f.parent.name: f.name for f in Path(table).glob("*/*.parquet")}
    assert {hour for hour in after if after[hour] != before[hour]} == {"event_hour=2024010109", "event_hour=2024010111"}
    rows = {(r.event_time_minute.hour, r.event_time_minute.minute): (r.max_value, r.batch_id) for r in spark.read.parquet(table).collect()}
    assert rows == {(8, 0): (8.0, 1), (9, 0): (90.0, 2), (10, 0): (10.0, 1), (11, 0): (11.0, 1), (11, 30): (1.0, 2)}
    # A batch without usable readings touches nothing.
    batches.refresh(spark, store, table, 3, 3, scratch)
