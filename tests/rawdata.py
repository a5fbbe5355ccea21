"""Small raw tables built by the tests."""

from __future__ import annotations

import datetime as dt
import os

from rollmill.sources.raw import RAW_SCHEMAS


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


EPOCH = dt.datetime(1970, 1, 1)


def day(h: int, m: int = 0, s: float = 0.0) -> dt.datetime:
    whole = int(s)
    return dt.datetime(2024, 1, 1, h, m, whole, int(round((s - whole) * 1e6)))


def conversion_row(coil_id, eject, flag, calc, act, thickness=2.0, width=1000.0, hist=None):
    row = {f.name: None for f in RAW_SCHEMAS["r_cnvact"].fields}
    row.update(
        c_piecename=f"{coil_id}-1",
        c_historykeytm="20240101000000",
        gt_historykeytm=hist or day(23),
        c_coilid=coil_id,
        f_fmdelthkave=thickness,
        f_fmdelwidave=width,
        f_coilcalwt=calc,
        f_coilactwt=act,
        gt_ejecttm=eject,
        b_isrejected=flag,
    )
    return row


def shift_row(code, start, end, no, group, extract):
    def local(t):
        return None if t is None else (t + dt.timedelta(hours=9)).strftime("%Y%m%d%H%M%S")

    return {
        "c_shiftcode": code,
        "gt_starttime": start,
        "gt_endtime": end,
        "i_shiftno": no,
        "c_groupname": group,
        "c_locstarttime": local(start),
        "c_locendtime": local(end),
        "gt_extracttm": extract,
    }


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Write each table as ``{folder}/{name}.parquet`` with its raw schema."""
    for name in RAW_SCHEMAS:
        rows = tables.get(name, [])
        schema = RAW_SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
