"""Compare a job's rows with an independent DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

import rollmill
from rollmill.plans import mill, sensors

SQL_DIR = Path(rollmill.__file__).parent / "plans" / "sql"
TABLES = ["r_cnvact", "r_trkact", "r_pdi","r_shift", "signals", "signal_master", "ingest_manifest"]


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for module in (mill, sensors):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duckdb_rows(input_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{input_dir}/{t}.parquet')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _exact(v):
    """The part of a value compared exactly; floats compare with a tolerance."""
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _floats(r) -> list[float]:
    return [v for v in r if isinstance(v, float)]


def _close(a: list[float], b: list[float], rel: float) -> bool:
    return all(
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
        for x, y in zip(a, b)
    )


def compare(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive comparison; floats may differ by ``rel`` relative."""
    def groups(rows):
        g: dict = {}
        for r in rows:
            g.setdefault(tuple(_exact(v) for v in r), []).append(_floats(r))
        return {k: sorted(v) for k, v in g.items()}

    a, b = groups(spark_rows), groups(sql_rows)
    bad = [k for k in set(a) | set(b) if len(a.get(k, [])) != len(b.get(k, []))]
    if not bad:
        bad = [k for k in a if not all(_close(x, y, rel) for x, y in zip(a[k], b[k]))]
    if not bad:
        return True, f"{len(spark_rows)} rows equal"
    k = bad[0]
    return False, (
        f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows; first differing key {k}: "
        f"spark {a.get(k)}; sql {b.get(k)}"
    )
