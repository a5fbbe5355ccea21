"""Type-2 slowly changing history ("snapshot") of a keyed table.

Each run compares the current extract with the open version of every key:

* a new key opens a version valid from the run time;
* a key whose tracked columns changed (NULL equals NULL, a change to or from
  NULL counts) has its open version closed at the run time and a new version
  opened;
* unchanged keys, and keys missing from the extract, are left as they are.

History is persisted after every run in a new version folder and never
rebuilt from scratch, because closed versions cannot be recovered from the
source once it has changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from rollmill.functions.columns import null_safe_equal_all, surrogate_key
from rollmill.operators import sinks

SCD_ID, UPDATED_AT, VALID_FROM, VALID_TO = (
    "dbt_scd_id",
    "dbt_updated_at",
    "dbt_valid_from",
    "dbt_valid_to",
)
SCD_COLUMNS = [SCD_ID, UPDATED_AT, VALID_FROM, VALID_TO]


class SnapshotError(ValueError):
    """A snapshot run was refused (conflicting extract or run out of order)."""


def history_schema(current_schema: StructType) -> StructType:
    fields = list(current_schema.fields) + [
        StructField(SCD_ID, StringType(), True),
        StructField(UPDATED_AT, TimestampNTZType(), True),
        StructField(VALID_FROM, TimestampNTZType(), True),
        StructField(VALID_TO, TimestampNTZType(), True),
    ]
    return StructType(fields)


def _open_version(current: DataFrame, key: str, run: F.Column) -> DataFrame:
    cols = [F.col(c) for c in current.columns]
    return current.select(
        *cols,
        surrogate_key(F.col(key), run).alias(SCD_ID),
        run.alias(UPDATED_AT),
        run.alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
    )


def snapshot_step(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    check_cols: list[str],
    run_ts: dt.datetime,
) -> DataFrame:
    """History after applying one extract ``current`` at ``run_ts``.

    ``current`` must hold one row per key. The result is lazy; persist it
    before the next run reads it.
    """
    run = F.lit(run_ts).cast("timestamp_ntz")
    data_cols = current.columns
    if history is None:
        return _open_version(current, key, run)

    open_rows = history.where(F.col(VALID_TO).isNull())
    closed_rows = history.where(F.col(VALID_TO).isNotNull())
    h = open_rows.select(*[F.col(c).alias(f"h__{c}") for c in open_rows.columns])
    c = current.select(*[F.col(x).alias(f"c__{x}") for x in data_cols])
    j = h.join(c, F.col(f"h__{key}") == F.col(f"c__{key}"), "full")

    in_h = F.col(f"h__{key}").isNotNull()
    in_c = F.col(f"c__{key}").isNotNull()
    same = null_safe_equal_all(
        [F.col(f"h__{x}") for x in check_cols], [F.col(f"c__{x}") for x in check_cols]
    )
    changed = in_h & in_c & ~same

    hist_cols = history.columns
    kept = j.where(in_h & ~changed).select(*[F.col(f"h__{x}").alias(x) for x in hist_cols])
    closed_now = j.where(changed).select(
        *[
            (run if x == VALID_TO else F.col(f"h__{x}")).alias(x)
            for x in hist_cols
        ]
    )
    opened = _open_version(
        j.where(changed | (in_c & ~in_h)).select(
            *[F.col(f"c__{x}").alias(x) for x in data_cols]
        ),
        key,
        run,
    )
    return closed_rows.unionByName(kept).unionByName(closed_now).unionByName(opened)


def _label(run_ts: dt.datetime) -> str:
    """Version folder label of a run; labels sort in run-time order."""
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


def applied_runs(spark: SparkSession, history_root: str) -> list[str]:
    """Labels of the runs already persisted, oldest first."""
    return sinks.committed_versions(spark, history_root)


def apply_snapshot_run(
    spark: SparkSession,
    history_root: str,
    current: DataFrame,
    key: str,
    check_cols: list[str],
    run_ts: dt.datetime,
) -> DataFrame:
    """Apply one extract as a snapshot run and persist the new history.

    Every run, even one that changes nothing, is persisted as its own version
    folder, so the folder list is the run log. Refuses an extract with two
    different rows for one key and a run earlier than the last applied run.
    Replaying the last run is allowed and must leave the history unchanged.
    Returns the persisted history.
    """
    current = current.distinct()
    sinks.assert_unique_keys(current, [key])
    schema = history_schema(current.schema)
    runs = applied_runs(spark, history_root)
    label = _label(run_ts)
    history = sinks.read_latest_version(spark, history_root, schema)
    if runs and label < runs[-1]:
        raise SnapshotError(f"run at {run_ts} is earlier than the last applied run")
    step = snapshot_step(history, current, key, check_cols, run_ts)
    if runs and label == runs[-1]:
        if step.exceptAll(history).limit(1).count() or history.exceptAll(step).limit(1).count():
            raise SnapshotError(f"a different extract was already applied at {run_ts}")
        return history
    path = sinks.write_version(step.select(*schema.names), history_root, label)
    return spark.read.schema(schema).parquet(path)


def versions_as_of(history: DataFrame, at: F.Column) -> DataFrame:
    """Versions valid at time ``at``: ``valid_from <= at < valid_to``."""
    return history.where(
        (F.col(VALID_FROM) <= at) & (F.col(VALID_TO).isNull() | (at < F.col(VALID_TO)))
    )
