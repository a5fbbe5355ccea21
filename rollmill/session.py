"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def prepare(spark: SparkSession) -> SparkSession:
    """Set what every job relies on: UTC wall clocks and adaptive execution.

    All times are UTC wall clocks stored as ``timestamp_ntz``. Truncation and
    interval arithmetic only give wall-clock results under a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Listing a table of many partitions: a few folders per core and task, not a task for each.
    tasks = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables a job persists between its steps (history runs, staged upserts,
    checkpoints) live below it, so every executor and a restarted driver see
    them. A machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one invocation of a job."""
    return f"{shared_dir(spark)}/rollmill/{name}-{uuid.uuid4().hex[:12]}"


def small_table(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """A few ``rows`` known to the driver, or none, as a table.

    Handed over in Arrow's format they are part of the plan, so Spark starts no Python worker
    to read them and leaves out joins with an empty table.
    """
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema=to_arrow_schema(schema)), schema)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
