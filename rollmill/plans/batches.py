"""Incremental minute rollup: each ingestion batch recomputes only what it touched.

Received readings are stored by the hour (or date) of their event time, and an index names
the hours in which each batch has readings. A run reads and rewrites those hours only,
however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.operators import sinks
from rollmill.plans import signals as sig


def receive(readings: DataFrame, store: str, partition: str = sig.ROLLUP_PARTITION) -> None:
    """Add ``readings`` to the ``store`` and their batches to its index.

    Readings received again after a failure change no maximum, minimum or latest batch.
    Those without a batch or a part of their bucket's key are left out.
    """
    rows = sig.usable(readings).where(F.col("batch_id").isNotNull())
    rows = sig.with_rollup_partition(rows, partition, "event_timestamp")
    rows.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(f"{store}/readings")
    rows.select("batch_id", partition).distinct().write.mode("append").parquet(f"{store}/index")


def runs(spark: SparkSession, store: str, batches: int = 1) -> list[tuple[int, int]]:
    """First and last batch of each run, oldest first, when a run takes the batches that fall
    into a span of ``batches`` consecutive ids."""
    span = F.floor(F.col("batch_id") / F.lit(batches)).alias("span")
    ends = spark.read.parquet(f"{store}/index").groupBy(span).agg(F.min("batch_id"), F.max("batch_id"))
    return [(first, last) for _, first, last in ends.orderBy("span").collect()]


def seen_readings(spark: SparkSession, store: str, first: int, last: int, partition: str) -> DataFrame | None:
    """What had arrived by batch ``last`` in the partitions that ``first`` to ``last`` touch."""
    index = spark.read.parquet(f"{store}/index").where(F.col("batch_id").between(first, last))
    touched = sorted(row[0] for row in index.select(partition).distinct().collect())
    if not touched:
        return None
    # Only these folders are listed, not the whole history.
    folders = [f"{store}/readings/{partition}={value}" for value in touched]
    return spark.read.option("basePath", f"{store}/readings").parquet(*folders).where(F.col("batch_id") <= last)


def refresh(
    spark: SparkSession, store: str, table: str, first: int, last: int, work_dir: str, partition: str = sig.ROLLUP_PARTITION
) -> None:
    """Bring the rollup in ``table`` up to date with the batches ``first`` to ``last``.

    Every bucket they touch is recomputed from all its readings so far and replaced whole.
    """
    seen = seen_readings(spark, store, first, last, partition)
    if seen is None:
        return
    # The latest batch of a bucket tells whether this run touched it.
    updates = sig.rollup_1min(seen).where(F.col("batch_id") >= first)
    sinks.keyed_upsert(spark, table, sig.with_rollup_partition(updates, partition), sig.BUCKET, [partition], work_dir)
