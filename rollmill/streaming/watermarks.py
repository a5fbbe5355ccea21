"""Event-time watermarks as a micro-batch engine applies them.

Before micro-batch b the watermark is the greatest event time seen in the
earlier micro-batches minus the allowed delay. Here each ingestion batch is
one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_watermarks(
    readings: DataFrame, delay_minutes: int = 15, batch: str = "batch_id", block: int = 1440
) -> DataFrame:
    """Per batch id, the watermark in force when that batch is processed.

    The running maximum over earlier batches is computed in two levels so
    that no single task orders every batch: batches are grouped in blocks of
    ``block`` consecutive ids (a day of arrival minutes); a window per block
    gives the maximum before each batch inside its block, and a small window
    over the per-block maxima carries the earlier blocks.
    """
    per_batch = readings.groupBy(batch).agg(F.max("event_timestamp").alias("_bmax")).withColumn(
        "_block", F.floor(F.col(batch) / F.lit(block))
    )
    inside = Window.partitionBy("_block").orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    within = per_batch.withColumn("_before_in_block", F.max("_bmax").over(inside))
    per_block = per_batch.groupBy("_block").agg(F.max("_bmax").alias("_blockmax"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_block", F.max("_blockmax").over(earlier).alias("_before_block"))
    delay = F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    return within.join(F.broadcast(carried), "_block").select(
        batch,
        (F.greatest("_before_in_block", "_before_block") - delay).alias("watermark"),
    )


def to_event_time(df: DataFrame, col: str = "event_timestamp", out: str = "event_time") -> DataFrame:
    """Watermarks need a zoned timestamp; under a UTC session it is the same instant."""
    return df.withColumn(out, F.col(col).cast("timestamp"))
