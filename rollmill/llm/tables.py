"""What the corpus operators share: reading, working tables and text folding."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.session import new_work_dir

#: Rows and bytes of an Arrow batch sent to Python: texts can be megabytes long.
BATCH_ROWS = 512
BATCH_BYTES = 16 << 20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def write_working_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it ran.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SteppedTable:
    """A working table that each step of a computation writes anew.

    The files of the step before are deleted once the new ones are complete, so the disk
    holds two steps at most.
    """

    def __init__(self, name: str):
        self.name, self.path = name, ""

    def write(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self.path
        self.path = new_work_dir(spark, self.name)
        df.write.parquet(self.path)
        if before:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.schema(df.schema).parquet(self.path)


def small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches that the Python parts of an operator receive."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` also folds letters such as É, so it serves only texts in which every
    character is one byte long; there it is much faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
