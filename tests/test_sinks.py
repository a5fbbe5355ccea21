"""Overwriting tables of many small partitions."""

import os

from pyspark.sql import functions as F

from rollmill.operators import sinks


def _rows(spark, table, schema):
    return sorted(map(tuple, sinks.read_table(spark, table, schema).select("k", "v", "hour").collect()), key=str)


def test_each_new_small_partition_is_one_file(spark, scratch):
    table = f"{scratch}/table"
    first = sinks.materialize(spark.range(600).selectExpr("id AS k", "'old' AS v", "IF(id % 60 = 7, NULL, id % 60) AS hour"), scratch, "first")
    sinks.overwrite_partitions(first, table, ["hour"])
    assert _rows(spark, table, first.schema) == sorted(map(tuple, first.collect()), key=str)
    assert len(os.listdir(table)) == 60
    assert all(len(os.listdir(f"{table}/{folder}")) == 1 for folder in os.listdir(table))
    second = sinks.materialize(spark.range(90).selectExpr("id AS k", "'new' AS v", "50 + id % 20 AS hour"), scratch, "second")
    sinks.overwrite_partitions(second, table, ["hour"])
    kept = first.where("hour < 50 OR hour IS NULL")
    assert _rows(spark, table, first.schema) == sorted(map(tuple, kept.union(second).collect()), key=str)
    assert all(len(os.listdir(f"{table}/hour={hour}")) == 1 for hour in range(60, 70))


def test_small_partitions_that_hold_other_files_are_replaced_too(spark, scratch):
    table = f"{scratch}/table"
    first = sinks.materialize(spark.range(40).selectExpr("id AS k", "'old' AS v", "id % 4 AS hour"), scratch, "first")
    first.where("hour < 2").repartition(3).write.partitionBy("hour").parquet(table)
    sinks.overwrite_partitions(first.where("hour = 2"), table, ["hour"])
    second = sinks.materialize(first.where("hour > 0").withColumn("v", F.lit("new")), scratch, "second")
    sinks.overwrite_partitions(second, table, ["hour"])
    want = first.where("hour = 0").union(second)
    assert _rows(spark, table, first.schema) == sorted(map(tuple, want.collect()), key=str)
