"""Table sinks on plain Parquet folders.

Three ways of writing, each safe to rerun:

* ``overwrite_table``: replace a whole table (facts, dimensions).
* ``write_version`` / ``read_latest_version``: append-only history, each run in
  a new folder; readers take the newest committed one.
* ``keyed_upsert``: insert new keys and replace existing ones, rewriting only
  the partitions the update touches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from rollmill.session import small_table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def path_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes below ``path`` and its modification time, in any store that Spark reads."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength(), fs.getFileStatus(p).getModificationTime()


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    ``df`` must not read ``path`` itself.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    reader = df.sparkSession.read.schema(df.schema)
    if partition_by:
        reader = reader.option("basePath", path)
    return reader.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_version(df: DataFrame, root: str, label: str) -> str:
    """Write ``df`` as a new version folder ``{root}/v={label}``.

    A version is committed when Spark's success marker is present, so a
    writer that dies half-way leaves no version readers would take.
    """
    path = f"{root}/v={label}"
    committed = path_exists(df.sparkSession, f"{path}/_SUCCESS")
    # What a writer that died half-way has left is replaced.
    df.write.mode("errorifexists" if committed else "overwrite").parquet(path)
    return path


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write the success marker that makes a multi-part version folder visible."""
    fs, p = _fs(spark, f"{folder}/_SUCCESS")
    fs.create(p, True).close()


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    labels = []
    for name in list_subdirs(spark, root):
        if name.startswith("v=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            labels.append(name[2:])
    return sorted(labels)


def read_latest_version(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{root}/v={versions[-1]}")


class DuplicateKeyError(ValueError):
    """An update set holds the same key more than once."""


def assert_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Fail when two rows of ``df`` share a key (one bounded action)."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"repeated update key {dup[0].asDict()}")


def materialize(df: DataFrame, work_dir: str, name: str) -> DataFrame:
    """Write ``df`` below ``work_dir`` and return it read back.

    Used where a result feeds several actions: it is computed once, and its
    lineage is cut, so a lost executor later re-reads a file instead of
    recomputing from the raw inputs.
    """
    path = f"{work_dir}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Partitions below this many bytes on average get one file each.
SMALL_PARTITION = 32 << 20


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The rows of each value of ``key``, from batches sorted by it; those of one value may come in several parts."""
    for batch in batches:
        runs, begin = pc.run_end_encode(batch.column(key)), 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield value, batch.slice(begin, end - begin)
            begin = end


def _partition_writer(root: str, columns: list[str], file: str):
    """Writes the rows of each ``_folder`` as its only ``file``; yields the folders that hold others, unwritten."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder, writer, begun, others = None, None, None, []

        def finish() -> None:
            if writer is not None:
                writer.close()
                # In one step, so that readers and repeated tasks find a whole file.
                os.replace(begun, f"{root}/{folder}/{file}")

        for name, rows in runs_of(batches, "_folder"):
            if name != folder:
                finish()
                folder, writer = name, None
                os.makedirs(f"{root}/{folder}", exist_ok=True)
                if any(f[0] not in "._" and f != file for f in os.listdir(f"{root}/{folder}")):
                    others.append(folder)
                else:
                    begun = f"{root}/{folder}/.{file}.{uuid.uuid4().hex}"
                    writer = pq.ParquetWriter(begun, rows.select(columns).schema)
            if writer is not None:
                writer.write_batch(rows.select(columns))
        finish()
        yield pa.RecordBatch.from_pydict({"_folder": pa.array(others, pa.string())})

    return write


def _write_new_partitions(df: DataFrame, table_path: str, partition_by: list[str]) -> DataFrame | None:
    """Write the small partitions that a table on a mounted disk lacks; returns the rows still to be written.

    For such a disk Hadoop may start a process for each folder and file that it creates, to set
    their permissions, which takes far longer than writing a few rows.
    """
    fs, path = _fs(df.sparkSession, table_path)
    uri = fs.makeQualified(path).toUri()
    # Other values may need escaping in a folder's name.
    plain = all(isinstance(df.schema[c].dataType, (IntegralType, DateType)) for c in partition_by)
    if uri.getScheme() != "file" or not plain:
        return df
    values = [F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")) for c in partition_by]
    rows = df.withColumn("_folder", F.concat_ws("/", *[F.concat(F.lit(f"{c}="), v) for c, v in zip(partition_by, values)]))
    columns = [c for c in df.columns if c not in partition_by]
    write = _partition_writer(uri.getPath(), columns, f"part-{uuid.uuid4().hex}.parquet")
    unwritten = rows.sortWithinPartitions("_folder").mapInArrow(write, "_folder string").collect()
    if not unwritten:
        return None
    folders = small_table(df.sparkSession, [r.asDict() for r in unwritten], StructType().add("_folder", "string"))
    return rows.join(F.broadcast(folders), "_folder", "left_semi").drop("_folder")


def overwrite_partitions(df: DataFrame, table_path: str, partition_by: list[str]) -> None:
    """Replace the partitions of which ``df``, read from files, has rows.

    Rebalancing splits large partitions over tasks, but puts many small ones into one task,
    which would create all their files by itself.
    """
    count = df.select(*partition_by).distinct().count()
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size < count * SMALL_PARTITION:
        tasks = min(count, 2 * df.sparkSession.sparkContext.defaultParallelism)
        df = _write_new_partitions(df.repartition(tasks, *partition_by), table_path, partition_by)
        if df is None:
            return
    else:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(table_path)


def stored_partitions(spark: SparkSession, table_path: str, updates: DataFrame, partition_by: list[str]) -> DataFrame:
    """The stored rows in the partitions that ``updates`` has rows in."""
    touched = updates.select(*partition_by).distinct()
    stored = read_table(spark, table_path, updates.schema)
    # As literals, the touched partitions (a few hours or dates) prune the scan.
    rows = touched.collect()
    for column in partition_by:
        stored = stored.where(F.col(column).isin(sorted({row[column] for row in rows if row[column] is not None})))
    return stored.join(touched, partition_by, "left_semi") if len(partition_by) > 1 else stored


def keyed_upsert(
    spark: SparkSession,
    table_path: str,
    updates: DataFrame,
    keys: list[str],
    partition_by: list[str],
    work_dir: str,
    check_unique: bool = True,
) -> DataFrame:
    """Insert new keys and replace all other columns of existing keys.

    The update set is written once below ``work_dir`` and checked for
    repeated keys. Only the partitions holding updated keys are read and rewritten;
    stored rows of other keys in them are carried over unchanged, other
    partitions are not touched. Merged partitions are first staged below
    ``work_dir``, so the final overwrite never reads the table it writes; if
    the job dies during that overwrite, rerunning the same upsert restores
    the partitions. Replaying the same updates leaves the table unchanged.
    The copies below ``work_dir`` are deleted once the table is complete.
    """
    schema = updates.schema
    copy = f"{work_dir}/upsert-{uuid.uuid4().hex[:12]}"
    updates.write.parquet(f"{copy}/updates")
    updates = spark.read.schema(schema).parquet(f"{copy}/updates")
    if check_unique:
        assert_unique_keys(updates, keys)
    if path_exists(spark, table_path):
        current = stored_partitions(spark, table_path, updates, partition_by)
        kept = current.join(updates.select(*keys), keys, "left_anti")
        kept.unionByName(updates).write.parquet(f"{copy}/merged")
        updates = spark.read.schema(schema).parquet(f"{copy}/merged")
    overwrite_partitions(updates, table_path, partition_by)
    fs, folder = _fs(spark, copy)
    fs.delete(folder, True)
    return read_table(spark, table_path, schema)
