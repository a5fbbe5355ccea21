"""Exact deduplication of documents with streaming state.

A Structured Streaming query reads the documents' files and keeps, for each text
digest, the identifier and the location of the copy that stays and the number of
copies. The state lives in RocksDB on the executors' disks, is saved below the
state folder and never expires, so a later run over the same folder reads only new
files and still knows every earlier text. Wherever a digest has several documents,
their full texts are compared before any is marked as a copy.

Texts are equal when they are identical after lower-casing A-Z; a null text counts
as empty. Of equal texts the row with the largest ``doc_id`` stays (null ids come
last; rows that repeat an id tie-break by file and position, so exactly one stays).
An empty table gives an empty result. Columns besides ``doc_id`` and ``text`` are
not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.llm.tables import ascii_lower, text_or_empty, write_working_table
from rollmill.session import new_work_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else each partition of the state reserves several megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Copies of one text compared with each copy of the text that stays.
COPIES_PER_PART = 1000


def _located(documents: DataFrame) -> DataFrame:
    """Identifier, digest and location of each document."""
    return documents.select(
        "doc_id",
        F.unhex(F.sha2(_folded(), 256)).alias("digest"),
        _location().alias("at"),
    )


def _folded() -> Column:
    return ascii_lower(text_or_empty())


def _location() -> Column:
    return F.struct(
        F.regexp_replace("_metadata.file_path", "^([a-z0-9]+):/+", "$1:/").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def update_state(spark: SparkSession, path: str, state_dir: str) -> DataFrame:
    """Bring the keyed state up to date with the files at ``path`` and return it.

    Columns: ``digest``, ``keep_id``, ``keep_at`` and ``group_size``.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    stream = (
        spark.readStream.schema(spark.read.parquet(path).schema)
        # By default, files a week older than the newest one seen would be skipped.
        .option("maxFileAge", "36500d")
        # As a pattern, the path may name a single file as well as a folder.
        .parquet(f"{folder}/{{{name}}}")
    )
    state = (
        _located(stream)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "at")).alias("keep"), F.count(F.lit(1)).alias("copies"))
    )
    query = (
        state.writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", state_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.format("statestore").load(state_dir).select(
        "key.digest",
        F.col("value.max.doc_id").alias("keep_id"),
        F.col("value.max.at").alias("keep_at"),
        F.col("value.count").alias("group_size"),
    )


def deduplicate(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """One row per document at ``path``, dropped ones too.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (of the lower-cased text). ``state_dir`` defaults to a new folder below the shared one.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        state = update_state(spark, path, state_dir or new_work_dir(spark, "exact-dedup-state"))
        members = write_working_table(
            _located(spark.read.parquet(path)).join(state, "digest"), "exact-dedup-members"
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    stays = (F.col("group_size") == 1) | (F.col("at") == F.col("keep_at"))
    return _result(members.filter(stays), True).unionByName(
        _result(_compare_texts(spark.read.parquet(path), members), False)
    )


def _compare_texts(documents: DataFrame, members: DataFrame) -> DataFrame:
    """The copies, each compared byte by byte with the text that stays.

    The run stops if two texts differ in spite of equal digests. Large groups are
    dealt over several parts, each with its own copy of the text that stays.
    """
    texts = write_working_table(
        documents.select(_location().alias("at"), _folded().alias("folded")).join(
            members.filter("group_size > 1"), "at"
        ),
        "exact-dedup-texts",
    )
    parts = F.col("group_size") / COPIES_PER_PART
    staying = texts.filter(F.col("at") == F.col("keep_at")).select(
        "digest",
        F.explode(F.sequence(F.lit(0), parts.cast("int"))).alias("part"),
        F.col("folded").alias("kept_text"),
    )
    copies = texts.filter(F.col("at") != F.col("keep_at")).withColumn(
        "part", F.pmod(F.xxhash64("at"), parts.cast("int") + 1).cast("int")
    )
    differs = F.raise_error(F.lit("two different texts have the same SHA-256 digest"))
    return copies.join(staying, ["digest", "part"]).withColumn(
        "keep_id",
        F.when(F.col("folded") == F.col("kept_text"), F.col("keep_id")).otherwise(differs.cast("long")),
    )


def _result(members: DataFrame, kept: bool) -> DataFrame:
    return members.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.lit(kept).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return deduplicate(spark, f"{input_dir}/documents.parquet")
