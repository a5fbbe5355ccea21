"""Removal of repeated passages by content-defined chunking.

A gear hash rolls over the UTF-8 bytes of each text: every byte shifts the hash and adds a
fixed random number for its value, so the hash depends on the last 32 bytes only. A chunk
ends where the hash is the least of all within ``RADIUS`` bytes, hence at the same places in
a passage wherever it stands; an insertion moves the cuts near it and no others. Chunks
are compared by a 128-bit digest. The copy in the smallest ``doc_id``, and there the first,
stays; the other copies are repeated. Each match is extended byte by byte to both sides,
as the ends of a passage share their chunks with what stands around it. Only passages of
``MIN_RUN`` bytes or more count, so short phrases stay in place.

Null and empty texts have no chunks and lose nothing. Rows that repeat an id and text
repeat each other. An empty table gives an empty result. Extra columns pass through
``drop_repeated_passages`` unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollmill.llm.tables import read_table, small_batches, text_or_empty, write_working_table

#: Bytes to both sides of a cut without another, and bytes of the longest chunk.
RADIUS, LONGEST = 24, 512
#: Bytes of the shortest repeated passage that is removed.
MIN_RUN = 128
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 32-bit gear hash at every byte, by joining windows of doubling length."""
    hashes = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        joined = hashes.copy()
        joined[width:] += hashes[:-width] << np.uint32(width)
        hashes = joined
    return hashes


def cut(data: bytes) -> list[int]:
    """The ends of the chunks of ``data``."""
    hashes = gear_hashes(np.frombuffer(data, np.uint8))
    around = np.pad(hashes, RADIUS, constant_values=np.uint32(0xFFFFFFFF))
    least, width = around, 1  # of the ``width`` hashes from each place on
    while width < RADIUS:
        step = min(width, RADIUS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # Of equal hashes the first counts, so a long row of one character isn't cut everywhere.
    cuts = np.flatnonzero((hashes < least[: len(data)]) & (hashes <= least[RADIUS + 1 :][: len(data)])) + 1
    ends, last = [], 0
    for end in [*cuts.tolist(), len(data)]:
        while end - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if end > last:
            last = end
            ends.append(last)
    return ends


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, digests = [], []
        for text in batch["text"]:
            data = text.as_py().encode()
            ends = cut(data)
            starts.append([0, *ends])
            digests.append([hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip([0, *ends], ends)])
        yield pa.RecordBatch.from_pydict(
            {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "bounds": pa.array(starts, pa.list_(pa.int32())),
                "digests": pa.array(digests, pa.list_(pa.binary())),
            }
        )


def _equal_bytes(a: bytes, b: bytes, order: str) -> int:
    """How many bytes are equal from the start on (``big``) or up to the end (``little``)."""
    n = min(len(a), len(b))
    a, b = (a[:n], b[:n]) if order == "big" else (a[len(a) - n :], b[len(b) - n :])
    return n - ((int.from_bytes(a, order) ^ int.from_bytes(b, order)).bit_length() + 7) // 8


def extended(matches: DataFrame, chunked: DataFrame, documents: DataFrame) -> DataFrame:
    """``row``, ``start`` and ``end`` of the ``matches``, as far as the bytes around them match too.

    A match stands ``shift`` bytes further on in its row than in ``first_row``. Chunks agree
    again soon after the ends of a passage, so ``LONGEST`` bytes to each side are compared.
    """
    own = matches.select("row", "start", "end")
    source = [F.col("first_row").alias("row"), *((F.col(c) - F.col("shift")).alias(c) for c in ("start", "end"))]
    key = [F.xxhash64("doc_id", "text_hash").alias("key"), "text_hash"]
    places = own.unionByName(matches.select(*source)).distinct().join(chunked.select("row", *key), "row")
    wanted = places.groupBy("key", "text_hash").agg(F.collect_list(F.struct("row", "start", "end")).alias("places"))
    text = text_or_empty()
    texts = documents.select(F.xxhash64("doc_id", F.xxhash64(text)).alias("key"), F.xxhash64(text).alias("text_hash"), F.encode(text, "UTF-8").alias("data"))
    start, end = F.col("place.start"), F.col("place.end")
    around = write_working_table(
        texts.join(wanted, ["key", "text_hash"])
        .select("data", F.explode("places").alias("place"))
        .select(
            "place.*",
            F.substring("data", F.greatest(start - LONGEST, F.lit(0)) + 1, F.least(start, F.lit(LONGEST))).alias("before"),
            F.substring("data", end + 1, F.lit(LONGEST)).alias("after"),
        )
        # Repeated rows bring their places again.
        .dropDuplicates(["row", "start", "end"]),
        "passage-surroundings",
    )

    @F.pandas_udf("before int, after int")
    def equal(before: pd.Series, first_before: pd.Series, after: pd.Series, first_after: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "before": [_equal_bytes(a, b, "little") for a, b in zip(before, first_before)],
                "after": [_equal_bytes(a, b, "big") for a, b in zip(after, first_after)],
            }
        )

    first = around.select(*(F.col(c).alias(f"first_{c}") for c in around.columns))
    pairs = matches.join(around, ["row", "start", "end"]).withColumn("first_start", F.col("start") - F.col("shift")).withColumn("first_end", F.col("end") - F.col("shift"))
    return (
        pairs.join(first, ["first_row", "first_start", "first_end"])
        .select("row", "start", "end", equal("before", "first_before", "after", "first_after").alias("more"))
        .select("row", (F.col("start") - F.col("more.before")).alias("start"), (F.col("end") + F.col("more.after")).alias("end"))
    )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_bytes`` and the ``passages`` to remove.

    A passage has ``start`` and ``end`` in bytes; passages are in order.
    """
    small_batches(documents.sparkSession)
    text = text_or_empty()
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text")
    )
    schema = "row long, doc_id long, text_hash long, bounds array<int>, digests array<binary>"
    chunked = write_working_table(rows.mapInArrow(_chunks, schema), "passage-chunks")
    chunks = chunked.select("row", "doc_id", "bounds", F.posexplode("digests").alias("at", "digest")).select(
        "digest",
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", F.get("bounds", F.col("at")).alias("start")).alias("place"),
        F.get("bounds", F.col("at") + 1).alias("end"),
    )
    first = chunks.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    repeated = chunks.join(first.drop("copies"), "digest").filter("place != first").select(
        "place.row", "place.start", "end", F.col("first.row").alias("first_row"), (F.col("place.start") - F.col("first.start")).alias("shift")
    )

    in_order = Window.partitionBy("row").orderBy("start")
    here, before = (F.struct(at, "first_row", "shift") for at in ("start", "end"))
    starts_run = F.coalesce(F.lag(before).over(in_order) != here, F.lit(True))
    matches = write_working_table(
        repeated.withColumn("new", starts_run.cast("int"))
        .withColumn("run", F.sum("new").over(in_order))
        .groupBy("row", "run", "first_row", "shift")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run"),
        "passage-matches",
    )
    # Matches that overlap or touch are one passage.
    by_start = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        extended(matches, chunked, documents)
        .withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(by_start))
        .groupBy("row", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(F.col("end") - F.col("start") >= MIN_RUN)
    )
    passages = runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"))
    none = F.array().cast(passages.schema["passages"].dataType)
    return chunked.select("row", "doc_id", "text_hash", F.element_at("bounds", -1).alias("n_bytes")).join(passages, "row", "left").select(
        "doc_id", "text_hash", F.col("n_bytes").cast("long"), F.coalesce("passages", none).alias("passages")
    )


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` without their repeated passages, other columns unchanged.

    Where a cut falls inside a character, what is left of the character goes too.
    """
    key = [F.xxhash64("doc_id", "text_hash").alias("key"), "text_hash"]
    # Of rows that repeat id and text, the one that loses least decides for all.
    found = repeated_passages(documents).groupBy(*key).agg(F.min_by("passages", F.size("passages")).alias("passages"))
    text = text_or_empty()
    keyed = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", F.xxhash64(text)).alias("key"), F.xxhash64(text).alias("text_hash"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, passages: pd.Series) -> pd.Series:
        def left(text: str, spans) -> str:
            data, at, parts = text.encode(), 0, []
            for span in spans:
                parts.append(data[at : span["start"]])
                at = span["end"]
            return b"".join([*parts, data[at:]]).decode("utf-8", "ignore")

        return pd.Series([left(t, p) for t, p in zip(texts, passages)], dtype=object)

    joined = keyed.join(found, ["key", "text_hash"])
    clean = F.when(F.size("passages") > 0, without(F.coalesce("document.text", F.lit("")), F.col("passages"))).otherwise(F.col("document.text"))
    return joined.select(*(clean.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns))


def documents_with_repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document the bytes, and how many of them repeat passages of other documents."""
    passages = repeated_passages(read_table(spark, input_dir, "documents"))
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return passages.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("passages").cast("long").alias("n_spans"), "passages")
