"""Exact removal of repeated substrings of a given length.

Every byte goes that is covered by a string of ``LENGTH`` bytes which also starts earlier:
in a smaller ``doc_id``, or before it in the same document. Texts are UTF-8 bytes, matches
don't cross documents, and what counts is the input, not what is left of it.

All strings of ``LENGTH`` bytes are judged, but few need to be written down:

* Each string has a marker, the least hash of the ``MARK``-byte strings in it. Neighbouring
  strings mostly share their marker and form one block. Equal strings have equal markers,
  so a block whose marker occurs nowhere else holds no repetition.
* Of equal blocks with a common marker, the first is kept and the others are covered whole.
* Different blocks with a common marker, as at the ends of a repeated passage, are brought
  together, and their strings are compared byte by byte in the order of their places. Where
  many blocks meet, each string goes to one of several parts by its checksum.

Null and empty texts lose nothing. Rows that repeat both id and text are the same document
and don't repeat each other. An empty table gives an empty result. ``drop_repeated_strings``
passes extra columns through unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.llm.shingles import BASE, U, mix, powers
from rollmill.llm.tables import read_table, small_batches, text_or_empty, write_working_table

LENGTH = 100
MARK = 20
#: Different blocks with one marker whose strings are compared in one part.
BLOCKS_PER_PART = 2000

PLACE = ["doc_id", "copy", "start"]


def cut_blocks(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Blocks of strings with one marker: marker, digest, start, strings, and whether the marker recurs inside."""
    n = len(data) - length + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int32, bool))
    power, inverse = powers(1 << max(12, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, U)
    np.cumsum((np.frombuffer(data, np.uint8) + U(1)) * power[: len(data)], out=sums[1:])
    marks = mix((sums[MARK:] - sums[:-MARK]) * inverse[: len(data) - MARK + 1]) >> U(14)
    least, width, wanted = marks, 1, length - MARK + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    end = np.append(start[1:], n)
    marker = least[start]
    digest = mix((sums[end + length - 1] - sums[start]) * inverse[start] + (end - start).astype(U) * U(BASE))
    # How often the marker stands in the block, from the places of all markers.
    owner = np.repeat(np.arange(len(start)), end - start)
    same = marks[:n] == least  # a marker at the start of one of the block's strings
    inside = np.bincount(owner[same], minlength=len(start))
    last = end - 1
    reach = np.minimum(last[:, None] + np.arange(1, wanted), len(marks) - 1)
    inside += (marks[reach] == marker[:, None]).sum(axis=1)
    return marker.view(np.int64), digest.view(np.int64), start.astype(np.int32), (end - start).astype(np.int32), inside > 1


def _identity() -> list[Column]:
    text = text_or_empty()
    return [F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("copy"), text.alias("text")]


def blocks(documents: DataFrame) -> DataFrame:
    """``marker``, ``digest``, the place, ``strings`` and ``recurs`` of every block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found = [cut_blocks(t.as_py().encode()) for t in part["text"]]
                owner = pa.array(np.repeat(np.arange(part.num_rows), [len(f[0]) for f in found]))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [*columns[:2], part["doc_id"].take(owner), part["copy"].take(owner), *columns[2:]],
                    ["marker", "digest", *PLACE, "strings", "recurs"],
                )

    small_batches(documents.sparkSession)
    return documents.select(*_identity()).mapInArrow(
        run, "marker long, digest long, doc_id long, copy int, start int, strings int, recurs boolean"
    )


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of strings that occurred before in pieces of the same marker and part."""
    group, seen, before = None, set(), None
    for batch in batches:
        found: list[tuple] = []
        for marker, part, doc_id, copy, start, data in zip(*(c.to_pylist() for c in batch.columns)):
            if (marker, part) != group:
                group, seen, before = (marker, part), set(), None
            if (doc_id, copy, start) == before:
                continue  # the same piece again, from a repeated row
            before = doc_id, copy, start
            for at in range(len(data) - LENGTH + 1):
                string = data[at : at + LENGTH]
                if string not in seen:
                    seen.add(string)
                elif found and found[-1][:2] == (doc_id, copy) and found[-1][2] <= start + at <= found[-1][3]:
                    found[-1] = (*found[-1][:3], start + at + LENGTH)
                else:
                    found.append((doc_id, copy, start + at, start + at + LENGTH))
        columns = list(zip(*found)) or [[]] * 4
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*PLACE, "end"])


def repeated_strings(documents: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``copy``) that loses bytes, the ``spans`` it loses; they may overlap."""
    found = blocks(documents)
    shared = found.groupBy("marker").agg(F.count(F.lit(1)).alias("n"), F.max("recurs").alias("any")).filter("n > 1 OR any")
    # Groups are written before a join back to their rows: Spark can then split a group with very many.
    shared = write_working_table(shared.select("marker"), "repeated-markers")
    candidates = write_working_table(found.join(shared, "marker"), "repeated-blocks")

    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), *PLACE)
    firsts = candidates.groupBy("marker", "digest").agg(
        F.min(F.struct(place.alias("place"), "strings")).alias("first"), F.max("recurs").alias("recurs")
    )
    firsts = write_working_table(firsts, "repeated-firsts")
    covered = (
        candidates.join(firsts.select("marker", "digest", "first.place"), ["marker", "digest"])
        .filter(place != F.col("place"))
        .select(*PLACE, (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    )
    meeting = firsts.groupBy("marker").agg(F.count(F.lit(1)).alias("n"), F.max("recurs").alias("any")).filter("n > 1 OR any")
    unlike = firsts.join(meeting.select("marker", F.ceil(F.col("n") / BLOCKS_PER_PART).cast("int").alias("parts")), "marker")
    wanted = unlike.select("marker", "parts", "first.place.doc_id", "first.place.copy", "first.place.start", "first.strings")
    texts = documents.select(*_identity())
    wanted = wanted.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("marker", "parts", "start", "strings")).alias("blocks"))
    same = [F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")), F.col("t.copy") == F.col("w.copy")]
    # A marker with many blocks has its strings dealt out one by one.
    whole = F.array(F.struct("start", "data"))
    one_by_one = F.transform(
        F.sequence(F.lit(0), F.col("strings") - 1),
        lambda at: F.struct((F.col("start") + at).alias("start"), F.substring("data", at + 1, F.lit(LENGTH)).alias("data")),
    )
    cut_out = (
        texts.alias("t")
        .join(wanted.alias("w"), same)
        .select("t.doc_id", "t.copy", F.encode("t.text", "UTF-8").alias("data"), F.explode("w.blocks").alias("block"))
        .select(
            "block.*", "doc_id", "copy", F.substring("data", F.col("block.start") + 1, F.col("block.strings") + LENGTH - 1).alias("data")
        )
        .select("marker", "parts", "doc_id", "copy", F.explode(F.when(F.col("parts") == 1, whole).otherwise(one_by_one)).alias("piece"))
        .select(
            "marker",
            F.when(F.col("parts") > 1, F.crc32("piece.data") % F.col("parts")).otherwise(0).cast("int").alias("part"),
            "doc_id",
            "copy",
            "piece.*",
        )
        .repartition("marker", "part")
        .sortWithinPartitions("marker", "part", F.col("doc_id").asc_nulls_last(), "copy", "start")
    )
    repeated = cut_out.mapInArrow(_compare_strings, "doc_id long, copy int, start int, end int")
    return covered.unionByName(repeated).groupBy("doc_id", "copy").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def merge_spans(spans) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch joined."""
    merged: list[tuple[int, int]] = []
    for span in [] if spans is None else spans:
        start, end = span["start"], span["end"]
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def drop_repeated_strings(documents: DataFrame) -> DataFrame:
    """``documents`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept_bytes`` may end or begin inside a character. Columns of these names are replaced.
    """

    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            data, merged = text.encode(), merge_spans(found)
            bounds = [0, *(b for span in merged for b in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            rows.append((kept, len(data), len(data) - len(kept), len(merged)))
        return pd.DataFrame(rows, columns=["kept_bytes", "n_bytes", "n_removed", "n_spans"])

    new = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
    removed = F.pandas_udf(remove, "kept_bytes binary, n_bytes long, n_removed long, n_spans long")
    spans = repeated_strings(documents)
    others = [c for c in documents.columns if c not in (*new, "doc_id", "text")]
    # Without other columns, Spark can reuse the shuffle of the texts from the search above.
    keyed = documents.select(*_identity(), *([F.struct(*others).alias("others")] if others else []))
    same = [F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")), F.col("t.copy") == F.col("s.copy")]
    return (
        keyed.alias("t")
        .join(spans.alias("s"), same, "left")
        .select(*("t." + c for c in keyed.columns if c != "copy"), removed("t.text", "s.spans").alias("removed"))
        .select("doc_id", "text", *(["others.*"] if others else []), "removed.*")
    )


def documents_without_repeated_strings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document the bytes that repeat earlier strings of 100, and a digest of the rest."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return drop_repeated_strings(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )
