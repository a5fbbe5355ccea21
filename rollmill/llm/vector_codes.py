"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

A vector is cut into equal parts, and each position has a codebook of its own, refined by
k-means in whole numbers. To find a part's nearest entry again after the entries moved, a
round first tries bounds kept from earlier rounds: the distance to the part's own entry
then, and the least distance to any other. Each bound carries the number of the round it was
measured in, and all codebooks since the first are retained, so a bound is widened by how far
the entries are from where they were in that round. This is at most the sum of their moves
since, and often much less. Only parts whose bounds overlap are compared with all entries.

Vectors, codes and bounds are written after every round, so lost executors cost only the
tasks they ran. Distances are exact integers; ties go to the entry of the lower number.

Vectors that are null or have null or non-finite components take no part. Shorter vectors
count as ending in zeros, up to the longest one's length, rounded up to whole parts. The
codebooks start as the parts of the vectors with the smallest ids (null ids last, ties by the
vectors themselves); a table with fewer vectors than entries gives smaller codebooks. Repeated
rows count as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.llm.tables import SteppedTable, read_table, write_working_table
from rollmill.llm.vectors import exact_sums, is_usable, matrix

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by this and rounded down; they are at most LARGEST from zero then.
SCALE, LARGEST = 4096, 1 << 26
#: What is kept of a part: the number of its entry, the distance to it and to the nearest other
#: one, and the rounds in which these were measured.
STATE = np.dtype([("entry", "u1"), ("near_round", "u1"), ("far_round", "u1"), ("near", "f4"), ("far", "f4")])
#: For rounding of distances kept in single precision.
SLACK = 1e-5


def moves(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How far each entry is now from where it was in each round, and the most that any other entry is.

    ``history`` has the codebooks of all rounds, each of the shape (parts, entries, components).
    """
    now = history[-1]
    own = np.stack([np.sqrt(((now - then).astype(float) ** 2).sum(axis=2)) for then in history])
    others = np.zeros_like(own)
    for entry in range(own.shape[2]):
        others[:, :, entry] = np.delete(own, entry, axis=2).max(axis=2, initial=0)
    return own, others


def find_entries(parts: np.ndarray, state: np.ndarray, history: list[np.ndarray]) -> int:
    """Bring ``state`` up to date with the last codebooks; the number of parts compared with all entries.

    ``parts`` has the shape (vectors, parts, components). Right after the first codebooks,
    ``state`` holds zeros, which prove nothing.
    """
    own, others = moves(history)
    codebooks, now = history[-1], len(history) - 1
    compared = 0
    for p in range(parts.shape[1]):
        kept, values = state[:, p].copy(), parts[:, p]
        far = kept["far"] * (1 - SLACK) - others[kept["far_round"], p, kept["entry"]] * (1 + SLACK)
        near = (kept["near"] + own[kept["near_round"], p, kept["entry"]]) * (1 + SLACK)
        # Where the bounds overlap, the distance to the own entry may settle it.
        unsure = np.flatnonzero(near >= far)
        distance = np.sqrt(((values[unsure] - codebooks[p, kept["entry"][unsure]]) ** 2).sum(axis=1))
        kept["near"][unsure], kept["near_round"][unsure] = distance, now
        unsure = unsure[distance * (1 + SLACK) >= far[unsure]]
        if len(unsure):
            compared += len(unsure)
            squares = ((values[unsure, None] - codebooks[p]) ** 2).sum(axis=2)
            entry = squares.argmin(axis=1)
            kept["entry"][unsure] = entry
            kept["near"][unsure] = np.sqrt(squares[np.arange(len(unsure)), entry])
            squares[np.arange(len(unsure)), entry] = np.iinfo(np.int64).max
            kept["far"][unsure] = np.sqrt(squares.min(axis=1))
            kept["near_round"][unsure] = kept["far_round"][unsure] = now
        state[:, p] = kept
    return compared


def _rows(column: pa.Array, dtype: np.dtype, *shape: int) -> np.ndarray:
    """A column of equally long binary values as an array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def encode(
    vectors: DataFrame, n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors in ``embedding``, and the codebooks they refer to.

    The table has the other columns of ``vectors``, ``code`` (a byte for each part) and
    ``error``, the squared distance between the vector's whole numbers and its code's; columns
    of these names are replaced. At most 256 entries fit in a byte.
    """
    usable = vectors.filter(is_usable(F.col("embedding"))).drop("code", "error")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    size = max(1, -(-longest // n_parts))
    width = size * n_parts
    others = [c for c in usable.columns if c != "embedding"]

    def whole(embeddings: pa.Array) -> np.ndarray:
        scaled = np.floor(matrix(embeddings, width).astype(float) * SCALE)
        return np.clip(scaled, -LARGEST, LARGEST).astype(np.int32)

    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(n_entries).select("embedding").toArrow()
    start = whole(first.column(0).combine_chunks()) if first.num_rows else np.zeros((0, width), np.int32)
    history = [start.reshape(-1, n_parts, size).transpose(1, 0, 2).astype(np.int64)]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole(batch.column(len(others)))
            state = np.zeros((len(rows), n_parts), STATE)
            find_entries(rows.reshape(-1, n_parts, size).astype(np.int64), state, history)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _binary(rows), _binary(state)], names)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, rows, state = batch.columns
            parts, state = _rows(rows, np.int32, n_parts, size).astype(np.int64), _rows(state, STATE, n_parts).copy()
            find_entries(parts, state, history)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _binary(state)], names)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        """Of the parts of each entry: how many, and their components."""
        parts, entries = _rows(batch.column(0), np.int32, n_parts, size), _rows(batch.column(1), STATE, n_parts)["entry"]
        total = np.zeros((n_parts, k, size + 1), np.int64)
        for p in range(n_parts):
            chosen = (entries[:, p] == np.arange(k)[:, None]).astype(np.int64)
            total[p, :, 0], total[p, :, 1:] = chosen.sum(axis=1), chosen @ parts[:, p]
        return total.ravel()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, rows, state = batch.columns
            parts, entries = _rows(rows, np.int32, n_parts, size).astype(np.int64), _rows(state, STATE, n_parts)["entry"]
            error = sum(((parts[:, p] - history[-1][p, entries[:, p]]) ** 2).sum(axis=1) for p in range(n_parts))
            yield pa.RecordBatch.from_arrays([*kept, _binary(entries), pa.array(error, pa.int64())], [*others, "code", "error"])

    k = len(start)
    names = [*others, "parts", "state"]
    kept = usable.select(*others)
    schema = kept.withColumns({"parts": F.lit(b""), "state": F.lit(b"")}).schema
    table = SteppedTable("vector-codes")
    coded = table.write(usable.select(*others, "embedding").mapInArrow(begin, schema))
    for _ in range(rounds if k else 0):
        totals = np.array(exact_sums(coded.select("parts", "state"), sums, n_parts * k * (size + 1)), object)
        totals = totals.reshape(n_parts, k, size + 1)
        means = history[-1].copy()
        for p, entry in zip(*np.nonzero(totals[:, :, 0])):
            means[p, entry] = totals[p, entry, 1:] // totals[p, entry, 0]
        history.append(means)
        coded = table.write(coded.mapInArrow(go_on, schema))
    result = kept.withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}).schema
    return coded.mapInArrow(finish, result), history[-1]


def coded_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings of the same label."""
    codes, codebooks = encode(read_table(spark, input_dir, "embeddings").select("vec_id", "label", "embedding"))
    codes = write_working_table(codes, "vector-codes-coded")
    # Written, the totals have a known size, and a label that most rows have can be split in the join.
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    by_label = write_working_table(by_label, "vector-codes-labels")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
