"""What the operators on embedding vectors share: which take part, matrices and exact sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width), values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def exact_sums(table: DataFrame, of: Callable[[pa.RecordBatch], np.ndarray], places: int) -> list[int]:
    """The sums over a whole table of the ``places`` integers that ``of`` gives for each batch.

    Integers add up to the same sums in every order, so a task that runs again changes
    nothing. Each task adds up its own rows first; what is shuffled and returned depends on
    the number of tasks and places, not on that of rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(places, object)
        for batch in batches:
            total = total + of(batch).astype(object)
        used = np.flatnonzero(total != 0)
        sums = pa.array([Decimal(total[i]) for i in used], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), sums], ["place", "total"])

    sums = [0] * places
    for place, total in table.mapInArrow(add, "place long, total decimal(38,0)").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = int(total)
    return sums
