"""Whitening: uncorrelated components of equal spread instead of an embedding's own.

The vectors hold integers, so their sums and products add up exactly in any order. A first
pass gives the means, a second one the products of the centred vectors and with them the
covariance. Its eigenvectors are found by spectral divide and conquer: the polar factor of
the shifted covariance is a sum of two projectors, one on the eigenvectors above the shift
and one on those below. Each half is split on in the same way until it is a multiple of
the identity. The polar factor comes from a dynamically weighted Halley iteration (QDWH).
The covariance has the size of a vector squared, however many vectors there are; the
eigenvectors go to all tasks, which turn their vectors into components.

Vectors that are null or hold nulls take no part; shorter vectors count as ending in zeros.
Repeated rows count as often as they occur. Components without variance can't be scaled and
are null. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.llm.tables import read_table, write_working_table
from rollmill.llm.vectors import exact_sums, is_usable, matrix

EPS = np.finfo(float).eps
COMPONENTS = 32
#: Real components are multiplied by this, rounded down and moved, as integers.
SCALE, OFFSET = 64, 1_000_000
#: Larger components count as this.
LARGEST = float(1 << 40)


class Whitening(NamedTuple):
    """A fitted transform; ``components`` has a column for each, by falling ``variances``."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def centre(self) -> np.ndarray:
        """The means, rounded to integers."""
        return np.array([(2 * s + self.count) // (2 * self.count) for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """What the sums differ from those of vectors at the centre."""
        return [s - self.count * int(c) for s, c in zip(self.sums, self.centre)]

    def spreads(self, components: int) -> np.ndarray:
        """Standard deviations of the first components, NaN where there is none."""
        least = len(self.sums) * EPS * self.variances.max(initial=0)
        own = self.variances[:components]
        return np.sqrt(np.where(own > least, own, np.nan))

    def transform(self, rows: np.ndarray, components: int) -> np.ndarray:
        """The first components of the rows of an integer matrix."""
        centred = rows - self.centre - np.array(self.rest, float) / self.count
        return centred @ self.components[:, :components] / self.spreads(components)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, which has its eigenvectors and their signs."""
    n = len(a)
    x = a / np.linalg.norm(a)
    least = EPS / 2  # a lower bound on the singular values
    for _ in range(20):
        square = least**2
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        u = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(w) * x, np.eye(n))))
        new = v / w * x + (u - v / w) / np.sqrt(w) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        change, x = np.linalg.norm(new - x), new
        least = min(1.0, least * (u + v * square) / (1 + w * square))
        if change < 10 * n * EPS:
            break
    return x


def split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Bases of two invariant subspaces of a symmetric matrix that isn't a multiple of the identity."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    # Eigenvalues lie on both sides of their mean. If one lies on it, a shift beside it separates them.
    for step in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1, 0.2, -0.2, 0.001, -0.001, 1e-4, -1e-4, 1e-6, -1e-6):
        factor = polar_factor(a - (mean + step * spread) * np.eye(n))
        above = (factor + np.eye(n)) / 2
        rank = round(np.trace(above))
        if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e3 * n * EPS:
            break
    rank = min(max(rank, 1), n - 1)
    start, _ = np.linalg.qr(above @ rng.standard_normal((n, rank)))
    basis, _ = np.linalg.qr(above @ start, mode="complete")
    return basis[:, :rank], basis[:, rank:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    rng = np.random.default_rng(0)
    enough = 4 * EPS * np.linalg.norm(a)
    values, vectors = [], []
    parts = [(a, np.eye(len(a)))] if len(a) else []
    while parts:
        part, basis = parts.pop()
        if np.linalg.norm(part - np.trace(part) / len(part) * np.eye(len(part))) <= enough:
            values.extend(np.diag(part))
            vectors.append(basis)
            continue
        for half in split(part, rng):
            inner = half.T @ part @ half
            parts.append(((inner + inner.T) / 2, basis @ half))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack(vectors)[:, order] if vectors else np.zeros((0, 0))


def _products(rows: np.ndarray) -> np.ndarray:
    """The exact inner products of the columns of an integer matrix."""
    if len(rows) * float(np.abs(rows).max(initial=0)) ** 2 < 2**53:
        rows = rows.astype(float)
        return (rows.T @ rows).astype(np.int64)
    rows = rows.astype(object)
    return rows.T @ rows


def fit(vectors: DataFrame) -> Whitening:
    """Means, components and variances over all rows of ``vector``, an array of integers without nulls."""
    vectors = vectors.select("vector")
    count, width = vectors.agg(F.count("vector"), F.max(F.size("vector"))).first()
    width = width or 0
    if not count:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = exact_sums(vectors, lambda batch: matrix(batch.column(0), width).sum(axis=0), width)
    fitted = Whitening(count, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    centre, rest = fitted.centre, fitted.rest
    products = exact_sums(vectors, lambda batch: _products(matrix(batch.column(0), width) - centre).ravel(), width**2)
    # The centre is a whole number; what the means differ from it by is taken off here.
    covariance = np.array(
        [(count * products[i * width + j] - rest[i] * rest[j]) / count**2 for i in range(width) for j in range(width)]
    ).reshape(width, width)
    variances, components = eigenvectors(covariance)
    return fitted._replace(components=components, variances=variances, total_variance=float(np.trace(covariance)))


def _squared_distances(rows: np.ndarray, fitted: Whitening) -> list[int | None]:
    """From the sums, for rows times their number; None where it doesn't fit a long."""
    centred, rest = rows - fitted.centre, np.array(fitted.rest, object)
    farthest = fitted.count * int(np.abs(centred).max(initial=0)) + max(map(abs, fitted.rest), default=0)
    if len(rest) * farthest**2 < 2**63:
        rest = rest.astype(np.int64)
    else:
        centred = centred.astype(object)
    squares = ((fitted.count * centred - rest) ** 2).sum(axis=1)
    return [int(s) if s < 2**63 else None for s in squares]


def whiten(vectors: DataFrame, fitted: Whitening, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and ``whitened`` (array of doubles) of each row of ``vec_id`` and ``vector``.

    ``deviation`` is the exact squared distance from the mean, times the squared number of
    vectors; null where it doesn't fit a long.
    """
    width = len(fitted.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)  # as large as a vector, squared

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(1), width)
            whitened = shared.value.transform(rows, components)
            values = pa.array(whitened.ravel(), pa.float64(), mask=np.isnan(whitened.ravel()))
            ends = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(_squared_distances(rows, shared.value), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), values),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    schema = "vec_id long, deviation long, whitened array<double>"
    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(transform, schema)


def identity_error(vectors: DataFrame, fitted: Whitening, components: int = COMPONENTS) -> float | None:
    """How far the covariance of the whitened vectors is from the identity; None without variance.

    It is measured on the vectors: their components and products are added up as
    multiples of 2**-40.
    """
    used = np.flatnonzero(~np.isnan(fitted.spreads(components)))
    k, width = len(used), len(fitted.sums)
    if not k:
        return None

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        rows = fitted.transform(matrix(batch.column(0), width), components)[:, used]
        sums = np.concatenate((rows.sum(axis=0), (rows.T @ rows).ravel()))
        return np.array([int(m) for m in np.ldexp(sums, 40)], object)

    sums = np.array([s / fitted.count / 2**40 for s in exact_sums(vectors.select("vector"), moments, k + k * k)])
    covariance = sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k])
    return float(np.abs(covariance - np.eye(k)).max())


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, the components of ``embedding`` as integers, where all are finite."""
    usable = embeddings.filter(is_usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>"))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("embedding")))
    bounded = F.transform(padded, lambda c: F.greatest(F.least(c * SCALE, F.lit(LARGEST)), F.lit(-LARGEST)))
    return usable.select("vec_id", F.transform(bounded, lambda c: F.floor(c) + OFFSET).alias("vector"))


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first components of every embedding, whitened over all of them, a row for each component."""
    vectors = write_working_table(integer_vectors(read_table(spark, input_dir, "embeddings")), "whitening-integers")
    fitted = fit(vectors)
    explained = [float(v) for v in fitted.variances[:COMPONENTS] / (fitted.total_variance or np.nan)]
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.nanvl(F.get(shares, F.col("place")), F.lit(None)).alias("explained"),
        F.lit(identity_error(vectors, fitted)).cast("double").alias("identity_error"),
    )
