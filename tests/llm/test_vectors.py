"""Whitening and vector codes against numpy, on small tables made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from rollmill.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code int, place string"


def vectors() -> list[tuple]:
    """Clusters with correlated components, repeated rows, equal vectors, and rows that take no part."""
    rng = np.random.default_rng(7)
    mix = rng.standard_normal((10, 10))
    points = 0.1 * rng.standard_normal((400, 10)) @ mix + rng.integers(0, 4, (400, 1))
    rows = [(int(i), [float(c) for c in v], int(i) % 3) for i, v in enumerate(points.astype(np.float32), 5)]
    rows += [rows[0], rows[0], *((1000 + i, rows[3][1], None) for i in range(90)), (None, rows[5][1], 1), (2000, [0.5, 0.25], 1)]
    bad = [None, [1.0, None], [float("nan")] * 10, [math.inf] + [0.0] * 9]
    return [(*row, 1, "x") for row in rows + [(i, v, 2) for i, v in enumerate(bad)]]


def usable() -> tuple[list[tuple], np.ndarray]:
    rows = [r for r in vectors() if r[1] is not None and all(c is not None and math.isfinite(c) for c in r[1])]
    return rows, np.array([r[1] + [0.0] * (10 - len(r[1])) for r in rows])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(vectors(), SCHEMA).repartition(3).write.parquet(f"{path}/full/embeddings.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/empty/embeddings.parquet")
    spark.createDataFrame([(1, [0.5, 1.0], 1, 1, "x")] * 2, SCHEMA).write.parquet(f"{path}/same/embeddings.parquet")
    return str(path)


def by_id(row):
    return (row[0] is None, row[0] or 0, *map(str, row[1:]))


def test_whitened_components(spark, folder):
    got = whitening.whitened_embeddings(spark, f"{folder}/full").toPandas()
    rows, values = usable()
    x = np.floor(64 * values).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, vectors_ = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ vectors_ / np.sqrt(variances))[:, ::-1]
    assert len(got) == n * 10 and set(got["n"]) == {n}
    assert sorted(set(got["deviation"])) == sorted(set(((n * x - sums) ** 2).sum(axis=1)))
    assert got["identity_error"].max() < 1e-9
    for component, part in got.groupby("component"):
        own = want[:, component - 1]
        assert np.allclose(np.sort(part["whitened"]), np.sort(own), atol=1e-8) or np.allclose(np.sort(part["whitened"]), np.sort(-own), atol=1e-8)
        assert np.allclose(part["explained"], variances[::-1][component - 1] / variances.sum())


def test_whitening_without_variance(spark, folder):
    assert whitening.whitened_embeddings(spark, f"{folder}/empty").count() == 0
    rows = whitening.whitened_embeddings(spark, f"{folder}/same").collect()
    assert len(rows) == 4
    assert all((r.deviation, r.whitened, r.explained, r.identity_error) == (0, None, None, None) for r in rows)


@pytest.mark.parametrize(
    "values",
    [[3.0] + [2.0] * 20 + [1.0], [1e6] + [1.0] * 9, [1.0] * 5, [0.0] * 3, [5.0], list(np.logspace(0, -12, 30)), [1.0, 0.0, -1.0]],
)
def test_eigenvectors_of_close_and_distant_values(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, vectors_ = whitening.eigenvectors(a)
    size = max(np.abs(values).max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size
    assert np.abs(a @ vectors_ - vectors_ * found).max() < 1e-13 * size
    assert np.abs(vectors_.T @ vectors_ - np.eye(len(values))).max() < 1e-13


def plain_codes(rows: np.ndarray, ids: list, parts=8, entries=16, rounds=6):
    """K-means that compares everything with everything."""
    whole = np.floor(4096 * rows).astype(int)
    width = -(-whole.shape[1] // parts)
    whole = np.pad(whole, ((0, 0), (0, width * parts - whole.shape[1]))).reshape(len(rows), parts, width)
    first = sorted(range(len(rows)), key=lambda i: (ids[i] is None, ids[i] or 0, list(rows[i])))[:entries]
    books = whole[first].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squares = ((whole[:, :, None] - books) ** 2).sum(axis=3)
        nearest = squares.argmin(axis=2)
        if step < rounds:
            for p in range(parts):
                for entry in set(nearest[:, p]):
                    chosen = whole[nearest[:, p] == entry, p]
                    books[p, entry] = chosen.sum(axis=0) // len(chosen)
    return nearest, squares.min(axis=2).sum(axis=1), books


def test_codes_equal_plain_k_means(spark, folder):
    got = vector_codes.coded_embeddings(spark, f"{folder}/full").collect()
    rows, values = usable()
    nearest, errors, books = plain_codes(values, [r[0] for r in rows])
    codes = ["".join(f"{c:02x}" for c in row) for row in nearest]
    by_label = {}
    for row, error in zip(rows, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = [(r[0], c, int(e), by_label[r[2]], digest) for r, c, e in zip(rows, codes, errors)]
    assert sorted(map(tuple, got), key=by_id) == sorted(want, key=by_id)


def test_codes_of_few_vectors(spark, folder):
    assert vector_codes.coded_embeddings(spark, f"{folder}/empty").count() == 0
    rows = vector_codes.coded_embeddings(spark, f"{folder}/same").collect()
    assert [(r.code, r.error, r.label_error) for r in rows] == [("00" * 8, 0, 0)] * 2


def test_bounds_settle_most_parts():
    rng = np.random.default_rng(5)
    parts = (rng.integers(0, 8, (3000, 2, 1)) * 1000 + rng.integers(0, 90, (3000, 2, 4))).astype(np.int64)
    history, state = [parts[:16].transpose(1, 0, 2).copy()], np.zeros((3000, 2), vector_codes.STATE)
    compared = []
    for _ in range(6):
        compared.append(vector_codes.find_entries(parts, state, history))
        squares = ((parts[:, :, None] - history[-1]) ** 2).sum(axis=3)
        assert (state["entry"] == squares.argmin(axis=2)).all()
        means = history[-1].copy()
        for p in range(2):
            for entry in set(state["entry"][:, p]):
                chosen = parts[state["entry"][:, p] == entry, p]
                means[p, entry] = chosen.sum(axis=0) // len(chosen)
        history.append(means)
    assert compared[0] == 6000 and compared[-1] < 3000
