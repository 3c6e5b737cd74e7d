"""Whitening against an eigenvalue solver, and the bidiagonal solver on hard matrices."""

import numpy as np
import pytest

from barwise.llm import whitening
from barwise.llm.bidiagonal import singular_vectors


def spread(rows):
    rows = rows - rows.mean(axis=0)
    return rows.T @ rows


def hard_matrices():
    draw = np.random.default_rng(1)
    whole = draw.integers(-20, 20, size=(300, 24)).astype(float)
    turn = np.linalg.qr(draw.normal(size=(24, 24)))[0]
    copies = whole.copy()
    copies[:, 5], copies[:, 0], copies[:, 9] = copies[:, 4], 3, 0
    both = np.vstack([np.eye(24), -np.eye(24)])
    return {"whole numbers": whole, "equal and constant columns": copies, "fewer rows than columns": whole[:10],
            "equal values": both, "equal values, turned": both @ turn, "two rows": whole[:2], "equal rows": whole[:1],
            "far scales": draw.normal(size=(300, 24)) * np.logspace(0, -7, 24), "one column": whole[:, :1]}


@pytest.mark.parametrize("name", hard_matrices())
def test_singular_vectors(name):
    rows = hard_matrices()[name]
    width = rows.shape[1]
    square = np.zeros((width, width))
    triangle = np.linalg.qr(rows - rows.mean(axis=0), mode="r")
    square[:len(triangle)] = triangle
    values, vectors = singular_vectors(square)
    product = spread(rows)
    scale = max(np.abs(product).max(), 1)
    assert np.all(np.diff(values) <= 0)
    assert np.allclose(values, np.linalg.eigvalsh(product)[::-1], rtol=1e-12, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(width), atol=1e-10)
    assert np.allclose(product @ vectors, vectors * values, atol=1e-10 * scale)


def test_equals_eigenvectors_of_covariance(spark):
    draw = np.random.default_rng(5)
    rows = (draw.normal(size=(400, 12)) * np.linspace(1, 0.2, 12)).round(4)
    table = [(k, row.tolist(), "x") for k, row in enumerate(rows)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [None] * 12, "x"), (903, [float("nan")] * 12, "x"),
           (904, [float("inf")] * 12, "x"), (905, [1e300] * 12, "x"), (None, rows[0].tolist(), "x"), (0, rows[0].tolist(), "x")]
    docs = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, component string").repartition(7)
    got = whitening.whiten(docs, 5).toPandas()

    x = np.floor(64 * np.vstack([rows, rows[:1], rows[:1]])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 5 * n and set(got.n) == {n}
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-10
    for component, part in got[got.vec_id > 0].groupby("component"):
        part = part.sort_values("vec_id")
        want = (x[1:400] - sums / n) @ vectors[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(want @ part.whitened.to_numpy())
        assert np.allclose(part.whitened, sign * want, atol=1e-8)
        assert np.allclose(part.explained, values[component - 1] / values.sum(), rtol=1e-9)
        assert part.deviation.tolist() == [int(d) for d in ((n * x[1:400] - sums) ** 2).sum(axis=1)]


def test_dimensions_apart_and_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    mixed = [(k, [float(k), float(k * k % 7)]) for k in range(20)] + [(100 + k, [float(k)]) for k in range(10)]
    got = whitening.whiten(spark.createDataFrame(mixed, schema)).toPandas()
    assert got.groupby("n").size().to_dict() == {20: 40, 10: 10}
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 5):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
