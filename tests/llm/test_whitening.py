"""Whitening against numpy's eigenvectors, and the slicing against matrices with known spectra."""

import math

import numpy as np
import pytest

from reelmart.llm.whitening import count_above, leading_components, tridiagonal, whitened


def matrix_with(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [9.0, 5, 4, 1, 0.5, 0.1], [3.0, 3, 3, 1, 1], [1.0, 1 - 1e-9, 1 - 2e-9, 0.5], [7.0], [2.0, 1], [1e9, 1.0, 1e-3],
    [4.0, 2, 0, 0, 0], list(np.linspace(1, 2, 40))])
def test_components_of_known_spectra(values):
    for matrix in (matrix_with(values), np.diag(values)):
        found, vectors = leading_components(matrix, 8)
        wanted = [v for v in sorted(values, reverse=True) if v][:8]
        np.testing.assert_allclose(found, wanted, rtol=1e-12, atol=1e-14 * max(values))
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-13)
        np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=1e-13 * max(values))


def test_counts_equal_the_spectrum():
    matrix = matrix_with(list(range(1, 21)))
    diagonal, side = tridiagonal(matrix)
    assert [count_above(diagonal, side, k + 0.5) for k in range(21)] == list(range(20, -1, -1))


def test_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(600, 12)) @ np.diag(np.linspace(2, 0.1, 12))).astype("float32")
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)] + [(3, [float(c) for c in vectors[3]], "x")]
    odd = [None, [], [None] * 12, [math.nan] + [0.0] * 11, [math.inf] + [0.0] * 11, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(900 + i, v, "odd") for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<float>, component string").repartition(4)
    got = whitened(table, "vec_id", "embedding").collect()
    x = np.floor(1024 * np.array([r[1] for r in rows], "float32").astype(float)).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == n * 8 and {r["n"] for r in got} == {n}
    by_row = {(r["vec_id"], r["component"]): r for r in got}
    signs = {}
    for (i, component), row in by_row.items():
        plain = (x[i] - total / n) @ axes[:, -component] / math.sqrt(values[-component])
        sign = signs.setdefault(component, np.sign(plain * row["whitened"]))
        assert row["whitened"] == pytest.approx(sign * plain, abs=1e-8)
        assert row["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], total))
        assert row["explained"] == pytest.approx(values[-component] / values.sum(), rel=1e-10)
        assert row["identity_error"] < 1e-9


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(i, [0.5, 0.5]) for i in range(5)]):
        assert whitened(spark.createDataFrame(rows, schema), "vec_id", "embedding").count() == 0
