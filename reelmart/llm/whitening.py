"""Whiten vectors along the leading components of their covariance.

Spark sums the vectors and their products.  The covariance, a matrix as wide as
a vector, then goes through spectrum slicing: the signs in the LDL^T
factorisation of the shifted covariance count the eigenvalues above the shift.
Counts isolate each leading eigenvalue, Rayleigh quotient iteration finds it
with its vector, and counts on both sides of it certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.text import read_table

EPS = np.finfo(float).eps


# ------------------------------------------------------------ eigenvectors


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``.

    Householder reflections leave the shifted matrix congruent, so that a count
    afterwards takes one pass over the diagonal.
    """
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: positive pivots of LDL^T after the shift."""
    least = EPS * EPS * (np.abs(diagonal).max() + np.abs(side).max(initial=0.0)) or EPS * EPS
    above, pivot = 0, 1.0
    for d, b in zip(diagonal, np.append(0.0, side)):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Eigenpair nearest ``shift`` and orthogonal to those found: two steps at the shift, then at the quotient."""
    v, identity, least = start, np.eye(len(matrix)), np.inf
    best = shift, start
    for step in range(50):
        try:
            v = np.linalg.solve(matrix - shift * identity, v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            v = np.linalg.solve(matrix - (shift + 4 * EPS) * identity, v)
        v /= np.abs(v).max()
        for _ in range(2):
            v -= found.T @ (found @ v)
        v /= np.linalg.norm(v)
        value = v @ matrix @ v
        rest = np.linalg.norm(matrix @ v - value * v)
        if rest < least:
            least, best = rest, (value, v)
        elif step > 2:
            break
        if step:
            shift = value
    return best


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as rows.

    At most ``most``, and only those that stand out from rounding: directions
    without variance can't be whitened.  Equal eigenvalues get orthogonal vectors.
    """
    dims, scale = len(covariance), np.trace(covariance)
    values, vectors = np.zeros(0), np.zeros((0, dims))
    if not scale > 0:
        return values, vectors
    matrix = covariance / scale
    diagonal, side = tridiagonal(matrix)
    near = 8 * dims * EPS
    rng = np.random.default_rng(0)
    for number in range(1, min(most, dims) + 1):
        low, high = -near, 1 + near
        at_low, at_high = dims, 0
        isolated = False
        while True:
            # Halve until this eigenvalue is alone between the shifts, or its neighbours equal it.
            while high - low > near and (not isolated or (at_low, at_high) != (number, number - 1)):
                middle = (low + high) / 2
                above = count_above(diagonal, side, middle)
                if above >= number:
                    low, at_low = middle, above
                else:
                    high, at_high = middle, above
                isolated = True
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, rng.normal(size=dims))
            if (count_above(diagonal, side, value - near) >= number > count_above(diagonal, side, value + near)
                    or high - low <= near):
                break
            isolated = False  # it ran to another eigenvalue: come closer before trying again
        if value <= near:
            break
        values, vectors = np.append(values, value * scale), np.vstack([vectors, vector])
    return values, vectors


# ------------------------------------------------------------ sums over all vectors


def whole_numbers(column: pa.Array) -> np.ndarray:
    """A batch of vectors as whole numbers: ``floor(1024 * c) + 100000`` of every entry."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(1024 * entries).astype(np.int64).reshape(len(column), -1) + 100_000


def _summed(vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of an array made per batch; tasks add up their own first."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_batch(whole_numbers(b.column(0))) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    parts = vectors.mapInArrow(partial, f"place long, value {kind}")
    return np.array([v for _, v in sorted(parts.groupBy("place").agg(F.sum("value")).collect())])


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of whole numbers, in floating point while that is exact too."""
    if len(rows) * float(np.abs(rows).max()) ** 2 < 2 ** 53:
        rows = rows.astype(float)
    return (rows.T @ rows).astype(np.int64)


def usable(vector: str):
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whitened(rows: DataFrame, key: str, vector: str, components: int = 8) -> DataFrame:
    """One row per usable vector and component: the vector's coordinate, scaled to unit variance.

    Vectors are fitted and whitened as whole numbers (:func:`whole_numbers`), all
    of them, repeated rows included.  Left out are vectors that are null or empty
    or hold a null, a NaN or an infinity, and those not as long as the longest.
    Directions without variance are no components, so equal vectors, a single
    vector or an empty table give no rows.

    Columns: the key, ``component`` (from 1, by falling variance), ``n`` (vectors
    fitted), ``deviation`` (squared distance from the mean times n squared; null
    beyond 64 bits), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (largest entry of the whitened covariance minus identity).
    """
    kept = rows.where(usable(vector)).select(F.col(vector).alias("vector"), F.col(key).alias("key"))
    schema = f"`{key}` {kept.schema['key'].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    empty = rows.sparkSession.createDataFrame([], schema)
    dims = kept.agg(F.max(F.size("vector"))).first()[0]
    if dims is None:
        return empty
    kept = kept.where(F.size("vector") == dims)
    vectors = kept.select("vector")
    sums = _summed(vectors, lambda x: np.append(x.sum(0), len(x)), "long")
    n, sums = int(sums[-1]), sums[:-1]
    # Centred on whole numbers next to the mean, so that products stay small and exact.
    centre = (2 * sums + n) // (2 * n)
    rest = (sums - n * centre) / n
    products = _summed(vectors, lambda x: _products(x - centre), "long")
    covariance = products.reshape(dims, dims) / n - np.outer(rest, rest)
    variances, axes = leading_components(covariance, components)
    if not len(variances):
        return empty
    projection = (axes / np.sqrt(variances)[:, None]).T

    def project(x: np.ndarray) -> np.ndarray:
        return (x - centre - rest) @ projection

    second = _summed(vectors, lambda x: project(x).T @ project(x), "double").reshape(len(axes), len(axes)) / n
    error = float(np.abs(second - np.eye(len(axes))).max())
    explained = variances / np.trace(covariance)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = whole_numbers(batch.column(0)), len(axes)
            far = n * x - sums
            fits = ((n * x.astype(float) - sums) ** 2).sum(1) < 2 ** 63 * (1 - 1e-9)
            deviation = pa.array((far * far).sum(1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(1).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, n)), deviation.take(each), pa.array(project(x).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(coordinates, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All vectors of the embeddings table along their eight leading components."""
    return whitened(read_table(spark, root, "embeddings"), "vec_id", "embedding")
