"""Embedding whitening: vectors are turned and stretched so that all directions vary alike and independently.

Sums and covariances are gathered on the executors; only matrices as wide as a vector reach the
driver. There, reflections bring the covariance into tridiagonal form, sign counts bracket its
leading eigenvalues, and inverse iteration gives their directions, kept at right angles where
eigenvalues lie close together. The resulting projection travels to the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.vectors import as_matrix, is_usable

#: Entries are counted in whole steps, so that sums are exact.
STEPS_PER_UNIT = 64
COMPONENTS = 32
_EPS = np.finfo(float).eps


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``vectors`` and component: ``vec_id``, ``component`` (from 1), ``whitened`` and more.

    Entries c count as whole numbers x = floor(64 * c). ``n`` is the number of vectors, ``deviation``
    the exact sum over entries of (n * x - sum of x over all vectors)^2 (null beyond the range of a
    long), ``explained`` the component's share of all variance, and ``identity_error`` the largest
    entry by which the covariance of the whitened vectors misses the identity.

    A vector that is null, empty or holds a null, non-finite or too large entry (2^56 or more) is left
    out; all others fit and are returned, repeated rows each time. Shorter vectors end in zeros.
    Directions without variance cannot be stretched, so there are no more components than independent
    directions: none for an empty table or equal vectors. Columns other than ``vec_id`` and
    ``embedding`` are ignored.
    """
    rows = vectors.select("vec_id", "embedding").where(is_usable("embedding")).where(F.forall("embedding", lambda c: F.abs(c) < 2.0**56))
    n, sums = _column_sums(rows)
    mean = np.array([s / n for s in sums])
    spread = _covariance(rows, n, lambda column: _steps(column, len(mean)) - mean, len(mean))
    values, directions = leading_eigenvectors(spread, components)
    varied = values > len(sums) * _EPS * values.max(initial=0)
    values, projection = values[varied], directions[:, varied] / np.sqrt(values[varied])
    spherical = _covariance(rows, n, lambda column: (_steps(column, len(mean)) - mean) @ projection, len(values))
    error = float(np.abs(spherical - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(spread)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _steps(batch.column("embedding"), len(sums))
            count, k = len(x), len(values)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(count), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                "n": pa.array(np.full(count * k, n)),
                "deviation": pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(count), k))),
                "whitened": pa.array(((x - mean) @ projection).ravel()),
                "explained": pa.array(np.tile(explained, count)),
                "identity_error": pa.array(np.full(count * k, error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(
        project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )


def _steps(column: pa.Array, width: int = 0) -> np.ndarray:
    m = np.floor(STEPS_PER_UNIT * as_matrix(column)).astype(np.int64)
    return np.pad(m, ((0, 0), (0, max(0, width - m.shape[1]))))


def _column_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _steps(batch.column(0))
                # Upper and lower halves are summed apart, so that no sum overflows.
                columns = [np.arange(x.shape[1]), (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0), np.full(x.shape[1], len(x))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dim", "high", "low", "n"])

    parts = rows.select("embedding").mapInArrow(add, "dim long, high long, low long, n long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    # One row per dimension, however many vectors there are; every vector has a first one.
    found = parts.groupBy("dim").agg(*exact, F.sum("n").alias("n")).orderBy("dim").collect()
    return found[0]["n"] if found else 0, [(int(r["high"]) << 32) + int(r["low"]) for r in found]


def _covariance(rows: DataFrame, n: int, centred: Callable[[pa.Array], np.ndarray], width: int) -> np.ndarray:
    """Mean products of the ``width`` columns that ``centred`` makes of the vectors, each with a mean of zero."""
    if width == 0:
        return np.zeros((0, 0))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                x = centred(batch.column(0))
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total))], ["place", "products"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"place": table.column("place")[:1], "products": [as_matrix(table.column("products")).sum(axis=0)]})

    kind = "place long, products array<double>"
    # A group holds one line per task; one line per dimension reaches the driver.
    lines = rows.select("embedding").mapInArrow(multiply, kind).groupBy("place").applyInArrow(add, kind).orderBy("place").collect()
    return np.array([r["products"] for r in lines]) / n


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    The largest entry of each eigenvector is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside, turn = _tridiagonal(matrix / scale)
    values = _largest_eigenvalues(diagonal, beside, min(count, len(matrix)))
    vectors = turn @ _eigenvectors(diagonal, beside, values)
    peak = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return values * scale, vectors * np.sign(peak)


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Main diagonal, side diagonal and rotation of an equivalent matrix that is zero elsewhere."""
    a, turn = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
            turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turn


def _largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """Halve the range of each eigenvalue: as many lie below a number as pivots at it are negative."""
    reach = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    low, high = np.full(count, -reach), np.full(count, reach)
    wanted = len(diagonal) - np.arange(count)  # the last of so many smallest ones
    for _ in range(70):
        middle = (low + high) / 2
        pivot = diagonal[0] - middle
        below = (pivot < 0).astype(int)
        for d, b in zip(diagonal[1:], beside, strict=True):
            pivot = d - middle - b * b / np.where(np.abs(pivot) < _EPS**2, -(_EPS**2), pivot)
            below += pivot < 0
        high = np.where(below >= wanted, middle, high)
        low = np.where(below >= wanted, low, middle)
    return (low + high) / 2


def _eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Inverse iteration from random starts; near eigenvalues take directions at right angles."""
    reach = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    vectors = np.zeros((len(diagonal), len(values)))
    rng = np.random.default_rng(1)
    for k, value in enumerate(values):
        near = vectors[:, :k][:, np.abs(values[:k] - value) < 1e-3 * reach]
        v = rng.standard_normal(len(diagonal))
        for _ in range(5):
            v = _solve(diagonal - value, beside, v / np.linalg.norm(v))
            for _ in range(2):
                v = v / np.linalg.norm(v)
                v = v - near @ (near.T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    return vectors


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a tridiagonal system of entries around 1 by elimination with row exchange; a vanishing pivot becomes tiny."""
    d, b = diagonal.tolist(), right.tolist()
    under, u, uu = beside.tolist(), [*beside.tolist(), 0.0], [0.0] * len(d)
    for i, s in enumerate(under):
        if abs(s) > abs(d[i]):
            d[i], s = s, d[i]
            u[i], d[i + 1] = d[i + 1], u[i]
            uu[i], u[i + 1] = u[i + 1], 0.0
            b[i], b[i + 1] = b[i + 1], b[i]
        d[i] = d[i] if abs(d[i]) > _EPS else _EPS
        f = s / d[i]
        d[i + 1] -= f * u[i]
        u[i + 1] -= f * uu[i]
        b[i + 1] -= f * b[i]
    d[-1] = d[-1] if abs(d[-1]) > _EPS else _EPS
    x = [0.0] * (len(d) + 2)
    for i in range(len(d) - 1, -1, -1):
        x[i] = (b[i] - u[i] * x[i + 1] - uu[i] * x[i + 2]) / d[i]
    return np.array(x[: len(d)])


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact squared distances of n times each vector from the sum of all; null beyond a long."""
    if not len(x):
        return []
    reach = n * float(np.abs(x).max()) + max(abs(s) for s in sums)
    if reach * reach * len(sums) < 2.0**62:
        apart = n * x - np.array(sums, np.int64)
        return (apart * apart).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [int(e) if e < 2**63 else None for e in exact]
