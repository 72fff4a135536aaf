"""Whitening of embeddings: the strongest principal components, scaled to unit variance.

Spark sums up the covariance of the distinct vectors; its size depends on the number of dimensions
only. Its leading eigenvectors come from contour integration (FEAST): solving the covariance,
shifted to complex points on a circle around an interval, for a few vectors and adding up the
solutions projects these onto the eigenvectors inside. A Rayleigh-Ritz step extracts them, and both
repeat until the residuals vanish. How many eigenvalues an interval holds is known from the signs
of a factorisation (its inertia), so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.llm.storage import stored

#: Points of the quadrature on the upper half circle.
POINTS = 8
#: Eigenvalues below this share of the matrix norm (its largest row sum) count as zero.
NOTHING = 1e-12


def _values(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Of a column of lists: its flat entries as doubles, where each list starts and ends, and which lists are whole and finite."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.values.cast(pa.float64())
    entries = flat.to_numpy(zero_copy_only=False)
    bounds = column.offsets.to_numpy()
    broken = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])  # a null entry is read as NaN
    good = column.is_valid().to_numpy(zero_copy_only=False) & (broken[bounds[1:]] == broken[bounds[:-1]]) & (bounds[1:] > bounds[:-1])
    return entries, bounds, good


def _matrix(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of ``column`` as rows, and which of its rows they are."""
    entries, bounds, good = _values(column)
    good &= np.diff(bounds) == dimensions
    return entries[bounds[:-1][good][:, None] + np.arange(dimensions)], good


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: usable vectors as bytes, so that equal ones are easily told."""
    for batch in batches:
        entries, bounds, good = _values(batch.column(0))
        entries = entries + 0.0  # -0.0 equals 0.0
        found = [entries[a:b].tobytes() for a, b in zip(bounds[:-1][good].tolist(), bounds[1:][good].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["point"])


def _summed(points: DataFrame, dimensions: int, of) -> np.ndarray:
    """``of`` (a matrix of some points) summed over all points, task by task and then entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, dimensions))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])
    entries = points.mapInArrow(run, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    i, j, v = (entries.column(c).to_numpy() for c in ("i", "j", "v"))
    total = np.zeros((i.max() + 1, j.max() + 1))
    total[i, j] = v
    return total


def count_above(matrix: np.ndarray, point: float) -> int:
    """Eigenvalues of a symmetric matrix above ``point``, from the signs of a pivoted LDL factorisation."""
    a, above = matrix - point * np.eye(len(matrix)), 0
    while len(a):
        off = np.abs(a - np.diag(np.diag(a)))
        k = int(np.argmax(np.abs(np.diag(a))))
        if abs(a[k, k]) >= 0.64 * off.max():
            pivot = [k]
            above += a[k, k] > 0
        else:  # a block of two with one eigenvalue of either sign
            pivot = list(np.unravel_index(np.argmax(off), off.shape))
            above += 1
        if not np.any(a[np.ix_(pivot, pivot)]):
            break
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return int(above)


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of a symmetric matrix in an interval, falling, and their unit eigenvectors as columns."""
    d = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(1j * np.pi * (nodes + 1) / 2)
    pick = np.random.default_rng(0)
    basis = pick.standard_normal((d, min(d, count + count // 2 + 4)))
    scale, best = np.abs(matrix).max(), np.inf
    for step in range(1, 200):
        projected = np.zeros(basis.shape)
        for turn, weight in zip(turns, weights):
            projected += weight / 2 * np.real(turn * np.linalg.solve((centre + turn) * np.eye(d) - matrix, basis.astype(complex)))
        basis, _ = np.linalg.qr(projected)
        values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ vectors
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        if len(inside) == count:
            residual = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max() / scale
            if residual < 1e-15 or (residual < 1e-13 and residual > best / 2):  # no better in double precision
                return values[inside], basis[:, inside]
            best = min(best, residual)
        if step % 6 == 0:  # many eigenvalues crowd just outside: give them room
            basis = np.column_stack([basis, pick.standard_normal((d, min(d - basis.shape[1], basis.shape[1])))])
    raise ArithmeticError(f"no {count} eigenvectors found between {low} and {high}")


def _bracket(matrix: np.ndarray, rank: int, low: float, high: float) -> tuple[float, float]:
    """Narrow bounds of the eigenvalue with ``rank`` (1 for the largest), by halving and counting."""
    width = 1e-14 * max(abs(low), abs(high))
    while high - low > width:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= rank else (low, middle)
    return low, high


def leading_eigenpairs(matrix: np.ndarray, count: int, at_once: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues (fewer if there are not as many), falling, and their eigenvectors as columns.

    They are taken ``at_once`` at a time, from intervals whose ends lie in the gaps between eigenvalues. Equal eigenvalues
    share an interval.
    """
    top = float(np.abs(matrix).sum(1).max(initial=0)) * (1 + 1e-9)
    floor = top * NOTHING
    positive = count_above(matrix, floor) if top else 0
    count = min(count, positive)
    values, vectors, end, found = [np.empty(0)], [np.empty((len(matrix), 0))], top, 0
    while found < count:
        _, first = _bracket(matrix, found + 1, floor, end)
        want = min(count, found + at_once)
        last, _ = _bracket(matrix, want, floor, end)
        after = floor
        while want < positive:
            below, after = _bracket(matrix, want + 1, floor, end)
            if after < last - 1e-13 * top:
                break
            want, last, after = want + 1, min(last, below), floor
        low = (last + after) / 2
        e, u = eigenpairs_between(matrix, low, first + min(end - first, last - low + 1e-13 * top), want - found)
        values.append(e)
        vectors.append(u)
        end, found = low, want
    return np.concatenate(values)[:count], np.concatenate(vectors, 1)[:, :count]


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``n`` distinct vectors.

    ``sums`` has the sum of each dimension, ``components`` a unit eigenvector of the covariance in each column, ``variances`` their
    eigenvalues, and ``explained`` each one's share of the total variance.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Rows of ``vectors`` centred, projected on the components and scaled to unit variance."""
        near, rest = _centre(self.n, self.sums)
        return ((vectors - near) - rest) @ self.components / np.sqrt(self.variances)

    def transform(self, table: DataFrame, column: str = "embedding", name: str = "whitened") -> DataFrame:
        """``table`` plus ``name``: each vector's whitened components, NULL where the vector is unusable."""
        dimensions = len(self.sums)

        @F.arrow_udf("array<double>")
        def whitened(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                rows, good = _matrix(batch, dimensions)
                out = self.project(rows)
                bounds = np.concatenate([[0], np.cumsum(good * out.shape[1])]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(out.ravel()), mask=pa.array(~good))
        return table.withColumn(name, whitened(F.col(column)))


def _centre(n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean as a whole number and a small rest, so that far-off vectors lose no digits when it is taken away."""
    near = np.rint(sums / n)
    return near, (sums - n * near) / n


def fit_whitening(table: DataFrame, column: str = "embedding", components: int = 16) -> tuple[Whitening, float]:
    """The whitening of ``column`` (lists of numbers), and how far it is from perfect.

    The fit takes every distinct vector once. The second value is the largest entry of the whitened vectors' covariance
    minus the identity, measured on them.

    Null or empty vectors and those with a null or non-finite entry are left out, as are those whose length is not the most
    common one (of equally common ones the longest). There are as many components as variances above zero, at most
    ``components``: none for an empty table or a single distinct vector.
    """
    vectors = table.select(F.col(column).cast("array<double>"))
    points = stored(vectors.mapInArrow(_points, "point binary").distinct(), "points")
    lengths = points.groupBy((F.octet_length("point") / 8).cast("int").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0)), 0.0
    d, n = lengths["d"], lengths["count"]
    points = points.where(F.octet_length("point") == 8 * d)
    sums = _summed(points, d, lambda x: x.sum(0, keepdims=True))[0]
    near, rest = _centre(n, sums)

    def scatter(x: np.ndarray) -> np.ndarray:
        x = (x - near) - rest
        return x.T @ x
    covariance = _summed(points, d, scatter) / n
    variances, vectors = leading_eigenpairs(covariance, components)
    found = Whitening(n, sums, vectors, variances, variances / max(np.trace(covariance), np.finfo(float).tiny))
    if not len(variances):
        return found, 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.ones(len(x)), found.project(x)])
        return x.T @ x
    total = _summed(points, d, moments) / n
    error = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(variances))
    return found, float(np.abs(error).max())
