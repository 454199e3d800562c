"""Whitening: turning vectors so that their components are uncorrelated and have variance 1.

Spark sums up the vectors and then the products of their centred components, so a
corpus of any size comes down to one small matrix.  Its pivoted Cholesky factor is
turned by one-sided Jacobi rotations until its columns are orthogonal.  Their squared
norms are the variances, and the columns themselves, scaled to length 1, the components.
This finds small variances as precisely as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import settle
from blotter.llm.vectors import as_matrix

#: Smaller pivots than this share of the first one are rounding errors.
LEAST_PIVOT = 1e-13
#: Columns whose cosine is below this are orthogonal.
ORTHOGONAL = 1e-14
MAX_SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` found; ``components`` has a column for each of the ``variances``, the largest first."""

    count: int
    sums: np.ndarray  # of each dimension, whole numbers
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        # Whole numbers near the mean are taken off first, which loses no digits.
        near = self.sums // max(self.count, 1)
        centred = (vectors - near) - (self.sums - near * self.count) / max(self.count, 1)
        return centred @ self.components / np.sqrt(self.variances)


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A triangular ``factor`` and an ``order``: matrix[order][:, order] = factor @ factor.T.

    The factor has as many columns as the matrix has rank.
    """
    rest, n = matrix.astype(float), len(matrix)
    factor, order = np.zeros((n, n)), np.arange(n)
    for k in range(n):
        pivot = k + int(np.argmax(np.diag(rest)[k:]))
        if rest[pivot, pivot] <= LEAST_PIVOT * factor[0, 0] ** 2:
            return factor[:, :k], order
        for x in (rest, rest.T, factor, order):
            x[[k, pivot]] = x[[pivot, k]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k:, k:] -= np.outer(factor[k:, k], factor[k:, k])
    return factor, order


def orthogonalize(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal."""
    columns = factor.T.copy()
    for _ in range(MAX_SWEEPS):
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= ORTHOGONAL * np.sqrt(aa * bb):
                    continue
                turned = True
                ratio = (bb - aa) / (2 * ab)
                tangent = (1 if ratio >= 0 else -1) / (abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not turned:
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances in falling order and their unit components, as columns whose largest entry is positive."""
    factor, order = pivoted_cholesky(covariance)
    turned = np.empty_like(factor)
    turned[order] = orthogonalize(factor)
    norms = np.linalg.norm(turned, axis=0)
    falling = np.argsort(-norms, kind="stable")
    components = turned[:, falling] / norms[falling]
    largest = np.abs(components).argmax(axis=0)
    return norms[falling] ** 2, components * np.sign(components[largest, np.arange(len(falling))])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length of vectors: their number, and the sum of each dimension."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            some = as_matrix(batch.column("vector").filter(pa.array(lengths == length)))
            count, sums = found.get(length, (0, np.zeros(length, np.int64)))
            found[length] = count + len(some), sums + some.sum(0)
    for length, (count, sums) in found.items():
        same = np.ones(length, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (same * length, np.arange(length), same * count, sums)], ["length", "place", "count", "total"]
        )


def _products(of):
    """Sum up ``of(vectors)``, a matrix for many vectors, as one row for each of its entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(as_matrix(batch.column("vector"))) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    return run


def _summed(vectors: DataFrame, of, shape: tuple[int, int]) -> np.ndarray:
    found = vectors.mapInArrow(_products(of), "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    out = np.zeros(shape)
    for row in found.collect():  # one for each entry of the matrix
        out.flat[row["place"]] = row["total"]
    return out


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from all ``vectors`` (column vector, a list of whole numbers) at most that many components.

    Lists must be complete.  If their lengths differ, those of the most frequent length count
    (the longest of these).  Directions in which the vectors don't vary have no component.
    None if there are no vectors.
    """
    vectors = vectors.select(F.col("vector").cast("array<long>"))
    sums = settle(
        vectors.mapInArrow(_sums, "length long, place long, count long, total long")
        .groupBy("length", "place")
        .agg(F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(38,0)")).cast("long").alias("total"))
    )
    most = sums.orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return None
    length, count = most["length"], most["count"]
    total = np.array([r["total"] for r in sums.where(F.col("length") == length).orderBy("place").collect()])

    near = np.rint(total / count).astype(np.int64)
    off = (total - near * count) / count

    def scatter(some: np.ndarray) -> np.ndarray:
        centred = (some - near).astype(float)
        return centred.T @ centred

    same = vectors.where(F.size("vector") == length)
    # The products are of whole numbers at most half a step off the mean; the rest is taken off here.
    covariance = _summed(same, scatter, (length, length)) / count - np.outer(off, off)
    variances, directions = principal_components(covariance)
    return Whitening(count, total, directions[:, :components], variances[:components], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity: its largest absolute entry."""
    k = len(model.variances)

    def moments(some: np.ndarray) -> np.ndarray:
        white = np.column_stack([model.apply(some), np.ones(len(some))])
        return white.T @ white

    same = vectors.select(F.col("vector").cast("array<long>")).where(F.size("vector") == len(model.sums))
    found = _summed(same, moments, (k + 1, k + 1)) / model.count
    covariance = found[:k, :k] - np.outer(found[:k, k], found[:k, k])
    return float(np.abs(covariance - np.eye(k)).max(initial=0))


def whiten(vector: Column, model: Whitening) -> Column:
    """The whitened components of each vector; null for a vector of another length than the model's."""

    @F.arrow_udf("array<double>")
    def run(lists: pa.Array) -> pa.Array:
        fits = lists.value_lengths().to_numpy(zero_copy_only=False) == len(model.sums)
        white = model.apply(as_matrix(lists.filter(pa.array(fits))).reshape(-1, len(model.sums)))
        ends = np.concatenate([[0], np.cumsum(fits * white.shape[1])]).astype(np.int32)
        offsets = pa.array(ends, mask=np.append(~fits, False))
        return pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))

    return run(vector.cast("array<long>"))


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """The squared length of count * vector - sums, exactly; null if it needs more than 64 bits.

    It is a vector's squared distance from the mean, times the squared number of vectors.
    """

    @F.arrow_udf("long")
    def run(lists: pa.Array) -> pa.Array:
        apart = as_matrix(lists).reshape(len(lists), -1) * model.count - model.sums
        if np.abs(apart.astype(float)).max(initial=0) ** 2 * len(model.sums) >= 2**62:
            apart = apart.astype(object)  # Python's integers have no limit
        squares = (apart * apart).sum(1)
        return pa.array([int(x) if x < 2**63 else None for x in squares], pa.int64())

    return run(F.when(F.size(vector) == len(model.sums), vector.cast("array<long>")))
