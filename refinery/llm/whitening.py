"""Whitening of embeddings: uncorrelated components of unit variance, from an exact covariance.

1. Vectors are quantised to whole numbers, and each distinct one counts once.
2. Their sums and, centred on the whole number next to the mean, their products are added up as whole
   numbers. So the covariance has no rounding error but that of its last division, in whatever order
   tasks end or are repeated.
3. A Cholesky factorisation with pivoting turns the covariance into a triangular factor. One-sided
   Jacobi rotations make the columns of this factor orthogonal: their squared norms are the
   eigenvalues, the normalised columns the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.vectors import TILE_VALUES, matrix, quantised, slices, usable_vectors
from refinery.session import workspace

SCALE = 256
COMPONENTS = 4
EXACT = 1 << 53
"""Whole numbers up to here are exact in a double."""


@dataclass
class Whitening:
    """Components of a table of vectors, by falling variance."""

    n: int
    """Distinct vectors that it was fitted on."""
    sums: np.ndarray
    """Sum of these vectors in every dimension."""
    variances: np.ndarray
    components: np.ndarray
    """A component in every column; only those with a variance above 0."""
    explained: np.ndarray
    """Share of the total variance of every component."""

    def project(self, whole: np.ndarray, components: int) -> np.ndarray:
        """Quantised vectors on the first components, each with variance 1 over the fitted vectors."""
        return (whole - self.sums / self.n) @ self.components[:, :components] / np.sqrt(self.variances[:components])


def pivoted_cholesky(symmetric: np.ndarray) -> np.ndarray:
    """A factor L with L L' = ``symmetric`` (positive semidefinite) and as many columns as its rank.

    The largest variance that is left comes first, so L is triangular once its rows are put in the
    order of the pivots; here they keep the order of the dimensions.
    """
    left = symmetric.diagonal().copy()
    factor = np.zeros_like(symmetric)
    negligible = left.max(initial=0) * len(left) * np.finfo(float).eps
    for column in range(len(left)):
        pivot = int(left.argmax())
        if left[pivot] <= negligible:
            return factor[:, :column]
        new = symmetric[:, pivot] - factor[:, :column] @ factor[pivot, :column]
        new[left == -np.inf] = 0
        new /= np.sqrt(left[pivot])
        new[pivot] = np.sqrt(left[pivot])
        factor[:, column] = new
        left -= new * new
        left[pivot] = -np.inf
    return factor


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (columns) of L L' for a factor L, by falling eigenvalue.

    Pairs of columns are rotated until all are orthogonal to the precision of a double.
    """
    columns = factor.T.copy()
    for _ in range(sweeps):
        rotated = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 1e-15 * np.sqrt(aa * bb):
                    continue
                rotated = True
                half = (bb - aa) / (2 * ab)
                tangent = (1 if half >= 0 else -1) / (abs(half) + np.hypot(1, half))
                cosine = 1 / np.hypot(1, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not rotated:
            break
    values = (columns * columns).sum(1)
    order = np.argsort(-values, kind="stable")
    return values[order], (columns[order] / np.sqrt(values[order])[:, None]).T


def _whole_vectors(scale: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = quantised(matrix(batch.column(0)), scale).astype("<i4")
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in values], pa.binary())], names=["whole"])
    return whole


def _unpacked(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    for batch in slices(batches, max(1, TILE_VALUES // dimensions)):
        yield np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<i4").reshape(-1, dimensions).astype(float)


def _cells(values: np.ndarray) -> pa.RecordBatch:
    """The lower half of a symmetric matrix, a row per cell."""
    i, j = np.tril_indices(len(values))
    cells = values[i, j].tolist()
    exact = isinstance(cells[0], int)
    value = pa.array([Decimal(x) for x in cells], pa.decimal128(38, 0)) if exact else pa.array(cells, pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), value], names=["i", "j", "value"])


def _summed(cells: DataFrame, dimensions: int, kind: type) -> np.ndarray:
    total = np.zeros((dimensions, dimensions), dtype=kind)
    for row in cells.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = int(row["value"]) if kind is object else row["value"]
    return total


def _adder(dimensions: int):
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(dimensions, dtype=np.int64), 0
        for whole in _unpacked(batches, dimensions):
            total, rows = total + whole.sum(0).astype(np.int64), rows + len(whole)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, dimensions), pa.int32()), pa.array([rows, *total.tolist()], pa.int64())],
                                         names=["dimension", "total"])
    return added


def _multiplier(dimensions: int, centre: np.ndarray):
    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions), dtype=object)
        for whole in _unpacked(batches, dimensions):
            whole -= centre
            step = int(EXACT // max(1, np.abs(whole).max() ** 2))
            for first in range(0, len(whole), step):
                part = whole[first:first + step]
                total += (part.T @ part).astype(np.int64).astype(object)
        yield _cells(total)
    return multiplied


def _whitened_products(model: Whitening, components: int):
    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components, components))
        for whole in _unpacked(batches, len(model.sums)):
            projected = model.project(whole, components)
            total += projected.T @ projected
        yield _cells(total)
    return multiplied


def fit_whitening(fitted: DataFrame, dimensions: int) -> Whitening | None:
    """The whitening of a stored table of distinct quantised vectors (``whole``, 32-bit numbers); None for an empty one."""
    sums = (fitted.mapInArrow(_adder(dimensions), "dimension int, total long").groupBy("dimension")
                  .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    found = {row["dimension"]: int(row["total"]) for row in sums}
    n = found.pop(-1, 0)
    if not n:
        return None
    total = np.array([found[i] for i in range(dimensions)], dtype=object)
    centre = np.array([(2 * s + n) // (2 * n) for s in total], dtype=object)
    products = _summed(fitted.mapInArrow(_multiplier(dimensions, centre.astype(float)), "i int, j int, value decimal(38,0)"),
                       dimensions, object)
    rest = total - n * centre
    covariance = ((n * products - np.outer(rest, rest)) / (n * n)).astype(float)
    values, components = one_sided_jacobi(pivoted_cholesky(covariance))
    return Whitening(n, total.astype(np.int64), values, components, values / covariance.trace())


def _projector(model: Whitening, components: int, scale: int, names: list[str]):
    n, sums, count = model.n, model.sums, min(components, len(model.variances))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max(1, TILE_VALUES // len(sums))):
            whole = quantised(matrix(batch.column(1)), scale)
            off = np.square(n * whole - sums).sum(1) < 2.0 ** 63
            deviation = np.square(n * whole.astype(np.int64) - sums).sum(1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(whole)), count))),
                pa.array(np.tile(np.arange(1, count + 1), len(whole)), pa.int32()),
                pa.array(np.repeat(deviation, count), pa.int64(), mask=np.repeat(~off, count)),
                pa.array(model.project(whole, count).ravel(), pa.float64()),
                pa.array(np.tile(model.explained[:count], len(whole)), pa.float64())], names=names)
    return projected


def whiten(spark: SparkSession, rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Whitened components of the vectors of ``rows``, a row for each vector and component.

    Entries are taken as whole numbers of 1/``scale``, rounded down; those beyond 16,384 count as that.
    Null vectors, vectors with null or non-finite entries and vectors of an unusual length take no part
    (see ``usable_vectors``). The components are fitted on each distinct vector once; repeated rows are
    returned each, null keys included. Components without variance are left out, so a table of fewer than
    two distinct vectors gives an empty result. Other columns are ignored.

    Returns ``key``, component (from 1, by falling variance), n (distinct vectors), deviation (exact sum
    of squares of n times the vector less the sum of all, null if above 64 bits), whitened, explained
    (share of the variance) and identity_error (how far the covariance of the whitened vectors is from
    the identity, at most).
    """
    names = [key, "component", "deviation", "whitened", "explained"]
    schema = f"`{key}` long, component int, deviation long, whitened double, explained double"
    used = usable_vectors(rows, key, vector)
    folder = workspace(spark, "whitening")
    used.select(vector).mapInArrow(_whole_vectors(scale), "whole binary").distinct().write.parquet(folder + "/fitted")
    fitted = spark.read.parquet(folder + "/fitted")
    first = fitted.first()
    model = fit_whitening(fitted, len(first["whole"]) // 4) if first else None
    if model is None or not len(model.variances):
        return spark.createDataFrame([], f"`{key}` long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    count = min(components, len(model.variances))
    products = _summed(fitted.mapInArrow(_whitened_products(model, count), "i int, j int, value double"), count, float)
    error = float(np.abs(products / model.n - np.eye(count)).max())
    return used.select(key, vector).mapInArrow(_projector(model, components, scale, names), schema).select(
        key, "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))
