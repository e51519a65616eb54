"""Whitening of embeddings: uncorrelated components of unit variance.

Entries become integers (64ths, shifted), so that sums are exact. The
covariance is gathered on executors over each distinct vector once. Its
eigenvectors come from a pivoted Cholesky factor, whose columns a one-sided
Jacobi method rotates until they are orthogonal (Veselic and Hari, 1989):
their squared norms are the eigenvalues, and small ones keep their accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.tables import stored

STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16
_ROWS = 4096


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T`` equal to a positive semidefinite matrix.

    Each step takes the largest variance that is left, so the factor is lower
    triangular but for the order of its rows. It has as many columns as the
    matrix has rank.
    """
    left = np.diag(matrix).astype(np.float64)
    factor = np.zeros_like(matrix, dtype=np.float64)
    least = len(left) * np.finfo(np.float64).eps * max(left.max(initial=0.0), 0.0)
    for k in range(len(left)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == 0.0] = 0.0
        factor[:, k] = column
        left -= column**2
        left[pivot] = 0.0
        np.maximum(left, 0.0, out=left)
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, largest norm first.

    Each round rotates every column with one partner, all pairs at once, and
    a sweep lets every two columns meet.
    """
    columns = factor.copy()
    width = columns.shape[1]
    if width % 2:
        columns = np.column_stack([columns, np.zeros(len(columns))])
    seats = np.arange(columns.shape[1])
    half = len(seats) // 2
    for _ in range(60):
        largest = 0.0
        for _ in range(max(len(seats) - 1, 0)):
            a, b = seats[:half], seats[half:][::-1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-15 * size
            largest = max(largest, float((np.abs(xy[turn]) / size[turn]).max(initial=0.0)))
            slope = np.divide(yy - xx, 2.0 * xy, out=np.zeros_like(xx), where=turn)
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1.0 / np.hypot(1.0, tangent)
            sine = cosine * tangent
            columns[:, a], columns[:, b] = cosine * x - sine * y, sine * x + cosine * y
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if largest < 1e-14:
            break
    norms = np.linalg.norm(columns, axis=0)
    return columns[:, np.argsort(-norms, kind="stable")[:width]]


@dataclass(frozen=True)
class Whitening:
    """Centre and components of a set of distinct integer vectors."""

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.count, self.sums)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum of (count * x - sum)^2 over the dimensions, exact; None beyond 64 bits."""
        scaled = np.abs(self.centred(vectors)).max(initial=0.0) * self.count
        kind = np.int64 if scaled**2 * max(len(self.sums), 1) < 2**62 else object
        whole = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s - self.count * int(w) for s, w in zip(self.sums, whole)], kind)
        found = (((vectors - whole).astype(kind) * self.count - rest) ** 2).sum(axis=1)
        return [int(x) if x < 2**63 else None for x in found.tolist()]


def _centred(vectors: np.ndarray, count: int, sums: tuple[int, ...]) -> np.ndarray:
    """Vectors less their mean, whose whole part is taken off before rounding."""
    whole = np.array([s // count for s in sums], np.int64)
    part = np.array([float(Fraction(s % count, count)) for s in sums])
    return (vectors - whole).astype(np.float64) - part


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def integer_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows with their integer vector ``x``; null, empty and non-finite vectors are left out."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    return rows.filter(F.col(vector).isNotNull() & (F.size(vector) > 0)).filter(good).withColumn("x", x)


def _products(distinct: DataFrame, values, width: int) -> np.ndarray:
    """Mean outer product of ``values`` of all vectors, summed where they lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                found = values(batch.column("x").slice(at, _ROWS))
                total += found.T @ found
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "total"])

    sums = distinct.select("x").mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(width * width)
    out[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return out.reshape(width, width)


def fitted(distinct: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float | None]:
    """The whitening of distinct integer vectors ``x``, and its error.

    The error is the largest entry of the whitened vectors' covariance less
    the identity. Vectors must be equally long. There are fewer components if
    the vectors span fewer dimensions, and none without two different ones.
    """
    at = distinct.select(F.posexplode("x").alias("at", "value"))
    totals = at.groupBy("at").agg(F.sum("value").alias("total"), F.count("value").alias("n")).orderBy("at").collect()
    if not totals:
        return None, None
    if len({r["n"] for r in totals}) > 1:
        raise ValueError("vectors differ in length")
    count, sums = totals[0]["n"], tuple(r["total"] for r in totals)
    covariance = _products(distinct, lambda x: _centred(_matrix(x, len(sums)), count, sums), len(sums)) / count
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    norms = np.linalg.norm(columns, axis=0)
    model = Whitening(count, sums, columns / norms, norms**2, float(np.trace(covariance)))
    if not len(norms):
        return model, 0.0
    again = _products(distinct, lambda x: model.whitened(_matrix(x, len(sums))), len(norms)) / count
    return model, float(np.abs(again - np.eye(len(norms))).max())


def whitened(rows: DataFrame, components: int = COMPONENTS, vector: str = "embedding", row_id: str = "vec_id") -> DataFrame:
    """Every usable vector's place on the leading components.

    One row per vector and component: ``whitened`` has variance 1 over the
    distinct vectors, ``explained`` is the component's share of all variance.
    Vectors that are null or empty, or hold null or non-finite entries, have no
    rows. Repeated vectors count once in the fit, and each gets its rows.
    """
    schema = f"{row_id} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = integer_vectors(rows.select(F.col(row_id).cast("long").alias(row_id), F.col(vector).alias("embedding")))
    model, error = fitted(stored(usable.select("x").distinct(), "distinct-vectors"), components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model is None or not len(model.eigenvalues):
            return
        width = len(model.eigenvalues)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                x = _matrix(part.column("x"), len(model.sums))
                row = np.repeat(np.arange(len(x)), width)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(row_id).take(pa.array(row)),
                        pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(row), model.count)),
                        pa.array(model.deviations(x), pa.int64()).take(pa.array(row)),
                        pa.array(model.whitened(x).ravel()),
                        pa.array(np.tile(model.eigenvalues / model.trace, len(x))),
                        pa.array(np.full(len(row), error)),
                    ],
                    [c.split()[0] for c in schema.split(", ")],
                )

    return usable.select(row_id, "x").mapInArrow(run, schema)
