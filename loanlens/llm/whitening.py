"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are rounded down to steps of 1/256, and each distinct vector counts once in
the fit.  Spark sums the means first and then the scatter of the centred vectors.  The
driver sees one matrix of that size: pivoted Cholesky factors it into a triangular
one, and one-sided Jacobi turns pairs of the factor's columns until all are orthogonal.
The columns' squared norms are then the eigenvalues and their directions the components.

Null vectors and those that hold null or non-finite entries are left out, and so are
vectors of another length than most.  A direction without spread is no component, so
equal vectors have none, and neither has an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage

STEPS = 256
#: Columns of the factor count as orthogonal below this cosine.
ORTHOGONAL = 1e-15


def steps_of(vector: str) -> Column:
    """The vector's entries in whole steps; null for a vector that can't be used."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def covariance(fit: DataFrame, n: int, centre: np.ndarray, onto: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the ``n`` centred vectors ``x``, or of their projections ``onto``
    some directions (one in each column)."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre) if onto is None else onto.shape[1]
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch["x"], len(centre)) - centre
            x = x if onto is None else x @ onto
            total += x.T @ x
        yield pa.record_batch([np.arange(total.size), total.ravel()], names=["cell", "sum"])

    cells = fit.select("x").mapInArrow(scatter, "cell long, sum double").groupBy("cell").agg(F.sum("sum").alias("sum"))
    sums = np.array([r["sum"] for r in cells.orderBy("cell").collect()])
    size = int(np.sqrt(len(sums)))
    return sums.reshape(size, size) / n


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T`` equal to the positive semidefinite matrix, one
    column for each dimension of its range.  Triangular once rows are in pivot order."""
    rest, columns = np.diag(matrix).copy(), []
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(rest))
        if rest[pivot] <= least:
            break
        done = np.array(columns).reshape(-1, len(matrix))
        column = (matrix[:, pivot] - done.T @ done[:, pivot]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0  # rows that were pivots before
        columns.append(column)
        rest = np.maximum(rest - column**2, 0)
        rest[pivot] = 0
    return np.array(columns).reshape(-1, len(matrix)).T


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and its unit eigenvectors as columns."""
    rows = factor.T.copy()  # the factor's columns, each in one piece of memory
    for _ in range(sweeps):
        turned = False
        for i in range(len(rows) - 1):
            for j in range(i + 1, len(rows)):
                a, b, c = rows[i] @ rows[i], rows[j] @ rows[j], rows[i] @ rows[j]
                if abs(c) <= ORTHOGONAL * np.sqrt(a * b):
                    continue
                turned, zeta = True, (b - a) / (2 * c)
                t = (1 if zeta >= 0 else -1) / (abs(zeta) + np.hypot(1, zeta))
                cos = 1 / np.hypot(1, t)
                rows[i], rows[j] = cos * (rows[i] - t * rows[j]), cos * (rows[j] + t * rows[i])
        if not turned:
            break
    values = (rows**2).sum(axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], (rows[order] / np.sqrt(values[order])[:, None]).T


@dataclass
class Whitening:
    """A fitted whitening of ``n`` distinct vectors with sums ``sums``."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one in each column, of the largest eigenvalue first
    eigenvalues: np.ndarray
    explained: list[float]  # each component's share of the variance
    identity_error: float  # largest difference of the whitened covariance from the identity


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Learn up to ``components`` components from the distinct usable vectors."""
    distinct = vectors.select(steps_of(column).alias("x")).filter("x is not null and size(x) > 0").distinct()
    fit = stage(distinct, vectors.sparkSession, "distinct-vectors")
    sums = fit.select(F.size("x").alias("width"), F.posexplode("x").alias("i", "v")).groupBy("width", "i")
    widths: dict[int, list] = {}
    for r in sums.agg(F.sum("v").alias("sum"), F.count("v").alias("n")).orderBy("width", "i").collect():
        widths.setdefault(r["width"], []).append(r)
    if not widths:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), [], 0.0)
    width = max(widths, key=lambda w: (widths[w][0]["n"], w))
    n, total = widths[width][0]["n"], np.array([r["sum"] for r in widths[width]], np.int64)
    if len(widths) > 1:
        fit = fit.filter(F.size("x") == width)
    spread = covariance(fit, n, total / n)
    values, directions = jacobi(pivoted_cholesky(spread))
    values, directions, trace = values[:components], directions[:, :components], np.trace(spread)
    error = 0.0
    if len(values):
        error = float(np.abs(covariance(fit, n, total / n, directions / np.sqrt(values)) - np.eye(len(values))).max())
    return Whitening(n, total, directions, values, [float(v / trace) for v in values], error)


def with_whitened(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Keep the rows with a usable vector and add ``whitened``, one number for each
    component, and ``deviation``, the exact squared length of n times the vector less
    the sums (null beyond the range of a long).  Columns of these names are replaced."""
    n, sums, width = model.n, model.sums, len(model.sums)
    onto = model.components / np.sqrt(model.eigenvalues)

    @F.arrow_udf("struct<whitened: array<double>, deviation: long>")
    def project(x: pa.Array) -> pa.Array:
        x = _matrix(x, width)
        whitened = (x - sums / n) @ onto
        lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * onto.shape[1], whitened.ravel())
        away = x * n - sums
        fits = (away.astype(float)**2).sum(axis=1) < 2.0**63
        return pa.StructArray.from_arrays([lists, pa.array((away**2).sum(axis=1), mask=~fits)], ["whitened", "deviation"])

    names = [c for c in vectors.columns if c.lower() not in ("whitened", "deviation")]
    rows = vectors.select(F.struct(*names).alias("row"), steps_of(column).alias("x"))
    usable = rows.filter(F.col("x").isNotNull() & (F.size("x") == width) & F.lit(n > 0))
    return usable.select("row", project("x").alias("projected")).select("row.*", "projected.*")
