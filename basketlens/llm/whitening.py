"""Whitened principal components of a vector table, from eigenvectors refined beyond double precision."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import is_whole, stored

#: Refinement steps at most; each about doubles the number of right digits.
STEPS = 20


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of vectors of one length as a matrix of longs."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of each component over one task's vectors."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            total = total + _matrix(batch, "x").sum(0)
    if np.ndim(total):
        yield pa.RecordBatch.from_pydict({"pos": np.arange(len(total), dtype=np.int32), "total": total})


def _scatter(values: Callable[[np.ndarray], np.ndarray]):
    """Sums over one task's vectors of the products of every two of their centred ``values``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                centred = values(_matrix(batch, "x"))
                total = total + centred.T @ centred
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "v": total[i, j]})

    return products


def covariance(vectors: DataFrame, n: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance (divisor ``n``) of centred ``values`` of every vector ``x``, added up in Spark."""
    cells = vectors.select("x").mapInArrow(_scatter(values), "i int, j int, v double")
    found = cells.groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    size = int(found["j"].max()) + 1
    matrix = np.zeros((size, size))
    matrix[found["i"], found["j"]] = matrix[found["j"], found["i"]] = found["v"] / n
    return matrix


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Single-precision eigenvectors are corrected by matrix products in extended precision
    (the iteration of Ogita and Aishima), which squares their error at each step. The
    correction divides by differences of eigenvalues. Where these are too small to be told
    apart yet, the vectors of such a cluster are only kept orthonormal, and a small problem
    within their span, shifted by the cluster's mean, separates them for the next step.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, tiny = np.eye(size, dtype=np.longdouble), size * np.finfo(np.longdouble).eps
    norm = lambda m: np.sqrt((m * m).sum())
    for _ in range(STEPS):
        r, s = one - x.T @ x, x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2  # small gaps would magnify what rounding sets apart
        value = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-value, kind="stable")
        x, r, s, value = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], value[order]
        close = 2 * (norm(s - np.diag(value)) + norm(a) * norm(r))
        gap = value[None, :] - value[:, None]
        apart = np.abs(gap) > close
        step = np.where(apart, (s + value[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ step
        for members in np.split(np.arange(size), np.flatnonzero(value[:-1] - value[1:] > close) + 1):
            if len(members) > 1:
                own = x[:, members]
                inner = own.T @ a @ own - value[members].mean() * (own.T @ own)
                width = np.abs(inner).max()
                if width > tiny:  # otherwise any basis of their span will do
                    x[:, members] = own @ np.linalg.eigh((inner / width).astype(float))[1].astype(np.longdouble)
        if np.abs(step).max(initial=0) <= tiny:
            break
    value = ((a @ x) * x).sum(0) / (x * x).sum(0)
    order = np.argsort(-value, kind="stable")
    x = x[:, order] / np.sqrt((x * x).sum(0))[order]
    x = x * np.sign(x[np.abs(x).argmax(0), np.arange(size)])  # the largest entry is positive
    return (value[order] * scale).astype(float), x.astype(float)


def _squares(apart: np.ndarray) -> pa.Array:
    """Row sums of the squares of whole numbers, exact however large they are."""
    kind = pa.decimal128(38, 0)
    if np.abs(apart).max(initial=0) < (2**62 / max(apart.shape[1], 1)) ** 0.5:
        return pa.array((apart * apart).sum(1)).cast(kind)
    return pa.array([Decimal(sum(v * v for v in row)) for row in apart.tolist()], kind)


def whiten(
    vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector: its id, ``whitened`` components and ``deviation``, and the figures of the fit.

    Entries become x = floor(scale * entry) + shift. The fit sees each distinct x once: n
    vectors with sums S. ``whitened`` holds (x - S/n) projected on the ``components`` strongest
    eigenvectors of their covariance, each divided by the root of its eigenvalue.
    ``deviation`` is the exact sum of (n * x - S)^2, ``explained`` each component's share of
    the variance, ``identity_error`` the largest entry of the whitened fit's covariance minus
    the identity.

    Vectors that are null, empty or hold a null or non-finite entry take no part, nor do those
    shorter than the longest one. Repeated rows each keep their row. A component without
    variance cannot be scaled and is left out, so a single vector, or copies of one, have
    empty arrays. Of the vectors only sums and the covariance reach the driver.
    """
    rows = vectors.where(is_whole(vector_col) & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + shift).alias("x")
    )
    fit = stored(rows.select("x").distinct(), "distinct_vectors")
    dims = fit.agg(F.max(F.size("x"))).first()[0]
    fit = fit.where(F.size("x") == F.lit(dims))
    n = fit.count()
    sums = fit.mapInArrow(_sums, "pos int, total long").groupBy("pos").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = [int(r["total"]) for r in sums.orderBy("pos").collect()]
    near = np.array([t // n for t in total], np.int64)  # whole part of the mean, taken off exactly
    rest = np.array([t % n / n for t in total])
    centred = lambda x: (x - near) - rest
    if n:
        matrix = covariance(fit, n, centred)
        value, vector = refined_eigenvectors(matrix)
        kept = value[:components] > len(matrix) * np.finfo(float).eps * value[0]
        shares = value[:components][kept] / matrix.trace() if kept.any() else np.zeros(0)
        axes = vector[:, :components][:, kept] / np.sqrt(value[:components][kept])
        error = float(np.abs(covariance(fit, n, lambda x: centred(x) @ axes) - np.eye(kept.sum())).max()) if kept.any() else 0.0
    else:
        shares, axes, error = np.zeros(0), np.zeros((0, 0)), 0.0
    left = np.array([t % n for t in total], np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, "x")
                flat = (centred(x) @ axes).ravel()
                ends = np.arange(0, len(flat) + 1, max(axes.shape[1], 1), dtype=np.int32) if len(flat) else np.zeros(len(x) + 1, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), _squares((x - near) * n - left), pa.ListArray.from_arrays(ends, flat)], ["id", "deviation", "whitened"]
                )

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.where(F.size("x") == F.lit(dims)).mapInArrow(project, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    return found.select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*(F.lit(float(s)) for s in shares)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
