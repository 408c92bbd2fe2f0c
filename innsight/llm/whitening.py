"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have uncorrelated components of equal variance. Their axes
come from a QR factorisation of the centred rows, found without ever bringing
the rows together: a pass over them in Spark adds up their Gram matrix, its
Cholesky factor makes the next pass's rows nearly orthogonal, and so on until
they are. The product of the factors is the R of the rows; its singular
vectors and values are the axes and their spread. As nothing is squared but
nearly orthogonal rows, small variances keep their digits.

Coordinates are whole numbers (see :func:`grid`), so sums are exact, whatever
the order of the rows, and centring costs no digits far from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.text import saved

SHIFT = 1e-13
"""Added to the diagonal of a Gram matrix, relative to its trace, so that it always has a Cholesky factor."""
ORTHOGONAL = 1e-9
"""Greatest difference between the last pass's Gram matrix and the identity."""
MOST_PASSES = 5
LEAST_SPREAD = 1e-12
"""Axes whose spread is smaller than this part of the greatest hold rounding errors only."""


def grid(vector: Column, steps: int, offset: int = 0) -> Column:
    """``floor(steps * entry) + offset`` of every entry, as longs; null if the vector or an entry is null or not finite."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * steps) + offset))


@dataclass
class Whitening:
    """What whitens a vector: rows fitted on, their sum, and the axes with the variance along each."""

    n: int
    total: np.ndarray
    """Exact sum of the rows."""
    axes: np.ndarray
    """One unit vector per column, by falling variance."""
    variances: np.ndarray
    trace: float
    """Sum of all variances."""

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean in every dimension, exactly."""
        return self.n * x - self.total

    def whitened(self, x: np.ndarray, k: int) -> np.ndarray:
        return self.deviations(x) / self.n @ self.axes[:, :k] / np.sqrt(self.variances[:k])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def gram(rows: DataFrame, shape: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``r' r`` over all rows ``r`` that ``shape`` makes of the vectors ``x``; every task adds up its own first."""
    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = shape(_matrix(batch.column("x")))
            total += part.T @ part
        yield pa.record_batch({"place": pa.array(np.arange(size * size)), "value": pa.array(total.ravel())})

    sums = rows.select("x").mapInArrow(added, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    cells = sums.toArrow()
    total = np.zeros(size * size)
    total[cells["place"].to_numpy()] = cells["value"].to_numpy()
    return total.reshape(size, size)


def fit_whitening(rows: DataFrame) -> Whitening | None:
    """The whitening of the vectors ``x`` (equally long arrays of longs, none null); None if there are none."""
    sums = rows.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value"), F.count("*"))
    sums = sorted(map(tuple, sums.collect()))
    if not sums:
        return None
    n, total = sums[0][2], np.array([s for _, s, _ in sums], dtype=np.int64)
    size = len(total)

    def left(r: np.ndarray) -> np.ndarray:
        """Gram matrix of the centred rows times the inverse of ``r``, by a solve with that triangular factor."""
        return gram(rows, lambda x: np.linalg.solve(r.T, ((n * x - total) / n).T).T, size) / n

    r = np.eye(size)
    rest = left(r)
    for _ in range(MOST_PASSES):
        if np.abs(rest - np.eye(size)).max() < ORTHOGONAL or not rest.any():
            break
        r = np.linalg.cholesky(rest + SHIFT * np.trace(rest) * np.eye(size)).T @ r
        rest = left(r)
    # What the last pass left of the identity belongs to R as well.
    values, vectors = np.linalg.eigh(rest)
    _, spread, axes = np.linalg.svd(np.sqrt(np.maximum(values, 0))[:, None] * vectors.T @ r)
    kept = spread > LEAST_SPREAD * spread[0]
    return Whitening(n, total, axes[kept].T, spread[kept] ** 2, float((spread ** 2).sum()))


def squared_lengths(deviations: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row, as ``decimal(38, 0)``; in two halves, as squares may not fit 64 bits."""
    high, low = np.abs(deviations) >> 24, np.abs(deviations) & (1 << 24) - 1
    parts = [(p * q).sum(axis=1).tolist() for p, q in ((high, high), (high, low), (low, low))]
    return pa.array([(a << 48) + (b << 25) + c for a, b, c in zip(*parts)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int, vector_col: str = "x", id_col: str = "vec_id") -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error``, one row per row of ``vectors`` that has a vector.

    ``vector_col`` is an array of longs. The whitening is fitted on each
    distinct vector once, ``n`` in all. ``deviation`` is the squared length of
    ``n`` times the vector's distance from their mean. ``whitened`` has up to
    ``components`` entries, for the axes of greatest variance; ``explained``
    has each one's share of the whole variance. ``identity_error`` tells how
    far the covariance of the whitened vectors is from the identity.

    Null and empty vectors are left out, as are those of another length than
    most have (of equally frequent lengths the greater counts). Axes without
    any variance have no entry, so equal vectors get empty arrays.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
    sizes = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size = sizes.first()
    rows = rows.where(F.size("x") == F.lit(size["size"] if size else 0))
    distinct = saved(rows.select("x").where(F.size("x") > 0).distinct())
    fit = fit_whitening(distinct)
    k = 0 if fit is None else min(components, len(fit.variances))
    error = float(np.abs(gram(distinct, lambda x: fit.whitened(x, k), k) / fit.n - np.eye(k)).max()) if k else 0.0
    explained = (fit.variances[:k] / fit.trace).tolist() if k else []

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(x: pa.Array) -> pa.Array:
        x = _matrix(x)
        ends = np.arange(len(x) + 1, dtype=np.int32) * k
        whitened = pa.ListArray.from_arrays(ends, pa.array(fit.whitened(x, k).ravel()))
        return pa.StructArray.from_arrays([squared_lengths(fit.deviations(x)), whitened], names=["deviation", "whitened"])

    return rows.withColumn("p", project("x")).select(
        "id", F.lit(fit.n if fit else 0).cast("long").alias("n"), "p.deviation", "p.whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
