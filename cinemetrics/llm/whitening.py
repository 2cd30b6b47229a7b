"""Whitening of embeddings by spectral divide and conquer.

The polar factor of a symmetric matrix has the same eigenvectors and the eigenvalues 1 and -1, so the
polar factor of a shifted covariance gives the projector onto all components above the shift.  Splitting
the covariance along it, and each half again, ends in single components.  The polar factor comes from
the dynamically weighted Halley iteration, which needs QR decompositions only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm.tables import cut, read_table
from cinemetrics.llm.vectors import matrix, slices, summed, usable

COMPONENTS = 16
#: Steps of a component on the grid that vectors are rounded down to, and what is added to each.
STEPS, OFFSET = 64, 1_000_000
SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def polar(square: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix that is not singular."""
    size, eps = len(square), np.finfo(float).eps
    x, least = square / np.linalg.norm(square), eps
    for _ in range(30):
        d = np.cbrt(4 * (1 - least**2) / least**4)
        a = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * np.sqrt(1 + d)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        now = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        now = (now + now.T) / 2
        moved, x = np.linalg.norm(now - x), now
        least = min(1.0, least * (a + b * least**2) / (1 + c * least**2))
        if moved < 1e-13 * size and 1 - least < 1e-8:
            break
    return x


def halves(square: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the invariant subspaces above and below a shift between the eigenvalues.

    The mean eigenvalue lies between the others.  When it is itself one of them, the polar factor is not
    defined, which the part left between the halves shows; then a shift beside it is tried.
    """
    size, spread = len(square), np.linalg.norm(square - np.trace(square) / len(square) * np.eye(len(square)))
    best = None
    for aside in (0, 0.07, -0.07, 0.19, -0.19, 0.31, -0.31, 0.011, -0.011):
        shift = np.trace(square) / size + aside * spread / np.sqrt(size)
        projector = (polar(square - shift * np.eye(size)) + np.eye(size)) / 2
        above = int(round(np.trace(projector)))
        if not 0 < above < size:
            continue
        basis = np.linalg.qr(projector @ np.random.default_rng(size).normal(size=(size, above)))[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        left = np.linalg.norm(basis[:, above:].T @ square @ basis[:, :above]) / np.linalg.norm(square)
        if best is None or left < best[0]:
            best = left, basis[:, :above], basis[:, above:]
        if left < 1e-14 * size:
            break
    if best is None:
        raise ArithmeticError("no shift separates the eigenvalues")
    return best[1], best[2]


def spectrum(square: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(square)

    def split(part: np.ndarray, basis: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        beside = np.linalg.norm(part - np.diag(np.diag(part)))
        if beside <= 4 * np.finfo(float).eps * scale:
            yield from zip(np.diag(part), basis.T, strict=True)
            return
        for half in halves(part):
            inner = half.T @ part @ half
            yield from split((inner + inner.T) / 2, basis @ half)

    found = sorted(split(square, np.eye(len(square))), key=lambda pair: -pair[0])
    return np.array([value for value, _ in found]), np.array([axis for _, axis in found]).reshape(square.shape).T


def squared_deviation(points: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over the dimensions of ``(n * x - sum)**2``, exactly; null where a long cannot hold it."""
    away = points.astype(object) * n - sums.astype(object) if n * np.abs(points).max(initial=0) >= 2**62 else points * n - sums
    if np.abs(away).max(initial=0) >= (2**62 / points.shape[1]) ** 0.5:
        totals = (away.astype(object) ** 2).sum(axis=1)
        return [int(x) if x < 2**63 else None for x in totals]
    return (away**2).sum(axis=1).tolist()


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Leading principal components of each vector, scaled to variance 1.

    ``vectors`` has ``vec_id, embedding``; other columns are ignored.  One row for each vector and
    component: ``vec_id, component`` (from 1, by falling variance), ``n`` (distinct vectors, which the
    covariance is over), ``deviation`` (exact squared distance from the mean, times n squared),
    ``whitened``, ``explained`` (the component's part of the whole variance) and ``identity_error`` (how far
    the covariance of the whitened vectors is from the identity).

    Null and empty vectors, and those with a null or non-finite component, are left out, as are vectors
    whose length is not the most frequent one.  Repeated vectors count once in the covariance, and each
    of their rows is returned.  Components without variance are left out, so one distinct vector, or none,
    gives no rows.  Null ids stay null.
    """
    kept = vectors.where(usable(F.col("embedding")))
    lengths = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    common = lengths.first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    points = kept.where(F.size("embedding") == common.length).select("vec_id", grid.alias("x"))
    fit = cut(points.select("x").distinct())
    n, size = fit.count(), common.length
    sums = summed(fit, lambda part: matrix(part.column("x")).sum(axis=0), (size,), "long")
    mean = sums / n

    def spread(part: pa.RecordBatch) -> np.ndarray:
        centred = matrix(part.column("x")) - mean
        return centred.T @ centred

    covariance = summed(fit, spread, (size, size)) / n
    values, axes = spectrum((covariance + covariance.T) / 2)
    count = min(components, int((values > 1e-12 * max(values[0], 0)).sum()))
    if not count:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    scaled = axes[:, :count] / np.sqrt(values[:count])

    def moments(part: pa.RecordBatch) -> np.ndarray:
        white = (matrix(part.column("x")) - mean) @ scaled
        return np.vstack([white.sum(axis=0), white.T @ white])

    total = summed(fit, moments, (count + 1, count)) / n
    error = float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(count)).max(initial=0))
    explained = values[:count] / np.trace(covariance)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x, rows = matrix(part.column("x")), len(part)
            each = np.repeat(np.arange(rows), count)
            yield pa.record_batch(
                {
                    "vec_id": part.column("vec_id").take(pa.array(each)),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), rows),
                    "n": np.full(rows * count, n),
                    "deviation": pa.array(squared_deviation(x, n, sums), pa.int64()).take(pa.array(each)),
                    "whitened": ((x - mean) @ scaled).ravel(),
                    "explained": np.tile(explained, rows),
                    "identity_error": np.full(rows * count, error),
                }
            )

    return points.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(projected, SCHEMA)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whitened(read_table(spark, data_dir, "embeddings"))
