"""Exact centroid clustering that measures few distances.

Vectors are whole numbers, so distances, ties and means are exact.  A rotation to the principal axes puts
most of the distance between two vectors into the first coordinates; of the rest, only the length is
stored.  The distance over the first coordinates plus the squared difference of the rest lengths is never
above the whole distance, so a centroid whose bound is above a distance already found is out.  The other
centroids are measured in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm.tables import cut, read_table
from cinemetrics.llm.vectors import lists, matrix, slices, summed, usable

CENTROIDS, ROUNDS, LENGTH = 40, 5, 64
#: Steps of a component on the grid that vectors are rounded down to.
STEPS = 256
#: Coordinates along the principal axes that are stored.
LEADING = 16
#: Largest component on the grid; squared distances of larger ones may not fit a long.
LARGEST = 1 << 27
SCHEMA = (
    "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
)


def principal_axes(points: DataFrame, length: int, leading: int) -> np.ndarray:
    """Axes along which all ``points`` (column ``x``) vary most, as columns."""

    def moments(part: pa.RecordBatch) -> np.ndarray:
        x = matrix(part.column("x")).astype(float)
        return np.vstack([x.T @ x, x.sum(axis=0), np.full(length, len(x))])

    total = summed(points, moments, (length + 2, length))
    mean = total[length] / max(total[length + 1, 0], 1)
    covariance = total[:length] / max(total[length + 1, 0], 1) - np.outer(mean, mean)
    return np.linalg.eigh(covariance)[1][:, ::-1][:, :leading]


def rotated(points: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates, and the length of what they leave."""
    leading = points @ axes
    return leading, np.sqrt(np.maximum((points.astype(float) ** 2).sum(axis=1) - (leading**2).sum(axis=1), 0))


def nearest(points: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each point, the smaller number at a tie, and its squared distance."""
    if not len(points):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    centre, beside = rotated(centroids, axes)
    lengths = (leading**2).sum(axis=1)[:, None] + (centre**2).sum(axis=1)
    bound = lengths - 2 * leading @ centre.T + (rest[:, None] - beside) ** 2
    first = bound.argmin(axis=1)
    measured = ((points - centroids[first]) ** 2).sum(axis=1)
    # Rounding in the stored coordinates must not drop a centroid.
    margin = 1e-5 * (lengths + rest[:, None] ** 2 + beside**2) + 1
    row, centroid = np.nonzero(bound - margin <= measured[:, None])
    distance = ((points[row] - centroids[centroid]) ** 2).sum(axis=1)
    order = np.lexsort((centroid, distance, row))
    best = order[np.r_[True, row[order][1:] != row[order][:-1]]]
    return centroid[best], distance[best]


def stored(points: DataFrame, axes: np.ndarray) -> DataFrame:
    """``vec_id, x, leading, rest``: what every round reads."""

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x = matrix(part.column("x"))
            if np.abs(x).max(initial=0) > LARGEST:
                raise ValueError(f"a component is above {LARGEST // STEPS}; squared distances would not fit a long")
            leading, rest = rotated(x, axes)
            yield pa.record_batch(
                {
                    "vec_id": part.column("vec_id"),
                    "x": lists(x.astype(np.int32)),
                    "leading": lists(leading.astype(np.float32)),
                    "rest": rest.astype(np.float32),
                }
            )

    return cut(points.mapInArrow(turned, "vec_id long, x array<int>, leading array<float>, rest float"))


def assigned(part: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = matrix(part.column("x")).astype(np.int64)
    leading, rest = matrix(part.column("leading")).astype(float), part.column("rest").to_numpy().astype(float)
    return x, *nearest(x, leading, rest, centroids, axes)


def clustered(
    vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, length: int = LENGTH, salt: str = "2:"
) -> DataFrame:
    """Cluster the vectors of one length around ``count`` centroids.

    ``vectors`` has ``vec_id, embedding``; other columns are ignored.  The first centroids are the vectors
    whose salted ids have the smallest SHA-256.  Each round moves every centroid to the mean of its
    vectors, rounded down; one without vectors stays.  One row for each vector: ``vec_id, cluster,
    distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all)
    and ``centroid_sha256`` (of the centroid's components, joined by commas).

    Null vectors, those of another length and those with a null or non-finite component are left out.
    Repeated rows each count and are each returned.  With fewer vectors than ``count``, each starts a
    cluster; with none, there are no rows.  Vectors without an id are clustered, but start no cluster unless
    ids run out.
    """
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    kept = vectors.where(usable(F.col("embedding")) & (F.size("embedding") == length))
    points = kept.select(F.col("vec_id").cast("long").alias("vec_id"), grid.alias("x"))
    chosen = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(chosen.asc_nulls_last(), "x").limit(count).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    centroids = np.array([row.x for row in first], np.int64)
    axes = principal_axes(points, length, min(LEADING, length))
    rows = stored(points, axes)

    for _ in range(rounds):

        def moved(part: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            x, cluster, _ = assigned(part, centroids, axes)
            total = np.zeros((len(centroids), length + 1), np.int64)
            np.add.at(total, cluster, np.column_stack([x, np.ones(len(x), np.int64)]))
            return total

        total = summed(rows, moved, (len(centroids), length + 1), "long")
        means = total[:, :length] // np.maximum(total[:, length:], 1)
        centroids = np.where(total[:, length:] > 0, means, centroids)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, cluster, distance = assigned(part, centroids, axes)
            yield pa.record_batch({"vec_id": part.column("vec_id"), "cluster": cluster.astype(np.int32), "distance": distance})

    def inertias(part: pa.RecordBatch) -> np.ndarray:
        _, cluster, distance = assigned(part, centroids, axes)
        total = np.zeros(len(centroids), np.int64)
        np.add.at(total, cluster, distance)
        return total

    inertia = summed(rows, inertias, (len(centroids),), "long").tolist()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = F.array(*[F.struct(F.lit(i).cast("long"), F.lit(d)) for i, d in zip(inertia, digests, strict=True)])
    return (
        rows.mapInArrow(told, "vec_id long, cluster int, distance long")
        .withColumn("_of", F.get(of_cluster, F.col("cluster")))
        .select(
            "vec_id",
            "cluster",
            "distance",
            F.col("_of.col1").alias("cluster_inertia"),
            F.lit(sum(inertia)).cast("long").alias("inertia"),
            F.col("_of.col2").alias("centroid_sha256"),
        )
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return clustered(read_table(spark, data_dir, "embeddings"))
