"""Exact k-means on integer vectors, with most centroids ruled out by their simplex projections.

A few pivots span a simplex.  The distances of a vector to them, computed once,
place it as the apex over that simplex: coordinates within the pivots' space and
a height above it.  Two apexes are as far apart as their vectors at most if the
heights point the same way, and at least if they point opposite ways.  So a
centroid whose lower bound exceeds another one's upper bound can't be nearest,
and only the others are compared exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.vectors import integer_vectors, integers, lists, squared_distances
from tributary.sources.tables import load_table

CENTROIDS, ROUNDS, WIDTH, SEED = 40, 5, 64, 2
PIVOTS = 16
#: Pivots closer than this to the space of the others, in shares of the first distance, would make bounds inexact.
FLAT = 0.05
#: Rounding errors of bounds, in shares of the squared distances involved.
SLACK = 1e-6
#: Vectors handled at once.
SLICE = 10_000


class Simplex:
    """Pivots in general position, chosen from ``pool``, each as far as possible from the space of the others."""

    def __init__(self, pool: np.ndarray):
        self.pivots, self.corners = pool[:1], np.zeros((1, 1))
        first = np.sqrt(squared_distances(pool, pool[:1]).max())
        while len(self.pivots) < PIVOTS:
            apexes = self.apexes(pool)
            best = int(apexes[:, -1].argmax())
            if apexes[best, -1] <= FLAT * first:
                break
            self.pivots = np.vstack([self.pivots, pool[best]])
            self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1)))[:, :apexes.shape[1]], apexes[best]])
            self.corners = np.pad(self.corners, ((0, 0), (0, 1)))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates from the distances to the pivots; the last one is the height."""
        squared = squared_distances(vectors, self.pivots).astype(float)
        out, height = np.zeros((len(vectors), len(self.pivots))), squared[:, 0]
        for i in range(1, len(self.pivots)):
            corner, up = self.corners[i, :i - 1], self.corners[i, i - 1]
            across = ((out[:, :i - 1] - corner)**2).sum(axis=1)
            out[:, i - 1] = (across + up * up + height - squared[:, i]) / (2 * up)
            height = np.maximum(height - out[:, i - 1]**2, 0)
        out[:, -1] = np.sqrt(height)
        return out


def possible(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids (columns, as apexes) may be nearest to which vectors."""
    sizes = (apexes**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    lower = sizes - 2 * apexes @ centroids.T
    upper = lower + 4 * apexes[:, -1:] * centroids[:, -1]
    return lower <= (upper + SLACK * sizes).min(axis=1, keepdims=True) + SLACK * sizes


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector (of equals, the first) and the squared distance to it."""
    candidate = possible(apexes, centroid_apexes)
    distance = np.full(candidate.shape, np.iinfo(np.int64).max)
    for i, centroid in enumerate(centroids):
        rows = np.flatnonzero(candidate[:, i])
        distance[rows, i] = squared_distances(vectors[rows], centroid[None])[:, 0]
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(vectors)), best]


def clustered(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS,
              width: int = WIDTH) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector, and the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components count as
    floor(256 * x).  Vectors of another width, or with components that are null,
    non-finite or 524,288 and more, are left out.  The first centroids are the
    vectors whose ids have the smallest hashes; those without an id come last.
    With fewer vectors, there are fewer centroids.
    """
    rows = integer_vectors(vectors.select("vec_id", "embedding"), "embedding", width)
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    start = rows.orderBy(order.asc_nulls_last(), "embedding").limit(count).select("embedding").toArrow()
    centroids = integers(start.column(0), width)
    if not len(centroids):
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    simplex = Simplex(centroids)

    def project(batches):
        for b in batches:
            yield pa.record_batch([*b.columns, lists(simplex.apexes(integers(b.column("embedding"), width)))],
                                  names=["vec_id", "embedding", "apex"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    projected = stored(rows.mapInArrow(project, f"vec_id {id_type}, embedding array<int>, apex array<double>"), "apexes")

    def assigned(batches, centroids):
        """Slices of a batch with their vectors' clusters and distances."""
        corners = simplex.apexes(centroids)
        for b in batches:
            for i in range(0, b.num_rows, SLICE):
                part = b.slice(i, SLICE)
                v = integers(part.column("embedding"), width)
                apexes = part.column("apex").flatten().to_numpy().reshape(len(v), -1)
                yield part, v, *nearest(v, apexes, centroids, corners)

    def moved(centroids: np.ndarray) -> np.ndarray:
        """The centroids after one round; tasks hand on one sum for each cluster."""
        def add_up(batches):
            total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, v, cluster, _ in assigned(batches, centroids):
                np.add.at(total, cluster, v)
                n += np.bincount(cluster, minlength=len(n))
            yield pa.record_batch([pa.array(np.arange(len(n))), pa.array(n), lists(total)], names=["cluster", "n", "total"])

        sums = (projected.mapInArrow(add_up, "cluster bigint, n bigint, total array<bigint>").groupBy("cluster")
                .agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]).where("`sum(n)` > 0").toPandas().to_numpy())
        after = centroids.copy()
        after[sums[:, 0]] = sums[:, 2:] // sums[:, 1:2]
        return after

    for _ in range(rounds):
        centroids = moved(centroids)

    def label(batches):
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.record_batch([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])

    return stored(projected.mapInArrow(label, f"vec_id {id_type}, cluster int, distance bigint"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's cluster, its squared distance from the centroid, and how tight clusters are."""
    rows, centroids = clustered(load_table(spark, base_dir, "embeddings"))
    inertia = {r[0]: r[1] for r in rows.groupBy("cluster").agg(F.sum("distance")).collect()}  # a row for each centroid
    about = [(i, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
             for i, total in inertia.items()]
    return rows.join(F.broadcast(spark.createDataFrame(
        about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
