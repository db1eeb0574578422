"""Centroid clustering of integer vectors, with exact results and few distance scans.

Each vector remembers how near any other centroid than its own can be. When the centroids
move, that bound must be loosened. A cluster lies in a sphere, and seen from a moving
centroid the sphere fills a known angle; in the plane of the path and the sphere's centre,
the angle between them limits how much nearer the centroid can come to any member. That is
less than its whole drift unless it moves straight towards the cluster. A vector nearer to
its own centroid than to the bound keeps it; only the others are compared with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

LARGEST = 1 << 27        # components below this keep squared distances within a bigint
SCAN_ROWS = 4096         # vectors compared with all centroids at once
PATH_PARTS = 8           # a centroid's path is bounded part by part, which is tighter
_STATE = "vec_id bigint, v array<int>, cluster int, distance bigint, others double"


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which another centroid can have come nearer to a vector
    within ``radius`` of the cluster's old centroid. Negative if all others moved away."""
    most = np.full(len(old), -np.inf)
    for j, path in enumerate(new - old):
        drift = np.sqrt((path * path).sum())
        nearer = np.zeros(len(old))
        for part in range(PATH_PARTS if drift else 0):
            to = old - (old[j] + path * (part / PATH_PARTS))
            away = np.sqrt((to * to).sum(axis=1))
            outside = away > radius
            away = np.where(outside, away, 1)
            angle = np.arccos(np.clip(to @ path / (away * drift), -1, 1)) - np.arcsin(np.where(outside, radius, 1) / away)
            nearer += drift / PATH_PARTS * np.where(outside, np.cos(np.maximum(angle, 0)), 1)
        nearer[j] = -np.inf
        most = np.maximum(most, nearer)
    return most


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, a row for each of ``x``."""
    return (x * x).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1) - 2 * (x @ centroids.T)


def reassign(x: np.ndarray, cluster: np.ndarray, others: np.ndarray,
             centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(cluster, squared distance, bound on the others, vectors scanned) for the vectors ``x``,
    whose other centroids are at least ``others`` away."""
    own = x - centroids[cluster]
    distance = (own * own).sum(axis=1)
    # The margin covers rounding, so that only a certainly nearest centroid is kept unseen.
    unsure = np.flatnonzero(np.sqrt(distance) * (1 + 1e-9) + 1e-3 >= others)
    cluster, others = cluster.copy(), others.copy()
    for start in range(0, len(unsure), SCAN_ROWS):
        rows = unsure[start:start + SCAN_ROWS]
        away = squared_distances(x[rows], centroids)
        cluster[rows] = away.argmin(axis=1)
        distance[rows] = away.min(axis=1)
        others[rows] = np.sqrt(np.partition(away, 1, axis=1)[:, 1]) if len(centroids) > 1 else np.inf
    return cluster, distance, others, len(unsure)


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype("i8")


def _assigned(state: DataFrame, centroids: np.ndarray, nearer: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            others = batch.column("others").to_numpy() - nearer[cluster]
            cluster, distance, others, _ = reassign(_matrix(batch, centroids.shape[1]), cluster, others, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(others)],
                names=["vec_id", "v", "cluster", "distance", "others"])
    return stored(state.mapInArrow(run, _STATE))


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(new centroids, radius of each cluster around its old one), from sums made on the executors."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, furthest = np.zeros((k, dims), "i8"), np.zeros(k, "i8"), np.zeros(k, "i8")
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            np.add.at(sums, cluster, _matrix(batch, dims))
            np.maximum.at(furthest, cluster, batch.column("distance").to_numpy())
            counts += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k), pa.int32()), pa.array(counts), pa.array(furthest), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "furthest", "sums"])
    parts = state.select("v", "cluster", "distance").mapInArrow(add, "cluster int, n bigint, furthest bigint, sums array<bigint>")
    new, radius = centroids.copy(), np.zeros(k)
    for cluster, n, furthest, *sums in parts.where("n > 0").groupBy("cluster").agg(
            F.sum("n"), F.max("furthest"), *[F.sum(F.col("sums")[i]) for i in range(dims)]).collect():
        new[cluster] = [s // n for s in sums]
        radius[cluster] = np.sqrt(furthest) * (1 + 1e-9)
    return new, radius


def integer_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """(vec_id, v): the components times ``scale``, rounded down, of the vectors that take part."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return vectors.where(F.size("embedding") == dims).where(sound).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64, scale: int = 256) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector.

    ``vectors`` has vec_id and embedding. Only vectors with exactly ``dims`` components, none
    null, non-finite or so large that distances overflow, take part. The first centroids are
    the ``k`` vectors whose seeded id hashes lowest (all, if there are fewer); each round
    assigns every vector to the nearest centroid, ties to the smaller number, and moves each
    non-empty centroid to its members' mean, rounded down. Distances are squared. Vectors
    without a vec_id take part but start no centroid unless there are too few others;
    repeated rows count each time. An empty table gives an empty result.
    """
    whole = stored(integer_vectors(vectors, dims, scale))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(draw.asc_nulls_last(), "v").limit(k).select("v").collect()
    centroids = np.array([row["v"] for row in first], "i8").reshape(len(first), dims)
    state = whole.select("vec_id", "v", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"), F.lit(0.0).alias("others"))
    if len(first):
        state = _assigned(state, centroids, np.zeros(len(first)))
    for _ in range(rounds if len(first) else 0):
        moved, radius = _moved(state, centroids)
        if (moved == centroids).all():
            break
        state = _assigned(state, moved, approach(centroids.astype("f8"), moved.astype("f8"), radius))
        centroids = moved
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = state.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string")
    # One row a cluster, so both small tables can be sent to every task.
    sums = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.crossJoin(F.broadcast(sums.agg(F.sum("cluster_inertia").alias("inertia")))).join(named, "cluster")
    return state.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
