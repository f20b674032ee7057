"""Lloyd's k-means in exact integer arithmetic, over a vector-approximation file.

Each iteration is a single scan. Only partial sums per centroid and dimension are shuffled, so
skewed cluster sizes add no cost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.llm.pivot_index import to_matrix
from hornwork.llm.va_file import VaFile
from hornwork.plans.scratch import materialize

# Limit on the total number of centroid components, since the centroids are sent to every task.
MAX_CENTROID_COMPONENTS = 2**22


@dataclass(frozen=True)
class Clustering:
    """``assignments`` has ``(vec_id, cluster, distance)`` per vector, with squared distances.

    ``clusters`` has ``(cluster, centroid, n_vectors, cluster_inertia, inertia)`` per cluster, with
    the within-cluster and overall sums of those distances. A sum that overflows 64 bits is null.
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    index: VaFile, n_clusters: int, n_iterations: int, seed: int = 0
) -> Clustering:
    """Update centroids to their floored means up to ``n_iterations`` times, then assign vectors.

    Centroids are numbered from 0 and initialized to the vectors with the smallest SHA-256 of
    ``seed:vec_id``. The result is deterministic for given rows and seed.

    Distance ties go to the lower cluster number, and an empty cluster keeps its centroid. Duplicate
    rows all count and may produce identical initial centroids. The number of clusters is capped at
    the number of vectors, and empty input returns empty results.
    """
    if not 0 < n_clusters * index.n_dimensions <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"The centroids must have 1 to {MAX_CENTROID_COMPONENTS} components."
        )
    centroids = _init_centroids(index, n_clusters, seed)
    for _ in range(n_iterations):
        previous_centroids = centroids
        centroids = _update_centroids(index, centroids)
        if np.array_equal(previous_centroids, centroids):
            break
    nearest = index.with_nearest(centroids, all_distances=True)
    assignments = materialize(
        nearest.selectExpr("id AS vec_id", "nearest AS cluster", "distance")
    )
    return Clustering(assignments, _summarize_clusters(assignments, centroids))


def _init_centroids(index: VaFile, n_clusters: int, seed: int) -> np.ndarray:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sorted_by_hash = index.rows.select(digest.alias("digest"), "vector").orderBy(
        "digest", "vector"
    )
    vectors = sorted_by_hash.limit(n_clusters).toArrow()["vector"].combine_chunks()
    return to_matrix(vectors, index.n_dimensions)


def _update_centroids(index: VaFile, centroids: np.ndarray) -> np.ndarray:
    totals = (
        index.with_nearest(centroids)
        .select("nearest", F.posexplode("vector").alias("dimension", "component"))
        .groupBy("nearest", "dimension")
        .agg(F.sum("component"), F.count("*"))
    )
    cluster, dimension, total, count = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    means = centroids.copy()
    means[cluster, dimension] = total // count
    return means


def _summarize_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    distance_sum = F.sum(F.col("distance").cast("decimal(38, 0)"))
    for cluster, size, inertia in (
        assignments.groupBy("cluster").agg(F.count("*"), distance_sum).collect()
    ):
        sizes[cluster], inertias[cluster] = size, int(inertia)

    def to_nullable_int64(values: list[int]) -> pa.Array:
        return pa.array(
            [value if value < 2**63 else None for value in values], pa.int64()
        )

    clusters = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
        "n_vectors": to_nullable_int64(sizes),
        "cluster_inertia": to_nullable_int64(inertias),
        "inertia": to_nullable_int64([sum(inertias)] * len(centroids)),
    }
    return assignments.sparkSession.createDataFrame(pa.table(clusters))
