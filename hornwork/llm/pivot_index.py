"""A vector index keyed by nearest pivot and distance to that pivot (Jagadish et al., 2005)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hornwork.llm.kernels import to_binary_array, map_batches, expand_run_lengths
from hornwork.llm.offsets import with_offsets, with_tie_breaker
from hornwork.plans.scratch import materialize

_KMEANS_ITERATIONS = 5
_BLOCK_ROWS = 1024
# Caps the vector components per segment, query batch or sample, regardless of dimension.
MAX_COMPONENTS = 2**19


@dataclass(frozen=True)
class Pivots:
    """Pivot centroids, with the bounds and row count of the vectors assigned to each."""

    centres: np.ndarray
    inner_radius: np.ndarray
    outer_radius: np.ndarray
    max_norm: np.ndarray
    n_rows: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """An index in which each ``segments`` row holds up to ``segment_rows`` members of one pivot.

    ``members`` is sorted by distance to the pivot. Vectors are serialized as arrays of
    ``stored_type``, the narrowest dtype that fits all components.
    """

    pivots: Pivots
    segments: DataFrame
    segment_rows: int
    component_type: str
    stored_type: np.dtype


def build_pivot_index(
    vectors: DataFrame,
    max_pivots: int = 1024,
    sample_rows: int = 8192,
    segment_rows: int = 4096,
) -> PivotIndex:
    """Index the ``(vec_id, embedding)`` rows that pass :func:`filter_valid_vectors`.

    The pivots are k-means centroids of at most ``sample_rows`` vectors, sampled by id hash. They
    affect how much a search can prune, but never its results. A skewed pivot is split into
    segments of ``segment_rows``, even if its vectors are identical.
    """
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    component_type = "long" if is_integral else "double"
    valid_df = with_tie_breaker(filter_valid_vectors(vectors, component_type), "tie")
    range_aggs = F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    max_width = F.greatest(F.max(F.size("vector")), F.lit(1))
    n_rows, width, min_value, max_value = valid_df.agg(
        F.count("*"), max_width, *range_aggs
    ).first()
    stored_type = (
        np.min_scalar_type(min(min_value or 0, ~(max_value or 0)))
        if is_integral
        else np.dtype(float)
    )
    max_rows = max(MAX_COMPONENTS // width, 1)
    segment_rows = min(segment_rows, max_rows)
    sample = (
        valid_df.orderBy(F.xxhash64("id"), "id")
        .limit(min(sample_rows, 8 * max_rows))
        .toArrow()
    )
    points = to_matrix(sample["vector"].combine_chunks(), width).astype(float)
    centroids = _fit_kmeans(points, min(max_pivots, isqrt(n_rows) // 4 + 1))

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in iter_row_blocks(batches, min(_BLOCK_ROWS, max_rows)):
            stored_matrix = to_matrix(block["vector"], width).astype(stored_type)
            matrix = stored_matrix.astype(float)
            distances = pairwise_distances(matrix, centroids)
            norms = np.linalg.norm(matrix, axis=1)
            payload_columns = block["id"], to_binary_array(stored_matrix), block["tie"]
            yield distances.argmin(axis=1), distances.min(
                axis=1
            ), norms, *payload_columns

    payload_schema = "id long, vector binary, tie long"
    assigned_df = map_batches(
        valid_df,
        assign_pivots,
        f"pivot long, distance double, norm double, {payload_schema}",
    )
    segments = materialize(
        with_offsets(
            assigned_df, ["distance", "id", "tie"], F.lit(1), "place", ["pivot"]
        )
        .groupBy("pivot", F.expr(f"place div {segment_rows}").alias("segment"))
        .agg(
            F.min("distance").alias("inner_radius"),
            F.max("distance").alias("outer_radius"),
            F.max("norm").alias("max_norm"),
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_list(F.struct("distance", "id", "vector"))).alias(
                "members"
            ),
        )
    )
    pivots = _compute_pivot_bounds(segments, centroids)
    return PivotIndex(pivots, segments, segment_rows, component_type, stored_type)


def filter_valid_vectors(vectors: DataFrame, component_type: str) -> DataFrame:
    """Return ``(id, vector)`` for rows with a non-null id and only finite vector components."""
    is_finite = F.forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(f"array<{component_type}>").alias("vector"),
    ).where(F.col("id").isNotNull() & is_finite)


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``width`` components."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    row_idx, col_idx = expand_run_lengths(lengths)
    matrix = np.zeros((len(vectors), max(width, lengths.max())), values.dtype)
    matrix[row_idx, col_idx] = values
    return matrix[:, :width]


def pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each point to each centroid."""
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def iter_row_blocks(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split the batches into blocks of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = np.unique(points[:n_clusters], axis=0)
    for _ in range(_KMEANS_ITERATIONS if len(points) else 0):
        blocks = np.split(points, range(_BLOCK_ROWS, len(points), _BLOCK_ROWS))
        labels = np.concatenate(
            [pairwise_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _compute_pivot_bounds(segments: DataFrame, centroids: np.ndarray) -> Pivots:
    bounds_df = segments.groupBy("pivot").agg(
        F.min("inner_radius"), F.max("outer_radius"), F.max("max_norm"), F.sum("n_rows")
    )
    bounds = np.zeros((len(centroids), 4))
    for pivot, *pivot_bounds in bounds_df.collect():
        bounds[pivot] = pivot_bounds
    return Pivots(centroids, *bounds.T[:3], bounds[:, 3].astype(int))
