"""Tests for the vector-approximation file (VA-file) index and k-means clustering on top of it."""

import numpy as np
import pytest

from hornwork.llm.clustering import cluster_vectors
from hornwork.llm.va_file import QuantizationGrid, build_va_file
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.samples import physical_plan, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def blobs(n_rows):
    rng = np.random.default_rng(0)
    centers = rng.integers(-1000, 1000, (6, 11))
    return centers, centers[rng.integers(6, size=n_rows)] + rng.integers(
        -600, 600, (n_rows, 11)
    )


def squared_distances(vectors, centers):
    return ((vectors[:, None] - centers) ** 2).sum(axis=2)


@pytest.mark.parametrize("bits", [1, 3, 6, 8])
def test_distance_bounds_hold_for_out_of_sample_vectors(bits):
    centers, vectors = blobs(500)
    grid = QuantizationGrid.fit(
        vectors[:50], vectors.min(axis=0), vectors.max(axis=0), bits
    )
    packed = grid.compress(vectors)
    lower, upper = grid.intervals(packed, centers)
    assert packed.shape == (500, -(-11 * bits // 8))
    assert (lower <= squared_distances(vectors, centers)).all()
    assert (upper >= squared_distances(vectors, centers)).all()


def test_fetches_full_vectors_only_when_distance_bounds_overlap(spark, capsys):
    centers, vectors = blobs(3000)
    index = build_va_file(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 11, bits=4
    )
    result_df = index.with_nearest(centers)
    assert "Exchange" not in physical_plan(result_df, capsys)
    _, nearest, distances = zip(*rows(result_df, "id", "nearest", "distance"))
    assert list(nearest) == squared_distances(vectors, centers).argmin(axis=1).tolist()

    lower, upper = index.grid.intervals(index.grid.compress(vectors), centers)
    has_overlap = (lower <= upper.min(axis=1, keepdims=True)).sum(axis=1) > 1
    assert [distance is not None for distance in distances] == has_overlap.tolist()
    assert 0 < has_overlap.mean() < 0.5


@pytest.mark.parametrize("kind, bits", [("blobs", 2), ("blobs", 6), ("tied", 6)])
def test_clusters_match_brute_force(spark, kind, bits):
    ties = np.vstack(
        [np.random.default_rng(1).integers(-1, 2, (400, 2)), np.ones((400, 2), int)]
    )
    matrix = blobs(800)[1] if kind == "blobs" else ties
    vectors = list(enumerate(matrix.tolist(), start=-20))
    index = build_va_file(
        table(spark, vectors, VECTORS_SCHEMA), matrix.shape[1], bits, sample_rows=100
    )
    result = cluster_vectors(index, n_clusters=7, n_iterations=3, seed=4)

    assignments, centroids = brute_force.k_means(vectors, 7, 3, seed=4)
    assert rows(result.assignments) == assignments
    cluster_distances = [
        [distance for _, cluster, distance in assignments if cluster == cluster_id]
        for cluster_id in range(7)
    ]
    inertia = sum(map(sum, cluster_distances))
    expected = [
        (n, centroids[n], len(cluster_distances[n]), sum(cluster_distances[n]), inertia)
        for n in range(7)
    ]
    assert rows(result.clusters) == expected
    assert kind == "blobs" or [] in cluster_distances


def test_skips_invalid_vectors_and_keeps_duplicates(spark):
    valid = [(1, [1, 2]), (1, [1, 2]), (1, [-7, 0]), (2, [3, -4])]
    invalid = [(5, None), (6, [1, None]), (7, []), (8, [1, 2, 3]), (None, [1, 1])]
    index = build_va_file(
        with_conflicting_columns(table(spark, valid + invalid, VECTORS_SCHEMA)), 2
    )
    for n_clusters in (1, 9):
        result = cluster_vectors(index, n_clusters, n_iterations=2)
        assert (
            rows(result.assignments)
            == brute_force.k_means(valid, n_clusters, 2, seed=0)[0]
        )


def test_large_components_stay_exact_or_raise(spark):
    vectors = [(vec_id, [(-1) ** vec_id * (2**30 + 1)]) for vec_id in range(20)]
    result = cluster_vectors(
        build_va_file(table(spark, vectors, VECTORS_SCHEMA), 1), 1, n_iterations=1
    )
    assert set(rows(result.assignments, "distance")) == {((2**30 + 1) ** 2,)}
    assert rows(result.clusters) == [(0, [0], 20, None, None)]
    with pytest.raises(ValueError, match="overflow"):
        build_va_file(table(spark, [(1, [-(2**63)]), (2, [0])], VECTORS_SCHEMA), 1)
    with pytest.raises(TypeError, match="integers"):
        build_va_file(
            table(spark, [(1, [0.5])], "vec_id long, embedding array<float>"), 1
        )


def test_handles_empty_input(spark):
    result = cluster_vectors(
        build_va_file(table(spark, [], VECTORS_SCHEMA), 4), 3, n_iterations=2
    )
    assert result.assignments.collect() == result.clusters.collect() == []
