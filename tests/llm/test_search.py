"""Tests for exact maximum inner product search."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hornwork.llm.pivot_index import PivotIndex, Pivots, build_pivot_index
from hornwork.llm.search import (
    Tiling,
    compute_score_upper_bounds,
    find_top_inner_products,
)
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.samples import table, with_conflicting_columns

LONG_VECTORS_SCHEMA = "vec_id long, embedding array<long>"
DOUBLE_VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def search(spark, vectors, queries, k, schema=LONG_VECTORS_SCHEMA, **index_options):
    index = build_pivot_index(
        with_conflicting_columns(table(spark, vectors, schema)), **index_options
    )
    return rows(find_top_inner_products(index, table(spark, queries, schema), k))


def clustered(n_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8)) * 1000
    return (
        centres[rng.integers(12, size=n_rows)] + rng.normal(size=(n_rows, 8)) * 20
    ).astype(int)


@pytest.mark.parametrize("kind", ["clustered", "tied", "mixed lengths"])
def test_results_match_brute_force(spark, kind):
    rng = np.random.default_rng(1)
    matrix = {
        "clustered": clustered(3000),
        "tied": np.vstack([rng.integers(-1, 2, (2000, 3)), np.ones((1000, 3), int)]),
        "mixed lengths": rng.integers(-9, 10, (3000, 6))
        * rng.integers(0, 99, (3000, 1)),
    }[kind]
    vectors = list(
        zip(random.Random(0).sample(range(-99, 9999), 3000), matrix.tolist())
    )
    actual = search(
        spark, vectors, vectors[::40], 5, segment_rows=100 if kind == "tied" else 600
    )
    assert actual == brute_force.top_products(vectors, vectors[::40], 5)


def test_hot_pivot_with_multiple_query_batches(spark):
    matrix = np.random.default_rng(2).integers(-20, 21, (2700, 4))
    vectors = list(enumerate(matrix[:200].tolist()))
    queries = list(enumerate(matrix.tolist()))
    actual = search(spark, vectors, queries, 3, max_pivots=2, segment_rows=10)
    assert actual == brute_force.top_products(vectors, queries, 3)


@pytest.mark.parametrize("stripe_bytes, every", [(10**6, 1), (3000, 15)])
def test_tiled_search_matches_brute_force(spark, monkeypatch, stripe_bytes, every):
    monkeypatch.setattr("hornwork.llm.search._TILE_PAIRS", 1)
    monkeypatch.setattr("hornwork.llm.search._STRIPE_BYTES", stripe_bytes)
    matrix = np.vstack(
        [np.random.default_rng(3).integers(-200, 200, (600, 5)), [[7] * 5] * 300]
    )
    vectors = list(enumerate(matrix.tolist()))
    actual = search(spark, vectors, vectors[::every], 4, segment_rows=150)
    assert actual == brute_force.top_products(vectors, vectors[::every], 4)


def test_query_replication_scales_with_tasks_not_rows_or_pivots():
    def make_tiling(n_pivots, rows_per_pivot):
        pivots = Pivots(
            np.zeros((n_pivots, 64)),
            None,
            None,
            None,
            np.full(n_pivots, rows_per_pivot),
        )
        index = PivotIndex(pivots, None, 4096, "long", np.dtype(np.int16))
        return Tiling.of(index, n_queries=n_pivots * rows_per_pivot // 50, n_tasks=200)

    small = make_tiling(250, 4000)
    large = make_tiling(1000, 16_000)
    huge = make_tiling(1000, 10**6)
    assert (
        (small.n_stripes, small.n_bands) == (large.n_stripes, large.n_bands) == (100, 2)
    )
    assert huge.n_bands == 1 and 2**25 < huge.stripe_rows * 128 <= 2**26


def test_index_covers_all_rows_and_upper_bounds_are_valid_and_selective(spark):
    matrix = clustered(6000)
    index = build_pivot_index(
        table(spark, enumerate(matrix.tolist()), LONG_VECTORS_SCHEMA), segment_rows=200
    )
    assert index.segments.agg(F.max(F.size("members"))).first()[0] == 200
    ids, pivot_ids = np.array(
        rows(index.segments.select(F.explode("members.id"), "pivot"))
    ).T
    assert ids.tolist() == list(range(6000))

    pivots = index.pivots
    scores = matrix[:50] @ matrix.T
    extents = pivots.inner_radius, pivots.outer_radius, pivots.max_norm
    bounds = compute_score_upper_bounds(
        matrix[:50].astype(float), pivots.centres, *extents
    )[:, pivot_ids]
    assert (scores <= bounds).all()
    assert (bounds < np.sort(scores, axis=1)[:, [-6]]).mean() > 0.7


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, 1.0, 9.0])]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan]),
        (8, [-np.inf]),
        (None, [1.0]),
    ]
    queries = [*valid, (9, [1.0, 1.0, 1.0, 7.0])]
    actual = search(
        spark,
        [*valid, valid[0], *invalid],
        [*queries * 2, *invalid],
        9,
        DOUBLE_VECTORS_SCHEMA,
    )
    assert actual == brute_force.top_products([*valid, valid[0]], queries, 9)


def test_scores_beyond_double_precision_stay_exact(spark):
    vectors = [(n, [2**31, n]) for n in range(1, 5)] + [(9, [-(2**62), 0])]
    expected = brute_force.top_products(vectors[:4], vectors[:1], 3)
    assert search(spark, vectors, vectors[:1], 4) == [*expected, (1, 4, 9, -(2**63))]


def test_empty_tables(spark):
    assert search(spark, [], [(1, [1])], 5) == []
    assert search(spark, [(1, [1])], [], 5) == []
