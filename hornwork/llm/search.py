"""Exact top-k search by inner product in a pivot index.

Each query probes pivots, nearest first, in rounds of increasing size (waves). Within a pivot it
scans annuli of vectors at similar distances from the centre. The triangle inequality bounds the
score in each pivot and annulus, which is pruned if the bound is below the query's threshold: its
``k``-th best score so far, stored in the ``bar`` column.

Neither side is broadcast. The index is partitioned into stripes of many segments and the queries
into bands. Each task keeps one stripe in memory and streams one band of queries, so a query is
shuffled once per stripe for all the pivots it probes there. Pruning depends on the data: for
unclustered vectors the search degrades to a blockwise comparison of all queries with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import isqrt
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.llm.expressions import long_array
from hornwork.llm.kernels import to_binary_array, unpack_binary_values, map_batches
from hornwork.llm.pivot_index import (
    MAX_COMPONENTS,
    PivotIndex,
    Pivots,
    to_matrix,
    pairwise_distances,
    iter_row_blocks,
    filter_valid_vectors,
)
from hornwork.llm.words import scramble
from hornwork.plans.ordering import first_rows
from hornwork.plans.scratch import store
from hornwork.settings import shuffle_partitions

_QUERIES_PER_PACK = 1024
_ANNULUS_ROWS = 256
_STRIPE_BYTES = 64 * 1024**2
# Minimum number of query-row pairs that justifies replicating data for an additional task.
_TILE_PAIRS = 2**23
_PACKS_PER_LOAD = 8
_WAVE_GROWTH = 8
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class Tiling:
    """A grid of ``n_bands`` query partitions by ``n_stripes`` index partitions.

    Segments are ordered by pivot, and each belongs to the stripe of its first row. ``first_rows``
    and ``last_rows`` hold the starting row offsets of each pivot's first and last segment.
    """

    first_rows: np.ndarray
    last_rows: np.ndarray
    stripe_rows: int
    n_stripes: int
    n_bands: int

    @classmethod
    def of(cls, index: PivotIndex, n_queries: int, n_tasks: int) -> Self:
        """Choose the tiling that minimises row replication while each stripe fits in a task."""
        pivot_sizes = index.pivots.n_rows
        n_dims = index.pivots.centres.shape[1]
        n_rows = max(int(pivot_sizes.sum()), 1)
        n_tiles = min(n_tasks, n_rows * n_queries // _TILE_PAIRS + 1)
        optimal_stripes = min(
            isqrt(n_tiles * n_rows // max(n_queries, 1)) or 1, n_tiles
        )
        max_stripe_rows = (
            _STRIPE_BYTES // (n_dims * index.stored_type.itemsize + 16) or 1
        )
        stripe_rows = min(-(-n_rows // optimal_stripes), max_stripe_rows)
        n_stripes = -(-n_rows // stripe_rows)
        first_rows = np.cumsum(pivot_sizes) - pivot_sizes
        last_rows = (
            first_rows + (pivot_sizes - 1) // index.segment_rows * index.segment_rows
        )
        return cls(
            first_rows, last_rows, stripe_rows, n_stripes, n_tiles // n_stripes or 1
        )

    def tiles_of_segment(self) -> Column:
        """Return the tile ids of the stripe that contains each ``(pivot, segment_start)`` row."""
        pivot_offset = F.get(long_array(self.first_rows), F.col("pivot").cast("int"))
        stripe = F.floor(
            (pivot_offset + F.col("segment_start")) / self.stripe_rows
        ).cast("int")
        return F.sequence(stripe * self.n_bands, (stripe + 1) * self.n_bands - 1)

    def pivots_in(self, stripe: int) -> np.ndarray:
        """Return the pivots that may have a segment in the stripe."""
        first = self.first_rows // self.stripe_rows
        last = self.last_rows // self.stripe_rows
        return np.flatnonzero((first <= stripe) & (stripe <= last))


def find_top_inner_products(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches for each ``(vec_id, embedding)`` query.

    The output columns are ``(query_id, rank, vec_id, score)``. Ties are broken by the smaller
    ``vec_id``, and a query never matches a row with its own id. Integer vectors give exact integer
    scores, clamped to the 64-bit range.

    Rows with a null id or vector, or with a null or non-finite component, are excluded on both
    sides. Shorter vectors are zero-padded. Indexed rows that share an id are separate matches;
    queries are deduplicated by id, keeping the smallest vector. Other columns are ignored. A query
    returns fewer than ``k`` rows if the index has too few, and no rows if the index is empty.
    """
    valid_df = filter_valid_vectors(queries, index.component_type)
    unique_queries = store(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))
    tiling = Tiling.of(
        index, unique_queries.n_rows, shuffle_partitions(queries.sparkSession)
    )
    top_k = partial(
        first_rows, group=["query_id"], order=[F.desc("score"), "vec_id"], count=k
    )

    wave = slice(0, 1)
    null_threshold = F.lit(None).cast(index.component_type)
    best = store(
        top_k(
            _search_wave(
                index,
                tiling,
                unique_queries.df.withColumn("bar", null_threshold),
                wave,
                k,
            )
        )
    )
    while wave.stop < len(index.pivots.centres):
        wave = slice(wave.stop, wave.stop * _WAVE_GROWTH)
        thresholds = best.df.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS bar"
        )
        matches = _search_wave(
            index, tiling, unique_queries.df.join(thresholds, "id", "left"), wave, k
        )
        previous = best
        best = store(top_k(matches.union(best.df.drop("rank"))))
        previous.release()
    return best.df.select("query_id", "rank", "vec_id", "score")


def compute_score_upper_bounds(
    queries: np.ndarray,
    centres: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    max_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product for each query and annulus.

    An annulus lies between two radii around a centre, and its vectors have a norm of at most
    ``max_norm``. By the triangle inequality they are at least ``min_distance`` from the query, and
    ``2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``. Their scores also cannot exceed the centre's
    score by more than ``|q| * outer_radius``.
    """
    centre_distance = pairwise_distances(queries, centres)
    min_distance = np.maximum(
        np.maximum(centre_distance - outer_radius, inner_radius - centre_distance), 0
    )
    query_norm = np.linalg.norm(queries, axis=1, keepdims=True)
    bounds = np.minimum(
        (query_norm**2 + max_norm**2 - min_distance**2) / 2,
        queries @ centres.T + query_norm * outer_radius,
    )
    tolerance = 1e-6 * (query_norm**2 + max_norm**2 + (centres**2).sum(axis=1))
    return np.maximum(bounds + tolerance, _INT64_INFO.min)


def _search_wave(
    index: PivotIndex, tiling: Tiling, queries: DataFrame, wave: slice, k: int
) -> DataFrame:
    """Return matches that meet each query's threshold in the pivots it ranks within ``wave``."""
    component_type = index.component_type
    query_schema = f"struct<id: long, vector: array<{component_type}>, bar: {component_type}, visits: binary>"
    pack_fn = partial(_pack_queries, index.pivots, tiling, wave)
    packs = map_batches(queries, pack_fn, f"tile int, queries array<{query_schema}>")
    segments = index.segments.withColumn(
        "segment_start", F.col("segment") * index.segment_rows
    )
    tiles = (
        segments.select(
            F.explode(tiling.tiles_of_segment()).alias("tile"), "pivot", "members"
        )
        .unionByName(packs, allowMissingColumns=True)
        .select(
            "tile",
            F.col("pivot").isNull().alias("is_pack"),
            "pivot",
            "members",
            "queries",
        )
        .repartitionById(tiling.n_stripes * tiling.n_bands, "tile")
        .sortWithinPartitions("tile", "is_pack")
    )
    search_fn = partial(
        _search_tiles, index.pivots.centres, index.stored_type, tiling, k
    )
    return map_batches(
        tiles, search_fn, f"query_id long, vec_id long, score {component_type}"
    )


def _pack_size(n_dims: int) -> int:
    return min(_QUERIES_PER_PACK, max(MAX_COMPONENTS // n_dims, 1))


def _pack_queries(
    pivots: Pivots, tiling: Tiling, wave: slice, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield packs of queries per tile, each query with a bitmask of the tile's pivots to probe."""
    n_dims = pivots.centres.shape[1]
    extents = pivots.inner_radius, pivots.outer_radius, pivots.max_norm
    for block in iter_row_blocks(batches, _pack_size(n_dims)):
        matrix = to_matrix(block["vector"], n_dims).astype(float)
        is_candidate = (
            compute_score_upper_bounds(matrix, pivots.centres, *extents)
            >= _fill_missing_thresholds(block["bar"])[:, None]
        )
        probe_mask = np.zeros_like(is_candidate)
        np.put_along_axis(
            probe_mask,
            _rank_pivots_by_distance(matrix, pivots.centres)[:, wave],
            True,
            axis=1,
        )
        probe_mask &= is_candidate
        bands = scramble(block["id"].to_numpy().view(np.uint64)) % tiling.n_bands
        for stripe in range(tiling.n_stripes):
            stripe_mask = probe_mask[:, tiling.pivots_in(stripe)]
            block_with_mask = block.append_column(
                "visits", to_binary_array(np.packbits(stripe_mask, axis=1))
            )
            for band in np.unique(bands[stripe_mask.any(axis=1)]).tolist():
                queries = block_with_mask.filter(
                    stripe_mask.any(axis=1) & (bands == band)
                ).to_struct_array()
                pack = pa.ListArray.from_arrays([0, len(queries)], queries)
                yield [stripe * tiling.n_bands + band], pack


def _rank_pivots_by_distance(queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the pivot indices for each query, nearest first.

    The ranking must be deterministic across waves and machines, so coordinates are quantised to
    integers, for which floating-point products are exact.
    """
    scale = 2**12 / (np.abs(centres).max(initial=0) or 1)
    points = np.rint(queries * scale).clip(-(2**20), 2**20)
    centres = np.rint(centres * scale)
    return np.argsort(
        (centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1, kind="stable"
    )


def _search_tiles(
    centres: np.ndarray,
    stored_type: np.dtype,
    tiling: Tiling,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Buffer each tile's segments, which sort first, then search them with its streamed queries."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for tile, tile_rows in groupby(rows, key=itemgetter(0)):
        pivots, segments = tiling.pivots_in(tile.as_py() // tiling.n_bands), []
        for is_pack, group in groupby(tile_rows, key=itemgetter(1)):
            if not is_pack.as_py():
                segments = [
                    (pivots.searchsorted(row[2].as_py()), row[3].values)
                    for row in group
                ]
                continue
            packs = (row[4].values for row in group)
            for query_batch in _coalesce_packs(
                packs, _PACKS_PER_LOAD * _pack_size(centres.shape[1])
            ):
                yield from _search_segments(
                    centres[pivots], stored_type, segments, query_batch, k
                )


def _search_segments(
    centres: np.ndarray,
    stored_type: np.dtype,
    segments: list[tuple[int, pa.StructArray]],
    query_batch: pa.StructArray,
    k: int,
) -> Iterator[tuple]:
    """Search the segments of the pivots each query probes, updating its threshold after each."""
    n_dims = centres.shape[1]
    chunk_size = _pack_size(centres.shape[1])
    ids = query_batch.field("id").to_numpy()
    queries = to_matrix(query_batch.field("vector"), n_dims)
    thresholds, (packed_mask, _) = _fill_missing_thresholds(
        query_batch.field("bar")
    ), unpack_binary_values(query_batch.field("visits"), np.uint8)
    probe_mask = np.unpackbits(packed_mask.reshape(len(query_batch), -1), axis=1)
    for pivot, members in segments:
        query_indices = np.flatnonzero(probe_mask[:, pivot])
        vectors = unpack_binary_values(members.field("vector"), stored_type)[0].reshape(
            -1, n_dims
        )
        for start in range(0, len(query_indices), chunk_size):
            chunk = query_indices[start : start + chunk_size]
            query_args = ids[chunk], queries[chunk], thresholds[chunk]
            *matches, thresholds[chunk] = _search_annuli(
                centres[[pivot]], members, vectors, *query_args, k
            )
            yield matches


def _coalesce_packs(
    packs: Iterator[pa.StructArray], n_queries: int
) -> Iterator[pa.StructArray]:
    """Merge the small packs left by pruning into batches of at most ``n_queries`` queries."""
    buffer, n_buffered = [], 0
    for pack in packs:
        if buffer and n_buffered + len(pack) > n_queries:
            yield pa.concat_arrays(buffer)
            buffer, n_buffered = [], 0
        buffer.append(pack)
        n_buffered += len(pack)
    if buffer:
        yield pa.concat_arrays(buffer)


def _search_annuli(
    centre: np.ndarray,
    members: pa.StructArray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return each query's top matches in one segment and its threshold, updated per annulus."""
    ids = members.field("id").to_numpy()
    radii = members.field("distance").to_numpy()
    starts = np.arange(0, len(ids), _ANNULUS_ROWS)
    outer_radii = np.maximum.reduceat(radii, starts)
    max_norms = np.maximum.reduceat(np.linalg.norm(vectors, axis=1), starts)
    bounds = compute_score_upper_bounds(
        queries.astype(float), centre, radii[starts], outer_radii, max_norms
    )

    query_indices, match_ids, match_scores = ids[:0], ids[:0], thresholds[:0]
    for annulus in np.argsort(-bounds.mean(axis=0)):
        active = np.flatnonzero(bounds[:, annulus] >= thresholds)
        if not len(active):
            continue
        rows = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
        scores = _compute_inner_products(queries[active], vectors[rows])
        is_not_self = query_ids[active, None] != ids[rows]
        query_pos, vector_pos = np.nonzero(
            _select_top_k_candidates(scores, is_not_self, thresholds[active], k)
        )
        query_indices, match_ids = np.append(
            query_indices, active[query_pos]
        ), np.append(match_ids, ids[rows][vector_pos])
        match_scores = np.append(match_scores, scores[query_pos, vector_pos])

        order = np.lexsort((~match_ids, match_scores, -query_indices))[::-1]
        rank = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        kth_best = order[rank == k - 1]
        thresholds[query_indices[kth_best]] = match_scores[kth_best]
        query_indices, match_ids, match_scores = (
            column[order[rank < k]]
            for column in (query_indices, match_ids, match_scores)
        )
    return query_ids[query_indices], match_ids, match_scores, thresholds


def _select_top_k_candidates(
    scores: np.ndarray, eligible: np.ndarray, thresholds: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of each row's top ``k`` eligible scores (with ties) that meet its threshold."""
    masked_scores = np.where(eligible, scores, thresholds[:, None])
    if scores.shape[1] > k:
        thresholds = np.maximum(
            thresholds, np.partition(masked_scores, -k, axis=1)[:, -k]
        )
    return eligible & (scores >= thresholds[:, None])


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all inner products, using Python integers where doubles could lose exactness."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if (
        queries.dtype == float
        or np.abs(left).sum(axis=1).max() * np.abs(right).max() < 2**53
    ):
        return (left @ right.T).astype(queries.dtype)
    exact_products = queries.astype(object) @ vectors.astype(object).T
    return exact_products.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _fill_missing_thresholds(thresholds: pa.Array) -> np.ndarray:
    """Fill null thresholds (queries with fewer than ``k`` matches) with the minimum score."""
    min_score = _INT64_INFO.min if pa.types.is_integer(thresholds.type) else -np.inf
    return thresholds.fill_null(min_score).to_numpy().copy()
