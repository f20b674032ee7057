"""A vector-approximation file (Weber, Schek and Blott, 1998) over integer vectors.

Each dimension is quantized into a few cells, and a vector is approximated by its cell indices.
This gives lower and upper bounds on its distance to any point, which are often enough to find the
nearest of several points without reading the full vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hornwork.llm.kernels import (
    to_binary_array,
    to_list_array,
    unpack_binary_values,
    run_start_mask,
)
from hornwork.llm.pivot_index import MAX_COMPONENTS, to_matrix, filter_valid_vectors
from hornwork.plans.scratch import materialize, store

# Approximate number of distance bounds or component differences a task buffers at a time.
_MAX_BUFFER_VALUES = 2**16


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantization grid. Cell ``c`` of dimension ``d`` spans ``lowest[d, c]`` to ``highest[d, c]``."""

    lowest: np.ndarray
    highest: np.ndarray
    bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, mins: np.ndarray, maxs: np.ndarray, bits: int
    ) -> Self:
        """Fit cells from ``mins`` to ``maxs`` that evenly split the sample's distinct values."""
        n_cells = 2**bits
        edges = np.empty((len(mins), n_cells + 1), np.int64)
        edges[:, -1] = maxs + 1
        for dim_edges, values in zip(edges, np.vstack([mins, sample]).T):
            distinct = np.unique(values)
            dim_edges[:-1] = distinct[np.arange(n_cells) * len(distinct) // n_cells]
        return cls(edges[:, :-1], edges[:, 1:] - 1, bits)

    def compress(self, vectors: np.ndarray) -> np.ndarray:
        """Quantize each vector and bit-pack its cell indices into a row of bytes."""
        dims = zip(self.lowest[:, 1:], vectors.T)
        cells = np.column_stack(
            [np.searchsorted(*dim, "right") for dim in dims]
        ).astype(np.uint8)
        bit_planes = cells[:, :, None] >> np.arange(self.bits, dtype=np.uint8) & 1
        return np.packbits(bit_planes.reshape(len(vectors), -1), axis=1)

    def intervals(
        self, packed: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance from each vector to each point."""
        bit_planes = np.unpackbits(packed, axis=1, count=len(self.lowest) * self.bits)
        bit_weights = 1 << np.arange(self.bits, dtype=np.uint8)
        cells = bit_planes.reshape(len(packed), -1, self.bits) @ bit_weights
        bounds = np.zeros((len(packed), 2, len(points)), np.int64)
        for dim_cells, cell_mins, cell_maxs, coords in zip(
            cells.T, self.lowest, self.highest, points.T
        ):
            below = cell_mins[:, None] - coords
            above = coords - cell_maxs[:, None]
            gaps = np.maximum(below, above).clip(0), np.minimum(below, above)
            bounds += (np.stack(gaps, axis=1) ** 2).take(dim_cells, axis=0)
        return bounds[:, 0], bounds[:, 1]

    def candidates(self, packed: np.ndarray, points: np.ndarray) -> pa.ListArray:
        """For each vector, list the points whose lower bound is at most the smallest upper bound."""
        batch_size = max(_MAX_BUFFER_VALUES // len(points), 4 * 2**self.bits)
        batches = []
        for start in range(0, len(packed), batch_size):
            lower, upper = self.intervals(packed[start : start + batch_size], points)
            row_idx, point_idx = np.nonzero(lower <= upper.min(axis=1, keepdims=True))
            batches.append(
                to_list_array(
                    point_idx.astype(np.int32), np.flatnonzero(run_start_mask(row_idx))
                )
            )
        return pa.concat_arrays(batches)


@dataclass(frozen=True)
class VaFile:
    """Materialized ``(id, vector, cells)`` rows and the grid used to quantize them."""

    rows: DataFrame
    grid: QuantizationGrid

    @property
    def n_dimensions(self) -> int:
        """The number of components in each vector."""
        return len(self.grid.lowest)

    def with_nearest(
        self, points: np.ndarray, all_distances: bool = False
    ) -> DataFrame:
        """Return the rows with the index of the ``nearest`` point. Ties go to the lower index.

        The full vector is fetched and its squared ``distance`` computed only if several candidates
        remain after filtering or ``all_distances`` is set. No shuffle is needed.
        """
        grid = self.grid

        @F.arrow_udf("array<int>")
        def find_candidates(cells: pa.Array) -> pa.Array:
            packed, _ = unpack_binary_values(cells, np.uint8)
            return grid.candidates(packed.reshape(len(cells), -1), points)

        @F.arrow_udf("struct<nearest: int, distance: long>")
        def refine(candidates: pa.Array, vectors: pa.Array) -> pa.Array:
            return _select_nearest_candidates(candidates, vectors, points)

        # Wrap each UDF in a generator so it is evaluated once, however often its result is used.
        candidates_df = self.rows.withColumn(
            "candidates", F.explode(F.array(find_candidates("cells")))
        )
        fetched_vector = F.when(
            F.lit(all_distances) | (F.size("candidates") > 1), F.col("vector")
        )
        return candidates_df.select(
            "id", "vector", F.inline(F.array(refine("candidates", fetched_vector)))
        )


def build_va_file(
    vectors: DataFrame, n_dimensions: int, bits: int = 6, sample_rows: int = 8192
) -> VaFile:
    """Quantize ``(vec_id, embedding)`` rows of ``n_dimensions`` integers to ``bits`` bits each.

    The grid is fitted on at most ``sample_rows`` vectors, sampled by id hash, and extended to cover
    the full value range. It affects how many vectors must be fetched, but never the nearest point.

    Rows with a null id, vector or component, or with the wrong number of components, are dropped.
    Duplicate rows and ids are preserved, and other columns are ignored. Raises ``ValueError`` if a
    squared distance between the vectors could overflow 64 bits.
    """
    if not 1 <= bits <= 8 or n_dimensions < 1:
        raise ValueError(
            "A vector needs at least one dimension, and each gets 1 to 8 bits."
        )
    if not isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("The components must be integers. Scale and round them first.")
    valid_vectors = store(
        filter_valid_vectors(vectors, "long").where(F.size("vector") == n_dimensions)
    )
    mins, maxs = _compute_dimension_bounds(valid_vectors.df, n_dimensions)
    if sum((int(high) - int(low)) ** 2 for low, high in zip(mins, maxs)) >= 2**63:
        raise ValueError(
            "The squared distances between these vectors overflow. Scale them down."
        )

    sample_size = min(sample_rows, max(8 * MAX_COMPONENTS // n_dimensions, 1))
    sample = (
        valid_vectors.df.orderBy(F.xxhash64("id"), "id").limit(sample_size).toArrow()
    )
    grid = QuantizationGrid.fit(
        to_matrix(sample["vector"].combine_chunks(), n_dimensions), mins, maxs, bits
    )

    @F.arrow_udf("binary")
    def compress(column: pa.Array) -> pa.Array:
        return to_binary_array(grid.compress(to_matrix(column, n_dimensions)))

    quantized_df = materialize(valid_vectors.df.withColumn("cells", compress("vector")))
    valid_vectors.release()
    return VaFile(quantized_df, grid)


def _compute_dimension_bounds(vectors: DataFrame, n_dimensions: int) -> np.ndarray:
    """Return the minimum and maximum value of each dimension."""
    components = vectors.select(F.posexplode("vector").alias("dimension", "value"))
    stats = (
        components.groupBy("dimension").agg(F.min("value"), F.max("value")).toArrow()
    )
    dimension, *min_max = (column.to_numpy() for column in stats.columns)
    bounds = np.zeros((2, n_dimensions), np.int64)
    bounds[:, dimension] = min_max
    return bounds


def _select_nearest_candidates(
    candidates: pa.Array, vectors: pa.Array, points: np.ndarray
) -> pa.Array:
    """Return the nearest candidate and its distance, or the sole candidate if the vector is null."""
    lengths = candidates.value_lengths().to_numpy()
    nearest = candidates.flatten().to_numpy()[np.cumsum(lengths) - lengths]
    is_fetched = vectors.is_valid().to_numpy(zero_copy_only=False)

    matrix = to_matrix(vectors.drop_null(), points.shape[1])
    to_refine = candidates.filter(is_fetched)
    row_idx = to_refine.value_parent_indices().to_numpy()
    point_idx = to_refine.flatten().to_numpy()
    sq_dists = np.empty(len(row_idx), np.int64)
    batch_size = max(_MAX_BUFFER_VALUES // points.shape[1], 1)
    for start in range(0, len(row_idx), batch_size):
        batch = slice(start, start + batch_size)
        sq_dists[batch] = (
            (matrix[row_idx[batch]] - points[point_idx[batch]]) ** 2
        ).sum(axis=1)

    best = np.lexsort((point_idx, sq_dists, row_idx))[run_start_mask(row_idx)]
    distances = np.zeros(len(nearest), np.int64)
    nearest[is_fetched], distances[is_fetched] = point_idx[best], sq_dists[best]
    columns = [pa.array(nearest), pa.array(distances, mask=~is_fetched)]
    return pa.StructArray.from_arrays(columns, ["nearest", "distance"])
