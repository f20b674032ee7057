"""Compute the Hilbert curve index of a grid cell as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the cell at ``coordinates``, each less than ``2 ** bits``.

    Starting from the most significant bit, the coordinate bits at each level select a corner of the
    current hypercube. A state transition table gives that corner's position along the curve and the
    orientation of the next subcube.
    """
    n_dims = len(coordinates)
    if not 0 < n_dims <= MAX_DIMENSIONS or not 0 < n_dims * bits < 64:
        raise ValueError(
            f"A curve takes 1 to {MAX_DIMENSIONS} dimensions, and 63 bits in all."
        )
    transitions = F.lit(_build_transition_table(n_dims))

    def descend(state: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(state["cell"][axis], level) * 2**axis for axis in range(n_dims)
        )
        step = F.get(transitions, state["step"] - state["step"] % 2**n_dims + corner)
        return state.withField("step", step).withField(
            "index", state["index"] * 2**n_dims + step % 2**n_dims
        )

    initial_state = F.struct(
        F.array(*coordinates).alias("cell"),
        F.lit(0).alias("step"),
        F.lit(0).cast("long").alias("index"),
    )
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), initial_state, descend)[
        "index"
    ]


def _build_transition_table(n_dims: int) -> np.ndarray:
    """Map ``orientation * 2**n_dims + corner`` to ``next_orientation * 2**n_dims + position``.

    An orientation encodes the corner where the curve enters a hypercube and the axis along which
    its exit lies (Hamilton, Compact Hilbert Indices, 2006).
    """
    n_corners = 2**n_dims

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> n_dims - shift) % n_corners

    table = np.zeros((n_corners, n_dims, n_corners), np.int32)
    for entry, axis, position in product(
        range(n_corners), range(n_dims), range(n_corners)
    ):
        corner = entry ^ rotate_left(_gray_code(position), axis + 1)
        previous = max(position - 1, 0)
        next_entry = entry ^ rotate_left(_gray_code(previous & ~1), axis + 1)
        next_axis = (
            axis + _count_trailing_ones(position if position % 2 else previous) + 1
        ) % n_dims
        table[entry, axis, corner] = (
            next_entry * n_dims + next_axis
        ) * n_corners + position
    return table.ravel()


def _gray_code(number: int) -> int:
    return number ^ number >> 1


def _count_trailing_ones(number: int) -> int:
    return (number ^ number + 1).bit_length() - 1
