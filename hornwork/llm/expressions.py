"""Shared column expressions that use only Spark's built-in functions."""

from __future__ import annotations

import json
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Null or empty text produces a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def wide_hash(text: Column) -> Column:
    """Return a 128-bit hash, since 64-bit hashes collide across the lines of a large corpus."""
    return F.struct(
        F.xxhash64(text).alias("low"), F.xxhash64(F.lit(1), text).alias("high")
    )


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text``. The struct makes it null-safe."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("variant"))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array, sent to Spark as one JSON literal instead of element by element."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<long>"
    )


def count_at_most(value: Column, boundaries: Column, n_boundaries: int) -> Column:
    """Count the sorted ``boundaries`` that are at most ``value``, using binary search."""
    if not n_boundaries:
        return F.lit(0)
    strides = F.lit([2**power for power in reversed(range(n_boundaries.bit_length()))])

    def advance(state: Column, stride: Column) -> Column:
        next_count = state["count"] + stride
        can_advance = F.get(boundaries, next_count - 1) <= state["value"]
        return state.withField(
            "count", F.when(can_advance, next_count).otherwise(state["count"])
        )

    initial_state = F.struct(value.alias("value"), F.lit(0).alias("count"))
    return F.aggregate(strides, initial_state, advance)["count"]
