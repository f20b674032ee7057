"""HyperMinHash sketches (Yu and Weber, 2017): MinHash values in floating-point notation.

The top bits of a hash select one of 256 buckets. Each bucket has a 16-bit register that encodes its
minimum hash as the leading-zero count plus one, followed by the ten bits after the first set bit.
The register of an empty bucket is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from hornwork.llm.kernels import run_start_mask
from hornwork.llm.words import scramble

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 1 << BUCKET_BITS
# Number of hash bits that a float64 can represent exactly.
_VALUE_BITS = 53


def sketch(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each sorted array of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    row = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    bucket = hashes >> (64 - BUCKET_BITS)
    is_bucket_min = run_start_mask(row, bucket)
    values = (hashes[is_bucket_min] << BUCKET_BITS) >> (64 - _VALUE_BITS)
    fraction, exponent = np.frexp(np.maximum(values, 1).astype(np.float64))
    leading_zeros = _VALUE_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(hash_sets), N_BUCKETS), np.uint16)
    registers[row[is_bucket_min], bucket[is_bucket_min]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``max_miss_rate`` for pairs at ``threshold``."""
    widths = range(1, N_BUCKETS + 1)
    valid_widths = [
        w for w in widths if (1 - threshold**w) ** (N_BUCKETS // w) <= max_miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Split each sketch into LSH bands of ``width`` registers and hash each band."""
    n_bands = N_BUCKETS // width
    position_tags = np.arange(N_BUCKETS, dtype=np.uint64) << 32
    register_hashes = scramble(_densify(registers) | position_tags)[
        :, : n_bands * width
    ]
    return register_hashes.reshape(-1, n_bands, width).sum(axis=2).view(np.int64)


def zero_count_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a register, for each set size."""
    bounds = 0.5 ** np.arange(_VALUE_BITS + 1) / N_BUCKETS
    return np.diff(np.exp(np.outer(set_sizes, np.log1p(-bounds))), axis=1)


def estimate_jaccard(
    query: np.ndarray,
    candidates: np.ndarray,
    query_probs: np.ndarray,
    candidate_probs: np.ndarray,
) -> np.ndarray:
    """Return the fraction of non-empty buckets that match, corrected for expected collisions."""
    n_matching = ((candidates == query) & (query != 0)).sum(axis=1)
    n_non_empty = ((candidates | query) != 0).sum(axis=1)
    expected_collisions = (
        candidate_probs @ query_probs * (N_BUCKETS / (1 << MANTISSA_BITS))
    )
    return (n_matching - expected_collisions) / n_non_empty


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own probe sequence.

    Without densification, all short texts would collide on their empty bands (Shrivastava, 2017).
    """
    tagged = registers | np.arange(N_BUCKETS, dtype=np.uint64) << 16
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    probe = bucket.astype(np.uint64)
    while len(row):
        probe = scramble(probe + 1)
        source_bucket = probe >> (64 - BUCKET_BITS)
        found = registers[row, source_bucket] != 0
        tagged[row[found], bucket[found]] = tagged[row[found], source_bucket[found]]
        row = row[~found]
        bucket = bucket[~found]
        probe = probe[~found]
    return tagged
