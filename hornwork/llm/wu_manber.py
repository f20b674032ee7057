"""Wu-Manber multi-pattern search over word sequences (Wu and Manber, 1994)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hornwork.llm.kernels import run_start_mask, expand_run_lengths
from hornwork.llm.words import GOLDEN_RATIO_64

# The scan is vectorized: cursors advance in lockstep, each over a lane of this many words.
_LANE_WORDS = 64
_SLOTS_PER_BLOCK = 8
_BUCKET_BITS = 24


class WordSequence(NamedTuple):
    """A flat sequence of words, with 64-bit hashes for lookups and the text for exact comparison."""

    hashes: np.ndarray
    spellings: pa.Array


@dataclass(frozen=True)
class PatternSet:
    """Patterns of a fixed ``length`` and their lookup tables.

    Patterns are stored as offsets (``starts``) into ``spellings``, so overlapping patterns share
    their words. ``shift`` maps the hash of the block of words at a cursor to the distance the
    cursor can advance before a pattern could end. Patterns are sorted by ``keys``: the bucket of
    their last block, then a hash of all their words. Duplicate patterns are stored once, and
    ``repeats`` pairs the pattern id with each additional start offset.
    """

    spellings: pa.Array
    length: int
    starts: np.ndarray
    keys: np.ndarray
    shift: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, source: WordSequence, starts: np.ndarray, length: int) -> Self:
        """Build the lookup tables for the patterns of ``length`` words at the given offsets."""
        block_size = _choose_block_size(length)
        ends = starts + length - 1
        n_blocks = min(len(source.hashes), len(starts) * (length - block_size + 1))
        n_slots = min(_SLOTS_PER_BLOCK * n_blocks, 1 << _BUCKET_BITS)
        shift = np.full(n_slots, length - block_size + 1, np.min_scalar_type(length))
        for distance in range(length - block_size, -1, -1):
            shift[_bucket(source.hashes, ends - distance, block_size, n_slots)] = (
                distance
            )

        keys = _compute_lookup_keys(source.hashes, ends, length, n_slots)
        order = np.argsort(keys)
        keys = keys[order]
        starts = starts[order].astype(np.uint32)
        words = source.spellings
        is_new = run_start_mask(keys)
        dup_idx = np.flatnonzero(~is_new)
        is_new[dup_idx] = ~_sequences_equal(
            words, starts[dup_idx], words, starts[dup_idx - 1], length
        )
        pattern_ids = np.cumsum(is_new, dtype=np.uint32) - 1
        duplicates = np.stack([pattern_ids[~is_new], starts[~is_new]])
        return cls(words, length, starts[is_new], keys[is_new], shift, duplicates)

    @property
    def table_bytes(self) -> int:
        """The size of the lookup tables in bytes, excluding ``spellings``."""
        return sum(
            table.nbytes for table in (self.starts, self.keys, self.shift, self.repeats)
        )

    def find(self, text: WordSequence) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern id of every match in order, including overlaps."""
        ends = np.sort(self._possible_ends(text.hashes))
        keys = _compute_lookup_keys(text.hashes, ends, self.length, len(self.shift))
        end_idx, pattern_ids = _find_matching_indices(self.keys, keys)
        starts = ends[end_idx] - self.length + 1
        is_match = _sequences_equal(
            text.spellings,
            starts,
            self.spellings,
            self.starts[pattern_ids],
            self.length,
        )
        return starts[is_match], pattern_ids[is_match]

    def all_starts(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return all source offsets of the given patterns, including those of duplicates."""
        _, dup_idx = _find_matching_indices(
            self.repeats[0], pattern_ids.astype(np.uint32)
        )
        return np.append(self.starts[pattern_ids], self.repeats[1, dup_idx])

    def _possible_ends(self, hashes: np.ndarray) -> np.ndarray:
        """Scan for candidate match ends: the positions where the shift is zero."""
        cursors = np.arange(self.length - 1, len(hashes), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(hashes))
        block_size = _choose_block_size(self.length)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shift[_bucket(hashes, cursors, block_size, len(self.shift))]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)


def _choose_block_size(pattern_length: int) -> int:
    """Choose the block size. Longer blocks match less often but reduce the maximum shift."""
    return min(3, (pattern_length + 1) // 2)


def _hash_ngrams(hashes: np.ndarray, ends: np.ndarray, n_words: int) -> np.ndarray:
    ngram_hashes = np.zeros(len(ends), np.uint64)
    for offset in range(n_words):
        ngram_hashes = (ngram_hashes + hashes[ends - offset]) * np.uint64(
            GOLDEN_RATIO_64
        )
    return ngram_hashes


def _bucket(
    hashes: np.ndarray, ends: np.ndarray, block_size: int, n_slots: int
) -> np.ndarray:
    return ((_hash_ngrams(hashes, ends, block_size) >> 32) * n_slots >> 32).view(
        np.int64
    )


def _compute_lookup_keys(
    hashes: np.ndarray, ends: np.ndarray, length: int, n_slots: int
) -> np.ndarray:
    suffix_bucket = _bucket(hashes, ends, _choose_block_size(length), n_slots).view(
        np.uint64
    )
    return (
        suffix_bucket << 64 - _BUCKET_BITS
        | _hash_ngrams(hashes, ends, length) >> _BUCKET_BITS
    )


def _find_matching_indices(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs of indices into ``queries`` and ``sorted_keys`` whose values are equal."""
    first_match = np.searchsorted(sorted_keys, queries)
    query_idx, offsets = expand_run_lengths(
        np.searchsorted(sorted_keys, queries, "right") - first_match
    )
    return query_idx, first_match[query_idx] + offsets


def _sequences_equal(
    words: pa.Array,
    starts: np.ndarray,
    other_words: pa.Array,
    other_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(starts), bool)
    for offset in range(length if len(starts) else 0):
        word_matches = pc.equal(
            words.take(starts + offset), other_words.take(other_starts + offset)
        )
        is_equal &= word_matches.to_numpy(zero_copy_only=False)
    return is_equal
