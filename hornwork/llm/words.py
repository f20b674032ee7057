"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from hornwork.llm.kernels import expand_run_lengths

SPACE = 0x20
# 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_CHUNK_BYTES + 1)], np.uint64)


def _build_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    separators = set(separators)
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


_WHITESPACE = b" \t\n\v\f\r"
VERBATIM = _build_translation_table(_WHITESPACE, fold_case=False)
CASE_FOLDED = _build_translation_table(_WHITESPACE, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte offset ``origins[t]`` and
    contains the words from ``first[t]`` up to, but not including, ``first[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        lengths = self.ends - self.starts
        word_idx, chunk_idx = expand_run_lengths(
            (lengths + _CHUNK_BYTES - 1) // _CHUNK_BYTES
        )
        offsets = chunk_idx * _CHUNK_BYTES
        unaligned_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        values = unaligned_view[self.starts[word_idx] + offsets]
        values &= _CHUNK_MASKS[np.minimum(lengths[word_idx] - offsets, _CHUNK_BYTES)]
        values += (chunk_idx.view(np.uint64) + 1) * np.uint64(GOLDEN_RATIO_64)
        sums = np.add.reduceat(scramble(values), np.flatnonzero(chunk_idx == 0))
        return scramble(sums + lengths.view(np.uint64))


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Tokenize UTF-8 texts into words using one of this module's translation tables."""
    joined = b" ".join([b"", *texts, b" " * _CHUNK_BYTES])
    data = np.frombuffer(joined.translate(translation_table), np.uint8)
    in_word = data != SPACE
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return TokenizedTexts(
        data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rabin_karp(
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Compute the polynomial hash of each ``symbols[start:end]`` modulo 2^64. ``base`` must be odd.

    The rolling hash is computed as a difference of prefix sums, so the number of array operations
    does not depend on the window length.
    """
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    inverse_powers = np.cumprod(
        np.full(len(symbols), pow(base, -1, 1 << 64), np.uint64)
    )
    np.cumsum(symbols * inverse_powers, out=prefix_sums[1:])
    powers = np.cumprod(np.full(len(symbols), base, np.uint64))
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return list(
        zip(starts[is_new_span].tolist(), max_ends[np.roll(is_new_span, -1)].tolist())
    )
