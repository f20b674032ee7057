"""Feature hashing of texts into term vectors that capture both content and writing style."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from hornwork.llm.words import CASE_FOLDED, GOLDEN_RATIO_64, split_words

_WORD_BITS = 10
_SHAPE_BITS = 9
_N_GAP_CLASSES = 16
_N_LENGTH_CLASSES = 24
N_TERMS = 2**_WORD_BITS + 2**_SHAPE_BITS + 2 * _N_GAP_CLASSES + _N_LENGTH_CLASSES


def _char_shape(byte: int) -> int:
    char = chr(byte)
    if byte > 0x7F or char.islower():
        return ord("a")
    return ord("A" if char.isupper() else "0" if char.isdigit() else char)


_CHAR_SHAPE_TABLE = bytes(map(_char_shape, range(256)))


def compute_term_vectors(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of ``N_TERMS`` weights per text.

    There are five feature groups: words, character-shape trigrams, the distance to each word's
    previous occurrence, the same distance for bigrams, and word lengths. A weight is the square
    root of the term's relative frequency in its group, so each group has unit L2 norm regardless
    of text length.
    """
    words = split_words(texts, CASE_FOLDED)
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    word_keys = hashes + text_indices.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[words.first[:-1][words.counts > 0]] = 0
    bigram_keys = word_keys + previous_hashes * np.uint64(GOLDEN_RATIO_64)
    feature_groups = [
        (text_indices, (hashes >> 64 - _WORD_BITS).view(np.int64), 2**_WORD_BITS),
        (*_extract_shape_trigrams(texts), 2**_SHAPE_BITS),
        (text_indices, _compute_gap_classes(word_keys), _N_GAP_CLASSES),
        (text_indices, _compute_gap_classes(bigram_keys), _N_GAP_CLASSES),
        (
            text_indices,
            np.minimum(words.ends - words.starts, _N_LENGTH_CLASSES) - 1,
            _N_LENGTH_CLASSES,
        ),
    ]
    return np.hstack(
        [_sqrt_term_frequencies(len(texts), *group) for group in feature_groups]
    )


def _extract_shape_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term index of the shape trigram that ends at each byte."""
    sizes = np.array([len(text) for text in texts])
    shapes = np.frombuffer(
        b"".join(texts).translate(_CHAR_SHAPE_TABLE), np.uint8
    ).astype(np.uint32)
    text_offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    trigrams = shapes
    for _ in range(2):
        prefixes = np.roll(trigrams, 1)
        prefixes[text_offsets] = 0
        trigrams = prefixes << 8 | shapes
    term_indices = trigrams * np.uint32(GOLDEN_RATIO_64 >> 32) >> 32 - _SHAPE_BITS
    return np.repeat(np.arange(len(texts)), sizes), term_indices


def _compute_gap_classes(keys: np.ndarray) -> np.ndarray:
    """Return the capped bit length of the distance to each key's previous occurrence, or 0."""
    order = np.argsort(keys, kind="stable")
    repeat_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    gaps = np.zeros(len(keys))
    gaps[order[repeat_indices + 1]] = order[repeat_indices + 1] - order[repeat_indices]
    return np.minimum(np.frexp(gaps)[1], _N_GAP_CLASSES - 1)


def _sqrt_term_frequencies(
    n_texts: int, text_indices: np.ndarray, term_indices: np.ndarray, n_terms: int
) -> np.ndarray:
    counts = np.bincount(
        text_indices * n_terms + term_indices, minlength=n_texts * n_terms
    ).reshape(-1, n_terms)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
