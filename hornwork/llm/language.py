"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share their hash functions and
are stored slot by slot, one bit per language, so a few lookups and ANDs give the bitmask of all
languages that contain an n-gram. A text is assigned the language with the most hits, after
correcting for each filter's false positive rate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hornwork.llm.kernels import (
    map_batches,
    slice_text_batch,
    to_utf8_bytes,
    with_text_columns,
)
from hornwork.llm.offsets import with_offsets
from hornwork.llm.words import GOLDEN_RATIO_64, SPACE, scramble
from hornwork.plans.scratch import materialize

UNDETERMINED = "und"
NGRAM_CHARS = 4
MAX_LANGUAGES = 512
# Start of the East Asian scripts, where two characters are as informative as four letters.
_FIRST_WIDE_CHAR = 0x2E80
_WIDE_NGRAM_CHARS = 2
_N_HASHES = 3
_TRAINING_SLICE_BYTES = 2 * 1024**2
# Lookup table: row v holds the eight bits of bitmask v, one per language.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Language ``i`` uses bit ``i % 8`` of every slot in row ``i // 8`` of ``slices``.
    ``expected_scores`` maps each language, in index order, to the expected score of unseen text.
    """

    expected_scores: Mapping[str, float]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls, ngrams: DataFrame, expected_scores: Mapping[str, float], slot_bits: int
    ) -> Self:
        """Build filters of ``2 ** slot_bits`` slots from ``(lang, ngram)`` rows of n-gram hashes.

        The bits are set in Spark, so the driver collects only 64-bit filter words, not n-grams.
        """
        if not 3 <= slot_bits <= 32:
            raise ValueError(f"slot_bits must lie between 3 and 32, not {slot_bits}.")
        n_languages = len(expected_scores)
        n_slots = 1 << slot_bits
        lang_index = F.array_position(F.lit(list(expected_scores)), F.col("lang")) - 1
        slot_exprs = [
            f"(ngram & {2**32 - 1}) + {i} * shiftright(ngram, 32)"
            for i in range(_N_HASHES)
        ]
        filter_words = (
            ngrams.withColumn("number", lang_index)
            .withColumn("slot", F.expr(f"explode(array({', '.join(slot_exprs)}))"))
            .withColumn(
                "byte", F.expr(f"number div 8 * {n_slots} + pmod(slot, {n_slots})")
            )
            .groupBy(F.expr("byte div 8 AS word"))
            .agg(
                F.expr("bit_or(shiftleft(1L, int(byte % 8 * 8 + number % 8))) AS bits")
            )
            .toArrow()
        )
        slices = np.zeros((-(-n_languages // 8), n_slots), np.uint8)
        slices.ravel().view("<i8")[filter_words["word"].to_numpy()] = filter_words[
            "bits"
        ].to_numpy()
        n_set_bits = [
            np.count_nonzero(slices[i // 8] & 1 << i % 8) for i in range(n_languages)
        ]
        return cls(
            expected_scores, slices, (np.array(n_set_bits) / n_slots) ** _N_HASHES
        )

    @property
    def languages(self) -> list[str]:
        """The trained languages, in descending order of text count."""
        return list(self.expected_scores)

    def predict(self, texts: Sequence[bytes]) -> tuple[list[str], np.ndarray]:
        """Return each text's language and its n-gram hit rate, corrected for false positives."""
        if not (languages := self.languages):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        hashes, n_ngrams, has_letter = _hash_ngrams(texts)
        hit_rates = self._popcounts(hashes, n_ngrams) / np.maximum(n_ngrams, 1)[:, None]
        fp_rates = self.false_positive_rates
        scores = (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps)
        best_matches = zip(scores.argmax(axis=1), has_letter)
        labels = [
            languages[index] if is_valid else UNDETERMINED
            for index, is_valid in best_matches
        ]
        return labels, scores.max(axis=1).clip(0, 1) * has_letter

    def _popcounts(self, hashes: np.ndarray, n_ngrams: np.ndarray) -> np.ndarray:
        """Count the Bloom filter hits for each text and language."""
        slots = _compute_bloom_slots(hashes, self.slices.shape[1])
        bin_offsets = np.repeat(np.arange(len(n_ngrams)) * 256, n_ngrams)
        counts = []
        for filter_slice in self.slices:
            masks = np.bitwise_and.reduce([filter_slice.take(slot) for slot in slots])
            histograms = np.bincount(bin_offsets + masks, minlength=len(n_ngrams) * 256)
            counts.append(histograms.reshape(-1, 256) @ _BYTE_TO_BITS)
        return np.hstack(counts)[:, : len(self.languages)]


def train_language_filters(
    docs: DataFrame,
    docs_per_language: int = 10_000,
    min_relative_rate: float = 0.25,
    bits_per_ngram: int = 16,
    max_bytes: int = 64 * 1024**2,
) -> LanguageFilters:
    """Train filters on the ``(text, lang)`` rows that have a label and at least one letter.

    Each language is trained on its ``docs_per_language`` distinct texts with the smallest hashes,
    so duplicate rows count once. Its filter holds every sampled n-gram that it uses at least
    ``min_relative_rate`` times as often as any other language, which excludes quotations and
    boilerplate. The filters are sized for the language with the most n-grams, and their total size
    is capped at ``max_bytes``. Capped filters still hold every n-gram, but have more false
    positives to correct for. If no rows qualify, the result has no languages.
    """
    sample, languages = _sample_training_texts(docs, docs_per_language)
    ngram_counts = materialize(
        map_batches(sample, _count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    typical_ngrams = materialize(
        _filter_typical_ngrams(ngram_counts, min_relative_rate)
    )
    # Good-Turing estimate: n-grams seen once approximate the unseen ones in new text (Good, 1953).
    expected_score = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)) / F.max(
        "total"
    )
    stats_df = typical_ngrams.groupBy("lang").agg(
        F.count("*").alias("size"), expected_score.alias("expected")
    )
    lang_stats = {row.lang: row for row in stats_df.collect()}

    target_slots = bits_per_ngram * max(
        (row.size for row in lang_stats.values()), default=0
    )
    max_slots = max_bytes // max(-(-len(lang_stats) // 8), 1)
    slot_bits = max(min(target_slots.bit_length(), max_slots.bit_length() - 1), 3)
    expected_scores = {
        lang: lang_stats[lang].expected for lang in languages if lang in lang_stats
    }
    return LanguageFilters.of(typical_ngrams, expected_scores, slot_bits)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` (0 to 1) for the ``text`` column.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the filters
    have no languages. Long texts are not truncated. Ties go to the language with more labelled
    texts. Each row is classified independently from its text, so ids and duplicate rows have no
    effect. Other columns are preserved unless they share a name with an output column. Empty input
    returns an empty result.
    """
    return with_text_columns(docs, filters.predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    languages: Sequence[str] | None = None,
    min_relative_score: float = 0.2,
) -> DataFrame:
    """Keep the rows in one of ``languages`` (default: any trained one), preserving all columns.

    A text must score at least ``min_relative_score`` times its language's expected score, so
    languages with few training texts or large character sets are not penalized. Raises
    ``ValueError`` if a requested language was not trained, or if the filters have no languages,
    because those rows would otherwise be silently dropped.
    """
    target_langs = set(languages or filters.languages) - {UNDETERMINED}
    if not target_langs or not target_langs <= set(filters.languages):
        requested = sorted(target_langs) or "any language"
        raise ValueError(
            f"Cannot keep {requested}, as the filters learned {filters.languages}."
        )
    thresholds = {
        lang: min_relative_score * filters.expected_scores[lang]
        for lang in target_langs
    }

    def match_languages(texts: Sequence[bytes]) -> tuple:
        predictions = zip(*filters.predict(texts))
        return (
            [
                lang in thresholds and score >= thresholds[lang]
                for lang, score in predictions
            ],
        )

    packed_df = docs.select("text", F.struct("*").alias("row"))
    return (
        with_text_columns(packed_df, match_languages, "is_wanted boolean")
        .where("is_wanted")
        .select("row.*")
    )


def _sample_training_texts(
    docs: DataFrame, docs_per_language: int
) -> tuple[DataFrame, list[str]]:
    """Return a ``(text, lang)`` sample and its languages, by descending distinct text count."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = labelled.select("lang", "text", F.xxhash64("text").alias("hash"))
    ranked = with_offsets(
        hashed.drop("text").distinct(), ["hash"], F.lit(1), "place", ["lang"]
    )
    cutoff_hash = F.max(F.when(F.col("place") < docs_per_language, F.col("hash")))
    cutoffs = ranked.groupBy("lang").agg(
        F.count("*").alias("n_texts"), cutoff_hash.alias("last_hash")
    )
    cutoffs = (
        cutoffs.orderBy(F.desc("n_texts"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"Column lang holds more than {MAX_LANGUAGES} languages.")
    joined = hashed.join(
        F.broadcast(docs.sparkSession.createDataFrame(cutoffs)), "lang"
    )
    sample = (
        joined.where("hash <= last_hash")
        .select(to_utf8_bytes().alias("text"), "lang")
        .distinct()
    )
    return sample, cutoffs["lang"].to_pylist()


def _filter_typical_ngrams(
    ngram_counts: DataFrame, min_relative_rate: float
) -> DataFrame:
    """Keep the n-grams typical of their language, adding its unfiltered count as ``total``."""
    totals = ngram_counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = ngram_counts.join(F.broadcast(totals), "lang").withColumn(
        "rate", F.col("n") / F.col("total")
    )
    return (
        rates.withColumn("highest", F.max("rate").over(Window.partitionBy("ngram")))
        .where(F.col("rate") >= min_relative_rate * F.col("highest"))
        .drop("rate", "highest")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for chunk in slice_text_batch(lang_batch, _TRAINING_SLICE_BYTES):
                hashes, _, _ = _hash_ngrams(chunk["text"].to_pylist())
                ngrams, counts = np.unique(hashes, return_counts=True)
                yield pa.repeat(lang, len(ngrams)), ngrams, counts


def _hash_ngrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all n-gram hashes, the n-gram count per text, and whether each text has a letter.

    Letters are lower-cased, and each run of other characters is collapsed to one space. Texts are
    left-padded with spaces so that one n-gram ends at every remaining character. An n-gram is
    shortened to its last two characters if either of them is wide.
    """
    padding = " " * (NGRAM_CHARS - 1)
    decoded = [f"{padding}{text.decode(errors='replace')} " for text in texts]
    text_starts = np.cumsum([0, *map(len, decoded)])[:-1]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    folded, is_letter = _build_character_tables(code_points)
    chars = folded.take(code_points)

    in_word = chars != SPACE
    ends_ngram = in_word | np.roll(in_word, 1)
    keep_mask = ends_ngram.copy()
    keep_mask[text_starts[:, None] + np.arange(len(padding))] = True
    chars = chars[keep_mask]
    hashes = np.zeros(len(chars) - len(padding), np.uint64)
    is_narrow = chars < _FIRST_WIDE_CHAR
    wide_ngram_start = NGRAM_CHARS - _WIDE_NGRAM_CHARS
    for offset in range(NGRAM_CHARS):
        if offset == wide_ngram_start:
            hashes *= is_narrow[offset:-1] & is_narrow[offset + 1 :]
        hashes += chars[offset : offset + len(hashes)]
        hashes *= np.uint64(GOLDEN_RATIO_64)
    return (
        scramble(hashes[ends_ngram[keep_mask][len(padding) :]]).view(np.int64),
        np.add.reduceat(ends_ngram, text_starts, dtype=np.int64),
        np.logical_or.reduceat(is_letter.take(code_points), text_starts),
    )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build case-folding and is-letter lookup tables for the code points that occur."""
    occurrences = np.bincount(code_points)
    folded = np.full(len(occurrences), SPACE, np.uint32)
    is_letter = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            folded[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return folded, is_letter


def _compute_bloom_slots(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Compute slot indices by double hashing. Must match :meth:`LanguageFilters.of`."""
    stride = hashes >> 32
    return [(hashes + i * stride) & (n_slots - 1) for i in range(_N_HASHES)]
