"""Sample documents similar to a target dataset by importance resampling (Xie et al., 2023).

The corpus and the target are each modelled as a bag of hashed word n-grams. A document's weight is
the mean log ratio of the two models over its n-grams. Adding Gumbel noise to the weights makes
top-k selection equivalent to sampling without replacement.

Texts are split into *segments*. Each line is a segment, and its n-grams are extracted, hashed and
scored once, regardless of how many documents contain it. The n-grams that span a text's line breaks
form one additional segment for that text. Only distinct lines are shuffled, and only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.llm.expressions import document_key, split_lines, wide_hash
from hornwork.llm.findings import having_findings
from hornwork.llm.kernels import unpack_binary_values, map_batches, with_text_columns
from hornwork.llm.offsets import with_offsets
from hornwork.llm.words import ALPHANUMERIC
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import materialize, store

# Logarithms are floored to integer thousandths so that sums are exact and order-independent.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Featurizer that hashes space-joined n-grams of 1 to ``max_words`` words into CRC-32 buckets.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A
    segment's ``features`` value is the array of its n-grams' bucket indices, serialized as bytes.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or self.n_buckets < 1:
            raise ValueError(f"There must be at least one word and one bucket: {self}.")

    def inside_lines(self, lines: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
        """Return the word count and features of each line."""
        tokenized = [line.translate(ALPHANUMERIC).split() for line in lines]
        return list(map(len, tokenized)), [
            self._features(self._runs(words)) for words in tokenized
        ]

    def across_lines(self, texts: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
        """Return a zero word count and the features that span a line break, for each text."""
        return [0] * len(texts), [
            self._features(self._crossing_runs(text)) for text in texts
        ]

    def buckets(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack ``features`` into a flat array of bucket indices and the segment offsets."""
        return unpack_binary_values(features, self._bucket_type)

    @property
    def _bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_buckets - 1)

    def _features(self, ngrams: Iterable[bytes]) -> bytes:
        buckets = np.fromiter(map(crc32, ngrams), np.int64) % self.n_buckets
        return buckets.astype(self._bucket_type).tobytes()

    def _runs(self, words: list[bytes]) -> Iterator[bytes]:
        shifted = [words[start:] for start in range(self.max_words)]
        multiword_ngrams = [
            map(b" ".join, zip(*shifted[:n])) for n in range(2, self.max_words + 1)
        ]
        return chain(words, *multiword_ngrams)

    def _crossing_runs(self, text: bytes) -> Iterator[bytes]:
        """Yield the n-grams that span a line break, tokenizing only both ends of each line."""
        overlap, previous_words = self.max_words - 1, []
        for line in text.split(b"\n"):
            line = line.translate(ALPHANUMERIC)
            boundary_words = previous_words + line.split(None, overlap)[:overlap]
            for start in range(len(previous_words)):
                for end in range(
                    len(previous_words),
                    min(start + self.max_words, len(boundary_words)),
                ):
                    yield b" ".join(boundary_words[start : end + 1])
            previous_words = (previous_words + line.rsplit(None, overlap)[-overlap:])[
                -overlap:
            ]


def compute_importance_scores(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.1,
    min_words: int = 20,
    ngrams: HashedNgrams = HashedNgrams(),
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_features, weight, score, rank)`` per ``(doc_id, text)`` row.

    Each bucket gets the log ratio of its relative frequency in the ``text`` of ``target`` to that
    in ``docs``, with add-one smoothing. ``weight`` is the mean log ratio of a document's features,
    and ``score`` adds Gumbel noise determined by ``seed`` and the document id. All are floored to
    integer thousandths. Among documents with at least ``min_words`` words, the top ``share`` by
    score is sampled and ranked from 1; all other documents have a null ``rank``.

    A text that is null or has no words has no features and a weight of 0. Long texts are not
    truncated. Ties are broken by ascending id, nulls first. Each row is treated as a document, so
    duplicate rows are counted and ranked separately; rows with the same id, or a null id, get the
    same noise. An empty target favours features that are rare in the corpus. Other columns are
    ignored. Empty input produces empty output.
    """
    ranked_df = _rank_documents(docs, target, share, min_words, ngrams, seed)
    return ranked_df.selectExpr(
        "doc.id AS doc_id", "n_words", "n_features", "weight", "score", "rank"
    )


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.1,
    min_words: int = 20,
    ngrams: HashedNgrams = HashedNgrams(),
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by :func:`compute_importance_scores`, preserving the input schema.

    Rows with the same id and text are all kept if any of them is sampled.
    """
    ranked_df = _rank_documents(docs, target, share, min_words, ngrams, seed)
    sampled_keys = store(ranked_df.where("rank IS NOT NULL").select("doc").distinct())
    keyed_df = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return having_findings(keyed_df, sampled_keys, "doc").select("row.*")


def get_distinct_segments(texts: DataFrame, ngrams: HashedNgrams) -> DataFrame:
    """Return ``(segment, n_occurrences, n_words, features)``, keyed by line or text hash."""
    schema = "n_words long, features binary"
    n_occurrences = F.count("*").alias("n_occurrences")
    segment_key = wide_hash(F.col("text"))
    lines = texts.select(F.explode(split_lines(F.col("text"))).alias("text"))
    distinct_lines = (
        lines.groupBy("text").agg(n_occurrences).withColumn("segment", segment_key)
    )
    line_segments = with_text_columns(distinct_lines, ngrams.inside_lines, schema).drop(
        "text"
    )
    if ngrams.max_words == 1:
        return line_segments
    multiline_texts = texts.where(_has_line_break()).select(
        "text", segment_key.alias("segment")
    )
    cross_line_segments = with_text_columns(
        multiline_texts, ngrams.across_lines, schema
    )
    return line_segments.unionByName(
        cross_line_segments.groupBy("segment", "n_words", "features").agg(n_occurrences)
    )


def count_features_per_bucket(segments: DataFrame, ngrams: HashedNgrams) -> np.ndarray:
    """Count the features in each bucket, weighting each segment by its number of occurrences."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(ngrams.n_buckets, np.int64)
        for batch in batches:
            buckets, offsets = ngrams.buckets(batch["features"])
            np.add.at(
                counts,
                buckets,
                batch["n_occurrences"].to_numpy().repeat(np.diff(offsets)),
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    features_df = segments.select("features", "n_occurrences")
    partial_counts = map_batches(features_df, count_partition, "bucket long, n long")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(ngrams.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's smoothed target-to-corpus log frequency ratio in floored thousandths."""
    smoothed_target = target_counts + 1
    smoothed_corpus = corpus_counts + 1
    ratios = (
        smoothed_target
        * float(smoothed_corpus.sum())
        / (smoothed_corpus * float(smoothed_target.sum()))
    )
    return np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def _rank_documents(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    min_words: int,
    ngrams: HashedNgrams,
    seed: int,
) -> DataFrame:
    is_eligible = F.col("n_words") >= min_words
    noisy_df = _compute_document_weights(docs, target, ngrams).withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )
    scored = store(noisy_df, n_eligible=F.count_if(is_eligible))
    sample_size = int(Fraction(str(share)) * scored.metrics["n_eligible"])
    eligible_df = scored.df.where(is_eligible).withColumn("negated", -F.col("score"))
    indexed_df = with_offsets(
        eligible_df, ["negated", "doc", "row_no"], F.lit(1), "place"
    )
    ranked_df = indexed_df.withColumn(
        "rank", F.when(F.col("place") < sample_size, F.col("place") + 1)
    )
    return ranked_df.unionByName(
        scored.df.where(~is_eligible), allowMissingColumns=True
    )


def _compute_document_weights(
    docs: DataFrame, target: DataFrame, ngrams: HashedNgrams
) -> DataFrame:
    """Aggregate each row's segments into ``(row_no, doc, n_words, n_features, weight)``."""
    segments, occurrences, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: store(get_distinct_segments(docs, ngrams)),
        lambda: store(_explode_segments(docs, with_seams=ngrams.max_words > 1)),
        lambda: count_features_per_bucket(
            get_distinct_segments(target, ngrams), ngrams
        ),
    )
    log_ratios = compute_bucket_log_ratios(
        target_counts, count_features_per_bucket(segments.df, ngrams)
    )
    # Most segments occur only once, so neither side of the join below is worth broadcasting.
    scored_segments = materialize(_score_segments(segments.df, ngrams, log_ratios))
    segments.release()
    floored_mean = F.expr("(gain - pmod(gain, n_features)) div n_features")
    return (
        balanced_join(occurrences.df, scored_segments, "segment")
        .groupBy("row_no", "doc")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("n_words", "n_features", "gain")
            )
        )
        .withColumn(
            "weight", F.when(F.col("n_features") > 0, floored_mean).otherwise(0)
        )
        .drop("gain")
    )


def _explode_segments(docs: DataFrame, with_seams: bool) -> DataFrame:
    """Explode into ``(row_no, doc, segment)``. Store the result to keep ``row_no`` stable."""
    text = F.col("text")
    segments = F.transform(split_lines(text), wide_hash)
    if with_seams:
        with_cross_line_segment = F.array_append(segments, wide_hash(text))
        segments = F.when(_has_line_break(), with_cross_line_segment).otherwise(
            segments
        )
    row_no = F.monotonically_increasing_id().alias("row_no")
    numbered_df = docs.select(row_no, document_key().alias("doc"), "text")
    return numbered_df.select("row_no", "doc", F.explode(segments).alias("segment"))


def _score_segments(
    segments: DataFrame, ngrams: HashedNgrams, log_ratios: np.ndarray
) -> DataFrame:
    """Return ``(segment, n_words, n_features, gain)``, where ``gain`` is the sum of log ratios."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            buckets, offsets = ngrams.buckets(batch["features"])
            prefix_sums = np.append(0, np.cumsum(log_ratios[buckets]))
            yield batch["segment"], batch["n_words"], np.diff(offsets), np.diff(
                prefix_sums[offsets]
            )

    key_type = segments.schema["segment"].dataType.simpleString()
    return map_batches(
        segments,
        score_partition,
        f"segment {key_type}, n_words long, n_features long, gain long",
    )


def _has_line_break() -> Column:
    return F.col("text").contains("\n")


def _gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise from the first 32 bits of the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(
        F.concat_ws(":", F.lit(str(seed)), F.col("doc.id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-_UNITS_PER_NAT * F.log(-F.log(uniform)))
