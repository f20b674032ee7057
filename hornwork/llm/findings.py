"""Join an operator's per-document results (findings) back to the source rows.

Findings are much smaller than the texts, so these joins avoid shuffling the texts where possible.
Findings whose measured size is small are broadcast. Otherwise, only a Bloom filter of their keys is
broadcast (two bytes per key), and only the rows that pass it are shuffled for the exact join. The
filter is also capped by the broadcast limit: as it saturates, false positives cause more rows to be
shuffled, but the result does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.llm.bloom import BlockedBloomFilter
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import Table

# With fewer bits per key, the false positive rate is about 50% and the filter isn't worth its scan.
_MIN_BITS_PER_KEY = 3
_KEY_HASH_COLUMN = "_key_hash"


def with_findings(rows: DataFrame, findings: Table, *key: str) -> DataFrame:
    """Left join ``findings`` to ``rows`` on ``key``.

    The join key must have the same types on both sides, and a key with a null column never matches.
    ``rows`` may be scanned more than once.
    """
    bloom = _build_key_bloom_filter(findings, key)
    if bloom is None:
        return balanced_join(rows, findings, key, "left")
    hashed_df = rows.withColumn(_KEY_HASH_COLUMN, F.xxhash64(*key))
    joined_df = balanced_join(
        bloom.possible_members(hashed_df, _KEY_HASH_COLUMN).drop(_KEY_HASH_COLUMN),
        findings,
        key,
        "left",
    )
    unmatched_df = bloom.strangers(hashed_df, _KEY_HASH_COLUMN).drop(_KEY_HASH_COLUMN)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def having_findings(rows: DataFrame, findings: Table, *key: str) -> DataFrame:
    """Left semi join ``rows`` to ``findings``, matching keys as :func:`with_findings` does."""
    bloom = _build_key_bloom_filter(findings, key)
    if bloom is not None:
        rows = bloom.possible_members(
            rows.withColumn(_KEY_HASH_COLUMN, F.xxhash64(*key)), _KEY_HASH_COLUMN
        ).drop(_KEY_HASH_COLUMN)
    return balanced_join(rows, findings, key, "left_semi")


def _build_key_bloom_filter(
    findings: Table, key: tuple[str, ...]
) -> BlockedBloomFilter | None:
    """Build a Bloom filter of the join keys, or return None if it is unneeded or too saturated."""
    if findings.is_small:
        return None
    key_hashes = findings.df.select(F.xxhash64(*key).alias(_KEY_HASH_COLUMN))
    bloom = BlockedBloomFilter.of(key_hashes, _KEY_HASH_COLUMN, findings.n_rows)
    return bloom if bloom.n_bits >= _MIN_BITS_PER_KEY * findings.n_rows else None
