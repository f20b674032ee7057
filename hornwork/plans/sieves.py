"""Bloom filters that drop rows before a shuffle when the key set is too large to broadcast.

Each filter is stored as a table of 64-bit words. Its size is capped at the broadcast limit, at the
cost of a higher false positive rate, so it is always followed by an exact operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.plans.joins import can_broadcast_keys, key_hash, prefilter_by_keys
from hornwork.plans.scratch import Table, store
from hornwork.settings import max_broadcast_bytes

_BROADCAST_BYTES_PER_WORD = 48
# These loads give false positive rates of about 5% and 60%, respectively.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 8, 48


def bloom_prefilter(df: DataFrame, keys: Table, on: Sequence[str]) -> DataFrame:
    """Like :func:`prefilter_by_keys`, but effective for key sets dozens of times larger."""
    if can_broadcast_keys(keys) or not _fits_bloom_filter(keys):
        return prefilter_by_keys(df, keys, on)
    hashed_key = key_hash(df, keys.df, on)
    return df.join(
        *_build_bloom_filter(keys.select(hashed_key), hashed_key), "left_semi"
    )


def bloom_split(
    df: DataFrame, keys: Table, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and the rest. Each output scans ``df``."""
    if not _fits_bloom_filter(keys):
        return df, df.limit(0)
    hashed_key = key_hash(df, keys.df, on)
    bloom_filter = _build_bloom_filter(keys.select(hashed_key), hashed_key)
    return df.join(*bloom_filter, "left_semi"), df.join(*bloom_filter, "left_anti")


def deduplicate_by_hash(df: DataFrame) -> DataFrame:
    """Like ``df.distinct()``, optimized for wide, mostly unique rows that are cheap to rescan.

    Row hashes are counted first. A row with a unique hash has no duplicate and can skip the shuffle.
    """
    short_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 24)
    hash_counts = df.groupBy(short_hash.alias("hash")).count()
    duplicate_hashes = store(
        hash_counts.where("`count` > 1").select(F.xxhash64("hash").alias("hash"))
    )
    if not duplicate_hashes.n_rows:
        return df
    if not _fits_bloom_filter(duplicate_hashes):
        return df.distinct()
    bloom_filter = _build_bloom_filter(duplicate_hashes, F.xxhash64(short_hash))
    return df.join(*bloom_filter, "left_anti").union(
        df.join(*bloom_filter, "left_semi").distinct()
    )


def _n_words(keys: Table) -> int:
    max_words = max_broadcast_bytes(keys.df.sparkSession) // _BROADCAST_BYTES_PER_WORD
    return min(keys.n_rows // _KEYS_PER_WORD + 1, max_words)


def _fits_bloom_filter(keys: Table) -> bool:
    return keys.n_rows < _MAX_KEYS_PER_WORD * _n_words(keys)


def _build_bloom_filter(hashes: Table, probe_hash: Column) -> tuple[DataFrame, Column]:
    """Return the filter for a column of hashes and the join condition that tests ``probe_hash``."""
    n_words = F.lit(_n_words(hashes))
    build_hash = F.col("hash")
    by_word = hashes.df.toDF("hash").groupBy(
        F.pmod(build_hash, n_words).alias("_word_no")
    )
    words = by_word.agg(F.bit_or(_bloom_mask(build_hash)).alias("_word"))
    has_bits = F.col("_word").bitwiseAND(_bloom_mask(probe_hash)) == _bloom_mask(
        probe_hash
    )
    return (
        F.broadcast(words),
        (F.pmod(probe_hash, n_words) == F.col("_word_no")) & has_bits,
    )


def _bloom_mask(hash_col: Column) -> Column:
    offsets = [
        (F.shiftrightunsigned(hash_col, shift) % 64).cast("int") for shift in (52, 58)
    ]
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), n) for n in offsets
    )
    return first_bit.bitwiseOR(second_bit)
