"""A blocked Bloom filter stored as a DataFrame, built and probed with built-in Spark functions.

Each key hashes to one block of eight 64-bit words (a cache line) and to one bit in each word. The
filter has one row per non-empty block, so a probe is a single lookup in a broadcast table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.settings import max_broadcast_bytes

_WORD_COLUMNS = [f"_word{number}" for number in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
# Includes the block's words, its index and its entry in the broadcast hash table.
_BROADCAST_BYTES_PER_BLOCK = 112


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set of keys that allows false positives but never false negatives."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: str, n_keys: int, bits_per_key: int = 16) -> Self:
        """Build a filter on column ``key``, with a false positive rate of about 0.1% by default.

        The size is capped at the broadcast limit; beyond that, more keys mean more false positives.
        """
        max_blocks = max_broadcast_bytes(df.sparkSession) // _BROADCAST_BYTES_PER_BLOCK
        n_blocks = max(min(-(-n_keys * bits_per_key // _BLOCK_BITS), max_blocks), 1)
        words = [
            F.bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, _bits(key))
        ]
        return cls(
            df.groupBy(_block(key, n_blocks).alias("_block")).agg(*words), n_blocks
        )

    @property
    def n_bits(self) -> int:
        """The filter size in bits, including empty blocks."""
        return self.n_blocks * _BLOCK_BITS

    def possible_members(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the set."""
        return self._probed(df, key).where("_passes").drop("_passes")

    def strangers(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the set."""
        return self._probed(df, key).where("_passes IS NOT TRUE").drop("_passes")

    def _probed(self, df: DataFrame, key: str) -> DataFrame:
        """Probe with a left join; Spark would push a semi join below a computed key and recompute it."""
        bit_checks = [
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _bits(key))
        ]
        join_condition = F.col("_block") == _block(key, self.n_blocks)
        with_block = df.join(F.broadcast(self.blocks), join_condition, "left")
        return with_block.withColumn("_passes", reduce(and_, bit_checks)).drop(
            "_block", *_WORD_COLUMNS
        )


def _block(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(n_blocks))


def _bits(key: str) -> list[Column]:
    bit_offsets = (
        f"shiftright(xxhash64(`{key}`), {6 * i}) & 63"
        for i in range(len(_WORD_COLUMNS))
    )
    return [F.expr(f"shiftleft(1L, CAST({offset} AS int))") for offset in bit_offsets]
