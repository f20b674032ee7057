"""Number and rank rows without moving them all to a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hornwork.plans.scratch import materialize
from hornwork.settings import shuffle_partitions


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add column ``name`` with consecutive row numbers, starting at 1, in the given order."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = sorted_df.withColumn("_range", F.spark_partition_id())
    return number_blocks(blocks, ["_range"], name).drop("_range")


def number_blocks(
    rows: DataFrame,
    block_cols: Sequence[str],
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 in ``block_cols`` order, preserving the row order within each block.

    A block is a run of consecutive rows in one task, such as a sorted range or a file split.
    The rows are materialized once to fix their order. Only block sizes are then collected and
    broadcast: one row per block, comparable to what Spark already holds to schedule those blocks.
    Numbering restarts for each value of ``partition_by``.
    """
    key_cols = [*partition_by, *block_cols]
    indexed_df = materialize(rows.withColumn("_place", F.monotonically_increasing_id()))
    blocks = indexed_df.groupBy(*key_cols).agg(
        F.count("*").alias("n"), F.min("_place").alias("start")
    )
    blocks = blocks.toArrow().sort_by([(column, "ascending") for column in key_cols])

    running_counts, offsets = Counter(), []
    for block in blocks.to_pylist():
        partition_key = tuple(block[column] for column in partition_by)
        offsets.append(running_counts[partition_key] + 1 - block["start"])
        running_counts[partition_key] += block["n"]
    blocks = blocks.select(key_cols).append_column(
        "_shift", pa.array(offsets, pa.int64())
    )
    return indexed_df.join(
        F.broadcast(rows.sparkSession.createDataFrame(blocks)), key_cols
    ).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(name))


def first_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1 in column ``name``.

    Spark limits each group to ``count`` rows before the shuffle, so large groups cause no skew.
    That optimization only applies to counts below a threshold; for larger counts, each group is
    salted and the limit is first applied per salt value.
    """
    spark = rows.sparkSession
    if count >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(shuffle_partitions(spark)))
        salted_rank = F.row_number().over(
            Window.partitionBy(*group, salt).orderBy(*order)
        )
        rows = (
            rows.withColumn("_rank", salted_rank)
            .where(F.col("_rank") <= count)
            .drop("_rank")
        )
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, rank).where(F.col(name) <= count)
