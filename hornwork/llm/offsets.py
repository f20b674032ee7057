"""Distributed running totals that do not require a group to fit in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hornwork.plans.scratch import materialize


def with_offsets(
    df: DataFrame,
    order: Sequence[str],
    weight: Column,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the total ``weight`` of the preceding rows in each row's group.

    The rows are range-partitioned and materialized so that retried tasks see the same boundaries.
    Only a group that continues from an earlier partition has weight to carry over, so the broadcast
    holds at most one row per partition. The ``within`` columns must not contain nulls. Tied rows
    land in the same partition, so if there may be many ties, avoid skew by ending ``order`` with a
    column from :func:`with_tie_breaker`.
    """
    repartitioned = df.repartitionByRange(*within, *order)
    ranged_df = materialize(repartitioned.withColumn("_range", F.spark_partition_id()))
    partition_cols = ["_range", *within]
    preceding_weight = _exclusive_prefix_sum(
        F.col("_weight"), Window.partitionBy(*within).orderBy("_range")
    )
    partition_offsets = (
        ranged_df.groupBy(*partition_cols)
        .agg(F.sum(weight).alias("_weight"))
        .select(*partition_cols, preceding_weight.alias("_carried"))
        .where("_carried > 0")
    )
    local_offset = _exclusive_prefix_sum(
        weight, Window.partitionBy(*partition_cols).orderBy(*order)
    )
    return ranged_df.join(
        F.broadcast(partition_offsets), partition_cols, "left"
    ).select(*df.columns, (local_offset + F.coalesce("_carried", F.lit(0))).alias(name))


def with_tie_breaker(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row id, materialized so that retried tasks see the same values."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def _exclusive_prefix_sum(weight: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(weight).over(preceding_rows), F.lit(0))
