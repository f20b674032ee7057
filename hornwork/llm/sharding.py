"""Sharding along a Hilbert curve, so that a filter on any of several columns skips most files.

Only built-in functions are used. Range boundaries are computed from the metadata columns alone,
and full rows are shuffled once. Only ranges skewed by a hot key are split further.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hornwork.llm.expressions import count_at_most, long_array
from hornwork.llm.hilbert import hilbert_index
from hornwork.llm.offsets import with_offsets, with_tie_breaker
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.scratch import materialize
from hornwork.settings import hot_key_rows, shuffle_partitions

_MIN_ROW_BYTES = 256


def assign_hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    key: str = "doc_id",
    size: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` columns, and return the rows in that order.

    Each of the ``dimensions`` is quantised by rank to ``bits`` bits, so any sortable type and any
    distribution is supported. Rows are sorted by the Hilbert index of their cell and split into
    ``n_shards`` contiguous ranges whose row counts differ by at most one. ``slot`` is the
    zero-based position within a shard. ``size`` optionally names a column with the approximate row
    size in bytes. It is only used to balance tasks, which are otherwise balanced by row count.

    Nulls sort first. Rows in the same cell are ordered by a hash of ``key``, which spreads a dense
    cell across tasks, and then by a hash of the whole row, so the result is deterministic.
    Duplicate rows each get their own slot; if they exceed one task's capacity, their range is split
    across several tasks. Text and all other columns pass through unchanged, unless their names
    collide with the output columns. With fewer rows than shards, some shards are empty.
    """
    spark, rows = rows.sparkSession, rows.drop("curve_index", "shard", "slot")
    weight = (
        F.greatest(F.col(size).cast("long"), F.lit(_MIN_ROW_BYTES))
        if size
        else F.lit(1)
    )
    n_rows, total_weight = (
        total or 1 for total in rows.agg(F.count("*"), F.sum(weight)).first()
    )
    coordinate_fns = [
        partial(_quantise_by_rank, rows, name, n_rows, 2**bits) for name in dimensions
    ]
    curve_index = hilbert_index(run_concurrently(spark, *coordinate_fns), bits)
    tie_bits = 62 - bits * len(dimensions)
    sort_key = F.shiftleft(curve_index, tie_bits) + F.pmod(
        F.xxhash64(key), F.lit(2**tie_bits)
    )
    keyed_df = rows.select(
        sort_key.alias("value"), weight.alias("weight"), F.struct("*").alias("row")
    )

    n_ranges = max(n_shards, shuffle_partitions(spark))
    ranges = _compute_quantile_bins(
        materialize(keyed_df.drop("row")), total_weight, n_ranges
    )
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and dtype != "variant"
    ]
    row_hash = F.xxhash64(*(F.col("row")[name] for name in hashable_columns))
    return (
        _with_sort_position(
            keyed_df.withColumn("run", _bin_index(F.col("value"), ranges)),
            row_hash,
            ranges,
            n_ranges,
        )
        .withColumn("shard", F.expr(f"position * {n_shards} div {n_rows}"))
        .selectExpr(
            "row.*",
            f"shiftright(value, {tie_bits}) AS curve_index",
            "CAST(shard AS int) AS shard",
            f"position - (shard * {n_rows} + {n_shards - 1}) div {n_shards} AS slot",
        )
    )


def write_shards(
    sharded_df: DataFrame, path: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write the result of :func:`assign_hilbert_shards` to a new directory, partitioned by shard.

    Returns statistics for partition pruning: each shard's ``n_rows``, and the ``min`` and ``max``
    of each dimension in it. Parquet's own statistics give Spark the same bounds for each file.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    bounds = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return written_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def _with_sort_position(
    rows: DataFrame, row_hash: Column, ranges: Sequence[Row], n_ranges: int
) -> DataFrame:
    """Sort the rows and add their global ``position``.

    Each range (the ``run`` column) maps to one task, unless a single hot key in it exceeds a task's
    capacity. Such a range is split across as many tasks as it needs.
    """
    rows_per_task = sum(key_range.n_rows for key_range in ranges) // n_ranges + 1
    task_sizes_by_range = [
        (
            [
                min(rows_per_task, key_range.n_rows - start)
                for start in range(0, key_range.n_rows, rows_per_task)
            ]
            if key_range.most_ties > max(rows_per_task, hot_key_rows(rows.sparkSession))
            else [key_range.n_rows]
        )
        for key_range in ranges
    ]
    first_task = F.get(
        long_array(accumulate(map(len, task_sizes_by_range), initial=0)), F.col("run")
    )
    assigned_df = rows.withColumn("task", first_task.cast("int"))
    if skewed_ranges := [
        range_id for range_id, sizes in enumerate(task_sizes_by_range) if len(sizes) > 1
    ]:
        is_skewed = F.col("run").isin(skewed_ranges)
        skewed_df = with_tie_breaker(
            assigned_df.where(is_skewed).withColumn("content", row_hash), "tie"
        )
        skewed_df = with_offsets(
            skewed_df, ["value", "content", "tie"], F.lit(1), "place", ["run"]
        )
        skewed_df = skewed_df.withColumn(
            "task", F.expr(f"int(task + place div {rows_per_task})")
        )
        assigned_df = assigned_df.where(~is_skewed).union(
            skewed_df.select(*assigned_df.columns)
        )

    task_sizes = [size for sizes in task_sizes_by_range for size in sizes]
    task_offset = F.get(long_array(accumulate(task_sizes, initial=0)), F.col("task"))
    local_position = (
        F.row_number().over(Window.partitionBy("task").orderBy("value", row_hash)) - 1
    )
    return assigned_df.repartitionById(max(len(task_sizes), 1), "task").withColumn(
        "position", task_offset + local_position
    )


def _quantise_by_rank(rows: DataFrame, name: str, n_rows: int, n_cells: int) -> Column:
    """Map each value to one of ``n_cells`` cells by its percentile rank, using midrank for ties."""
    bins = _compute_quantile_bins(
        rows.select(name, F.lit(1)).toDF("value", "weight"), n_rows, n_cells
    )
    if not bins:
        return F.lit(0)
    return F.get(
        F.lit([bin_row.cell for bin_row in bins]), _bin_index(F.col(name), bins)
    )


def _compute_quantile_bins(
    values: DataFrame, total_weight: int, n_cells: int
) -> list[Row]:
    """Split all ``(value, weight)`` rows into at most ``n_cells`` bins of roughly equal weight.

    Each bin has its ``cell``, its ``lowest`` non-null value, its ``n_rows``, and ``most_ties``, the
    row count of its most frequent value.
    """
    value_counts = values.groupBy("value").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n")
    )
    cumulative_df = with_offsets(value_counts, ["value"], F.col("weight"), "before")
    cell = F.expr(f"(before + 0.5BD * weight) * {n_cells} div {total_weight}")
    bins = cumulative_df.groupBy(cell.alias("cell")).agg(
        F.min("value").alias("lowest"),
        F.sum("n").alias("n_rows"),
        F.max("n").alias("most_ties"),
    )
    return sorted(bins.collect(), key=lambda bin_row: bin_row.cell)


def _bin_index(value: Column, bins: Sequence[Row]) -> Column:
    """Return the index of the bin that contains the value. Nulls map to the first bin."""
    boundaries = [bin_row.lowest for bin_row in bins[1:]]
    return count_at_most(value, F.lit(boundaries), len(boundaries))
