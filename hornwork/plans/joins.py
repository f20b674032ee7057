"""Skew-aware equi-joins that keep tasks balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.plans.scratch import Table, store
from hornwork.settings import hot_key_rows, max_broadcast_bytes, shuffle_partitions

_BYTES_PER_KEY_HASH = 64
_SAMPLED_ROWS_PER_SLICE = 10
_MIN_SLICES_FOR_SALTING = 8
# Each cell of a pairing join's salting grid outputs about this many rows squared, regardless of
# its shape, which keeps the replicated input rows under 2% of the output.
_GRID_CELL_SIZE = 128
_GRID_CELL_COLUMNS = ["_left", "_right"]
# Rows with at most this many matches are not worth shuffling.
_LOW_FANOUT_THRESHOLD = 8
# Keys outside the top N by row count hold too small a share of the rows to overload a task.
_MAX_HOT_KEYS = 10_000


def balanced_join(
    left: DataFrame,
    right: Table | DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, salting hot keys to avoid skew.

    If ``right`` is a table known to be small, it is broadcast. Otherwise both sides are shuffled
    and each hot key is salted over a grid: a row is assigned to one slice of its own side and
    replicated to every slice of the other, so each pair of rows is joined exactly once. Detecting
    hot keys costs an extra scan of both sides. If ``left`` is expensive to compute, pass
    ``left_keys``, a DataFrame with roughly the same keys, to scan instead.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only inner joins slice the
    right side; the others expect few right rows per key. Tasks are sized by input rows, so use
    :func:`pairing_join` when the output is much larger than the input.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_keys = left if left_keys is None else left_keys
    if isinstance(right, Table):
        if right.is_small:
            return left.join(F.broadcast(right.df), keys, how)
        if how in ("inner", "left_semi"):
            left = prefilter_by_keys(left, right, keys)
        right = right.df

    key = key_hash(left, right, keys)
    slice_rows = hot_key_rows(left.sparkSession)
    tagged_keys = _tag_join_sides(
        key, left_keys, right if how == "inner" else right.limit(0)
    )
    grid = store(
        _estimate_key_sizes(tagged_keys, slice_rows)
        .where(F.greatest(*_GRID_CELL_COLUMNS) > _MIN_SLICES_FOR_SALTING * slice_rows)
        .withColumns(
            {
                side: F.ceil(F.greatest(side, F.lit(1)) / slice_rows)
                for side in _GRID_CELL_COLUMNS
            }
        )
    )
    if not grid.n_rows:
        grid.release()
        return left.join(right, keys, how)
    left = _spread(left, key, grid, *_GRID_CELL_COLUMNS)
    right = _spread(right, key, grid, *_GRID_CELL_COLUMNS[::-1])
    return left.join(right, [*keys, *_GRID_CELL_COLUMNS], how).drop(*_GRID_CELL_COLUMNS)


def pairing_join(
    left: DataFrame,
    right: Table | DataFrame,
    on: Sequence[str],
    slice_rows: int | None = None,
    min_tasks: int = 1,
    colocate_by: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner join that balances output rows across tasks, regardless of key fan-out.

    Each hot key is salted into small grid cells, which are distributed over all the session's
    shuffle partitions. The partition count is set explicitly because Spark would otherwise coalesce
    them based on their small input size. Each cell has at most about ``slice_rows`` rows per side.

    If ``right`` is a table known to be small, it is broadcast. Left rows with few matches are then
    joined without a shuffle, and each remaining left row forms one cell per slice of its matches.
    Otherwise both sides are scanned up to two more times to size the grids, then shuffled into at
    least ``min_tasks`` partitions. Keys with equal ``colocate_by`` values have their first cells in
    the same partition, where replicated rows compress well. The number of keys sharing those values
    must be bounded.

    Pass ``sizes`` to skip the extra scans. It must list at least the hot keys, with approximate row
    counts per side in ``n_left`` and ``n_right``. It affects only partitioning, never the result.
    """
    spark, keys = left.sparkSession, list(on)
    n_tasks = max(shuffle_partitions(spark), min_tasks)
    slice_rows = slice_rows or hot_key_rows(spark)
    right_table, right = (
        (right, right.df) if isinstance(right, Table) else (None, right)
    )
    key = key_hash(left, right, keys)
    if right_table and right_table.is_small:
        return _broadcast_pairing_join(
            left, right, keys, key, min(slice_rows, _GRID_CELL_SIZE)
        )
    known_sizes = (
        None
        if sizes is None
        else sizes.select(key, "n_left", "n_right").toDF("_key", *_GRID_CELL_COLUMNS)
    )
    grid = _build_salting_grid(
        _tag_join_sides(key, left, right), slice_rows, known_sizes
    )
    salted_dfs = _spread(left, key, grid, *_GRID_CELL_COLUMNS), _spread(
        right, key, grid, *_GRID_CELL_COLUMNS[::-1]
    )
    salted_keys = [*keys, *_GRID_CELL_COLUMNS]
    if not colocate_by:
        left, right = (df.repartition(n_tasks, *salted_keys) for df in salted_dfs)
        return left.join(right, salted_keys).drop(*_GRID_CELL_COLUMNS)
    group_hash = key_hash(*salted_dfs, colocate_by)
    cell_hash = key_hash(*salted_dfs, salted_keys)
    partition_id = F.pmod(
        F.when(F.greatest(*_GRID_CELL_COLUMNS) == 0, group_hash).otherwise(cell_hash),
        n_tasks,
    ).cast("int")
    left, right = (
        df.withColumn("_task", partition_id).repartitionById(n_tasks, "_task")
        for df in salted_dfs
    )
    return left.join(right, [*salted_keys, "_task"]).drop(*_GRID_CELL_COLUMNS, "_task")


def lookup_values(
    df: DataFrame, lookup_table: Table, **keys: Column | str
) -> DataFrame:
    """Add columns by looking up keys in a two-column table of unique keys and their values.

    Each keyword maps an output column name to the key to look up. Unmatched keys give null.
    """
    result = df
    for name, key in keys.items():
        key = F.col(key) if isinstance(key, str) else key
        result = balanced_join(
            result.withColumn("_lookup", key),
            lookup_table.derive(lookup_table.df.toDF("_lookup", name)),
            "_lookup",
            "left",
            left_keys=df.select(key.alias("_lookup")),
        ).drop("_lookup")
    return result


def prefilter_by_keys(df: DataFrame, key_table: Table, on: Sequence[str]) -> DataFrame:
    """Filter a large DataFrame to reduce the shuffle in a later join with ``key_table``.

    All rows whose key occurs in ``key_table`` are kept, but false positives are possible. Only key
    hashes are broadcast; if those exceed the broadcast limit, ``df`` is returned unchanged.
    """
    if not can_broadcast_keys(key_table):
        return df
    key = key_hash(df, key_table.df, on)
    hashes = F.broadcast(key_table.df.select(key.alias("_wanted")))
    return df.join(hashes, key == F.col("_wanted"), "left_semi")


def can_broadcast_keys(table: Table) -> bool:
    """Return whether one key hash per row fits within the broadcast limit."""
    return table.n_rows * _BYTES_PER_KEY_HASH <= max_broadcast_bytes(
        table.df.sparkSession
    )


def anti_join(left: Table, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, which may be much larger."""
    return left.df.join(
        prefilter_by_keys(right.select(*on), left, on), list(on), "left_anti"
    )


def has_hot_key(df: DataFrame, on: Sequence[str]) -> bool:
    """Return whether sampling finds a key frequent enough for :func:`balanced_join` to salt."""
    slice_rows = hot_key_rows(df.sparkSession)
    sizes = _estimate_key_sizes(
        _tag_join_sides(F.xxhash64(*on), df, df.limit(0)), slice_rows
    )
    return not sizes.where(
        F.col("_left") > _MIN_SLICES_FOR_SALTING * slice_rows
    ).isEmpty()


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys with enough distinct rows to need skew handling, with a broadcast hint.

    The keys are computed within the consuming plan, so the shuffles upstream of ``df`` are reused.
    Sampling is based on a row hash, so every evaluation returns the same keys.
    """
    slice_rows = hot_key_rows(df.sparkSession)
    sample_interval = max(1, slice_rows // _SAMPLED_ROWS_PER_SLICE)
    sample_counts = df.where(_row_hash(df) % sample_interval == 0).groupBy(*on).count()
    hot_keys = sample_counts.where(
        F.col("count") * sample_interval > _MIN_SLICES_FOR_SALTING * slice_rows
    )
    return F.broadcast(
        hot_keys.orderBy(F.desc("count"), *on).limit(_MAX_HOT_KEYS).select(*on)
    )


def filter_hot_key_rows(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a superset of the rows whose key :func:`pairing_join` may salt, based on a sample."""
    detection_rows = hot_key_rows(df.sparkSession)
    key = F.xxhash64(*on)
    sizes = _estimate_key_sizes(_tag_join_sides(key, df, df.limit(0)), detection_rows)
    candidate_keys = store(sizes.where(_skew_condition(detection_rows)))
    if not candidate_keys.n_rows:
        return df.limit(0)
    return prefilter_by_keys(df.withColumn("_key", key), candidate_keys, ["_key"]).drop(
        "_key"
    )


def key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join key consistently on both sides, even if their column types differ in width."""
    common_dtypes = left.select(*keys).union(right.select(*keys)).dtypes
    cast_exprs = ", ".join(
        f"CAST(`{name}` AS {data_type})" for name, data_type in common_dtypes
    )
    return F.expr(f"xxhash64({cast_exprs})")


def _tag_join_sides(key: Column, left: DataFrame, right: DataFrame) -> DataFrame:
    """Union the key hashes of both sides, tagging each row with ``is_left``."""
    tagged_keys = left.select(key, F.lit(True)).union(right.select(key, F.lit(False)))
    return tagged_keys.toDF("_key", "is_left")


def _sizes(tagged_keys: DataFrame, fraction: float = 1.0) -> DataFrame:
    """Count each key's ``_left`` and ``_right`` rows, scaling up for the sampling fraction."""
    return tagged_keys.groupBy("_key").agg(
        F.expr(f"count_if(is_left) / {fraction}D AS _left"),
        F.expr(f"count_if(NOT is_left) / {fraction}D AS _right"),
    )


def _estimate_key_sizes(tagged_keys: DataFrame, slice_rows: int) -> DataFrame:
    """Estimate rows per key from a sample. Errors affect only partitioning, never the result."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / slice_rows)
    return _sizes(tagged_keys.sample(fraction, seed=0), fraction)


def _broadcast_pairing_join(
    left: DataFrame, right: DataFrame, keys: list[str], key: Column, slice_rows: int
) -> DataFrame:
    """Implement :func:`pairing_join` for a right side small enough to broadcast."""
    high_fanout_keys = (
        right.groupBy(key.alias("_key"))
        .count()
        .where(f"`count` > {_LOW_FANOUT_THRESHOLD}")
    )
    slice_counts = F.broadcast(
        high_fanout_keys.selectExpr("_key", f"ceil(`count` / {slice_rows}) AS _slices")
    )
    right_salt = F.coalesce(F.pmod(_row_hash(right), "_slices"), F.lit(0))
    left, right = (
        df.join(slice_counts, key == F.col("_key"), "left") for df in (left, right)
    )
    replicated_left = left.withColumn(
        "_slice", F.expr("explode(sequence(0, _slices - 1))")
    )
    shuffled_left = replicated_left.repartition(
        shuffle_partitions(left.sparkSession), *replicated_left.columns
    )
    unshuffled_left = left.where("_slices IS NULL").withColumn("_slice", F.lit(0))
    salted_right = F.broadcast(
        right.withColumn("_slice", right_salt).drop("_key", "_slices")
    )
    return (
        shuffled_left.union(unshuffled_left)
        .join(salted_right, [*keys, "_slice"])
        .drop("_key", "_slices", "_slice")
    )


def _build_salting_grid(
    tagged_keys: DataFrame, slice_rows: int, known_sizes: DataFrame | None = None
) -> Table:
    """Compute the number of slices per side for each hot key, using ``known_sizes`` if given.

    Otherwise candidate keys are found by sampling and then counted exactly, because a sample can
    miss the few rows on the other side that multiply a hot key's output.
    """
    detection_rows = min(slice_rows, hot_key_rows(tagged_keys.sparkSession))
    if known_sizes is not None:
        hot_keys = known_sizes.where(_skew_condition(detection_rows)).groupBy("_key")
        return _slices(
            hot_keys.agg(*[F.max(side).alias(side) for side in _GRID_CELL_COLUMNS]),
            slice_rows,
        )
    candidate_keys = store(
        _estimate_key_sizes(tagged_keys, detection_rows).where(
            _skew_condition(detection_rows)
        )
    )
    if not candidate_keys.n_rows:
        return candidate_keys.select(
            "_key", *[F.ceil(side).alias(side) for side in _GRID_CELL_COLUMNS]
        )
    grid = _slices(
        _sizes(prefilter_by_keys(tagged_keys, candidate_keys, ["_key"])), slice_rows
    )
    candidate_keys.release()
    return grid


def _skew_condition(slice_rows: int) -> str:
    return f"_left + _right > {slice_rows / 4}"


def _slices(sizes: DataFrame, slice_rows: int) -> Table:
    def count_slices(own: str, other: str) -> Column:
        cell_rows = (
            f"greatest({_GRID_CELL_SIZE}, {_GRID_CELL_SIZE**2} / greatest({other}, 1))"
        )
        return F.expr(
            f"ceil(greatest({own}, 1) / least({slice_rows}, {cell_rows})) AS {own}"
        )

    slice_counts = sizes.select(
        "_key",
        count_slices(*_GRID_CELL_COLUMNS),
        count_slices(*_GRID_CELL_COLUMNS[::-1]),
    )
    return store(slice_counts.where("_left > 1 OR _right > 1"))


def _spread(df: DataFrame, key: Column, grid: Table, own: str, other: str) -> DataFrame:
    """Salt each row into one ``own`` slice and replicate it across all ``other`` slices.

    The salt depends only on the row's content, so task retries are deterministic. A grid too large
    to broadcast is looked up with a regular join, whose skewed partitions Spark can split.
    """
    row_hash = _row_hash(df)
    return (
        df.withColumn("_key", key)
        .join(F.broadcast(grid.df) if grid.is_small else grid.df, "_key", "left")
        .select(
            *df.columns,
            F.when(F.col(own) > 1, F.pmod(row_hash, F.col(own)))
            .otherwise(0)
            .alias(own),
            F.explode(
                F.sequence(F.lit(0), F.coalesce(F.col(other) - 1, F.lit(0)))
            ).alias(other),
        )
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps, so columns containing them are cast to strings."""
    columns = [
        F.col(name).cast("string") if "map<" in data_type else name
        for name, data_type in df.dtypes
    ]
    return F.xxhash64(*columns)
