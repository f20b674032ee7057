"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and has an
exact size, which determines whether it can be broadcast in a join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from hornwork.settings import max_broadcast_bytes
from hornwork.sources.files import Location, TemporaryFolder

# Compresses names and IDs much better than Parquet's default codec, at a small CPU cost.
HIGH_COMPRESSION_CODEC = "zstd"
# Per-row overhead of a broadcast hash table, excluding the row's values.
_HASH_ENTRY_BYTES = 32
_WORD_BYTES = 8
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch folder", default=None
)


@dataclass(frozen=True)
class Table:
    """A DataFrame that is cheap to rescan, with upper bounds on its row count and byte size.

    ``metrics`` holds the aggregates requested when the table was measured.
    """

    df: DataFrame
    n_rows: int
    n_bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)
    _folder: TemporaryFolder | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        hash_table_bytes = self.n_bytes + self.n_rows * _HASH_ENTRY_BYTES
        return hash_table_bytes <= max_broadcast_bytes(self.df.sparkSession)

    def derive(self, df: DataFrame, growth: int = 1) -> Table:
        """Wrap ``df``, which is derived from this table and at most ``growth`` times its size."""
        return Table(df, self.n_rows * growth, self.n_bytes * growth)

    def select(self, *columns: Column | str) -> Table:
        """Select columns or expressions. The result must be no larger than this table."""
        return self.derive(self.df.select(*columns))

    def where(self, condition: Column | str) -> Table:
        """Filter rows by ``condition``."""
        return self.derive(self.df.where(condition))

    def distinct(self) -> Table:
        """Remove duplicate rows."""
        return self.derive(self.df.distinct())

    def release(self) -> None:
        """Delete any scratch files that :func:`store` created for this table."""
        if self._folder:
            self._folder.remove()


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path in the shared checkpoint directory.

    The path is cleaned up when the application or the enclosing :func:`scratch_scope` exits.
    """
    return (_scratch_root(spark).location / f"{label}-{uuid.uuid4().hex}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running jobs."""
    folder = TemporaryFolder(Location(spark, _shared_folder(spark)))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, path: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, to a scratch path by default, and read it back."""
    path = path or scratch_path(df.sparkSession)
    writer = df.write.option("compression", codec) if codec else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(
    df: DataFrame, path: str | None = None, codec: str | None = None, **metrics: Column
) -> Table:
    """Materialize and measure ``df``. Iterative jobs should release each superseded table."""
    folder = None if path else TemporaryFolder(_scratch_root(df.sparkSession))
    materialized_df = materialize(df, path or (folder.location / "rows").path, codec)
    # A single file can be aggregated in one task, which avoids a shuffle for small tables.
    scan_df = (
        materialized_df.coalesce(1)
        if len(materialized_df.inputFiles()) == 1
        else materialized_df
    )
    return replace(
        measure_table(scan_df, **metrics), df=materialized_df, _folder=folder
    )


def measure_table(df: DataFrame, **metrics: Column) -> Table:
    """Compute the row count, byte size and extra ``metrics`` of an already materialized ``df``."""
    aggregates = {
        "n_rows": F.expr("count(*)"),
        "n_bytes": F.sum(estimate_row_bytes(df)),
        **metrics,
    }
    [totals] = df.agg(
        *[value.alias(name) for name, value in aggregates.items()]
    ).collect()
    return Table(df, totals.n_rows, totals.n_bytes or 0, totals.asDict())


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a column that estimates each row's in-memory size in bytes."""
    return F.expr(
        " + ".join(
            _value_size_sql(f"`{column.name}`", column.dataType) for column in df.schema
        )
    )


def _value_size_sql(value_expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's size: one word plus any variable-length payload."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({value_expr})"
    elif isinstance(data_type, StructType):
        field_sizes = [
            _value_size_sql(f"{value_expr}.`{subfield.name}`", subfield.dataType)
            for subfield in data_type
        ]
        payload_size = " + ".join(field_sizes)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_size = f"array_size({value_expr}) * {_WORD_BYTES}"
    elif isinstance(data_type, ArrayType):
        item_size = _value_size_sql("item", data_type.elementType)
        payload_size = (
            f"aggregate({value_expr}, 0, (total, item) -> total + {item_size})"
        )
    else:
        payload_size = "0"
    return f"coalesce({payload_size}, 0) + {_WORD_BYTES}"


def _scratch_root(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _application_folder(spark, _shared_folder(spark))


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


@cache
def _application_folder(spark: SparkSession, shared_folder: str) -> TemporaryFolder:
    return TemporaryFolder(Location(spark, shared_folder))
