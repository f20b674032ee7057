"""Partition sizing for rows that are much larger in memory than on disk.

Spark sizes partitions by compressed bytes and caps the task count at the session's number of
shuffle partitions. A row of entity IDs is 10 to 40 times larger in a hash table or sorter than in a
file, so on a large graph, default-sized tasks exceed their memory and spill to disk.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from hornwork.settings import shuffle_partitions, task_rows

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_COMPRESSED_ROW_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16,
    "spark.sql.files.maxPartitionBytes": 8,
}
_lock = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Cap the task size for actions in the block, which shuffle about ``n_rows`` rows at a time.

    Larger inputs produce more tasks rather than larger ones. Session settings are only ever
    tightened, and are restored when the last overlapping block exits.
    """
    with _lock:
        current_settings = {
            key: spark.conf.get(key, None)
            for key in (_INITIAL_PARTITIONS_KEY, *_COMPRESSED_ROW_BYTES)
        }
        _original_settings.setdefault(spark, current_settings)
        _active_scope_counts[spark] += 1
    try:
        with _lock:
            _cap_partition_sizes(spark, n_rows)
        yield
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _restore_settings(spark, _original_settings.pop(spark))


def _cap_partition_sizes(spark: SparkSession, n_rows: int) -> None:
    rows_per_task = task_rows(spark)
    n_tasks = n_rows // rows_per_task + 1
    if n_tasks > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or shuffle_partitions(spark)
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, n_tasks)
    for key, row_bytes in _COMPRESSED_ROW_BYTES.items():
        size = spark.conf.get(key, None)
        if size is None or _parse_byte_size(size) > rows_per_task * row_bytes:
            spark.conf.set(key, rows_per_task * row_bytes)


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``64m`` or ``1GB`` to bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
