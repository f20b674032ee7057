"""Default parameters and session settings for tuning physical plans."""

from __future__ import annotations

from pyspark.sql import SparkSession

# An entity with more facts than this on one side of a predicate is a hub.
MAX_DEGREE = 100
# Minimum confidence for a rule to be used in chaining and to contradict existing facts.
TRUSTED_CONFIDENCE = 0.8
# A mined rule must meet both thresholds to be accepted into the knowledge base.
MIN_SUPPORT = 10
MIN_CONFIDENCE = 0.7
# Maximum input size per micro-batch when a stream processes a backlog.
MAX_BYTES_PER_BATCH = 16 * 1024**3

MAX_BROADCAST_BYTES_KEY = "spark.hornwork.maxBroadcastBytes"
HOT_KEY_ROWS_KEY = "spark.hornwork.hotKeyRows"
TASK_ROWS_KEY = "spark.hornwork.taskRows"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size, in bytes, for a broadcast join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(48 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the maximum rows per join key on one side before the key is split as skewed."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, "2000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of facts or entity pairs per sort or aggregation task."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))
