"""Helpers for streaming queries whose micro-batches update versioned tables exactly once.

Version 0 of a table is its state before the stream starts. Micro-batch ``n`` reads the tables as of
version ``n`` and commits version ``n + 1``. On restart, Spark replays the unfinished batch with the
same input; the batch skips the commits that already succeeded and applies the rest.

No job uses a watermark, because late data must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hornwork.plans.scratch import (
    HIGH_COMPRESSION_CODEC,
    Table,
    measure_table,
    scratch_path,
    scratch_scope,
)
from hornwork.sources.files import Location

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_settings_lock = Lock()


def foreach_batch_writer(
    stream: DataFrame,
    root: Location,
    batch_fn: Callable[[Table, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer, checkpointed under ``root``, that calls ``batch_fn(batch, version)``."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Materialize the batch so its stateful operators run only once and downstream work
            # can use the caller's session, where adaptive query execution is enabled.
            path = scratch_path(spark, "batch")
            batch_df.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)
            batch_fn(
                measure_table(spark.read.schema(batch_df.schema).parquet(path)),
                batch_id + 1,
            )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", (root / "checkpoint").path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires ``update`` mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause skew in one task.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new)
        .where("_is_new")
        .drop("_is_new")
    )


def run_streams(
    spark: SparkSession, *writers: DataStreamWriter, interval: str | None
) -> None:
    """Process all available input and return, or keep running with ``interval`` as the trigger."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = []
    try:
        with _default_state_settings(spark):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema, used to initialize a result table."""
    return spark.read.schema(schema).parquet()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store settings to the streams started in this block.

    State never expires, so it must be kept off the heap. State partitions are never coalesced, so
    in local mode their number matches the core count instead of Spark's default of 200.
    """
    defaults = {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER}
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
