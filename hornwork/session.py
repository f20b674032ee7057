"""SparkSession setup with recommended settings. The library also works with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Jobs run many similar plans, so the default of 100 entries causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Predicate lists vary by batch. Not inlining them lets batches reuse the generated code.
    "spark.sql.optimizer.inSetSwitchThreshold": "0",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Several copies of each Arrow batch are held in off-heap memory.
    _ARROW_BATCH_BYTES_KEY: "4m",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by the launcher."""
    builder = SparkSession.builder.appName("hornwork")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set the recommended Arrow batch size limit if the session has none configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(
            _ARROW_BATCH_BYTES_KEY, RECOMMENDED_SETTINGS[_ARROW_BATCH_BYTES_KEY]
        )
