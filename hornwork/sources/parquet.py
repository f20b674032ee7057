"""Readers and writers for Parquet outputs partitioned by a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.functions.shapes import OBJ, SUBJ
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.scratch import materialize

_HUB_FOLDERS = {SUBJ: "subject_hubs", OBJ: "object_hubs"}


def write_partitioned(df: DataFrame, partition_col: str, path: str) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col`` in a single pass and read it back."""
    df.write.partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def save_profile(hubs: DataFrame, predicates: DataFrame, root: str) -> None:
    """Write the subject hubs, object hubs and used predicates under ``root``."""
    hubs = materialize(hubs)
    outputs = {
        name: hubs.where(F.col("side") == side) for side, name in _HUB_FOLDERS.items()
    }
    outputs["predicates"] = predicates
    write_tasks = [
        lambda name=name: outputs[name].write.parquet(f"{root}/{name}")
        for name in outputs
    ]
    run_concurrently(hubs.sparkSession, *write_tasks)


def load_profile(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read the hubs (subject and object) and the predicates written by :func:`save_profile`."""
    hubs = spark.read.parquet(*[f"{root}/{name}" for name in _HUB_FOLDERS.values()])
    return hubs, spark.read.parquet(f"{root}/predicates")
