"""Helpers for counting the rows that a job's query plans scan from storage."""

from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from hornwork.settings import MAX_BROADCAST_BYTES_KEY
from tests import samples


@contextmanager
def small_broadcasts(spark):
    """Temporarily lower the broadcast limit so a few rules fit but a few hundred facts do not."""
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, "20000")
    try:
        yield
    finally:
        spark.conf.unset(MAX_BROADCAST_BYTES_KEY)


def write_tables(data_dir, facts, changes=()) -> str:
    """Write the facts, changes and a few rules over the sample predicates; return the directory."""
    rule_lines = [
        (1, 1, "p q"),
        (3, 1, "p r r"),
        (4, 1, "p q r"),
        (6, 1, "P q p"),
        (6, 2, "P q p"),
    ]
    samples.add_file(data_dir, "facts", facts)
    samples.add_file(data_dir, "fact_changes", changes)
    samples.add_file(data_dir, "schema_lines", list(enumerate(samples.PREDICATES, 1)))
    samples.add_file(data_dir, "rule_lines", rule_lines)
    return str(data_dir)


def add_duplicates_and_nulls(facts) -> list[tuple]:
    """Return the facts plus some duplicates and rows containing nulls."""
    rows_with_nulls = [(None, "hub", "e1"), ("q", None, "e1"), ("r", "hub", None)]
    return [*sorted(facts), *sorted(facts)[::7], *rows_with_nulls]


def run_with_scan_count(job):
    """Run ``job`` and return its Arrow result and the total rows in all files its plans scan."""
    row_counts = []

    def record_scans(df):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                files = leaf.relation().inputFiles()
                row_counts.extend(
                    pq.read_metadata(urlparse(file).path).num_rows for file in files
                )

    def instrument(action, get_df=lambda df: df):
        def wrapper(instance, *args, **kwargs):
            record_scans(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "count", "toArrow"):
            patch.setattr(DataFrame, name, instrument(getattr(DataFrame, name)))
        instrumented_write = instrument(
            DataFrameWriter.parquet, lambda writer: writer._df
        )
        patch.setattr(DataFrameWriter, "parquet", instrumented_write)
        result = job().toArrow()
    return result, sum(row_counts)
