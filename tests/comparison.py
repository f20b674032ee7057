"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.brute_force import Rule, Triple


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect(config={"temp_directory": "", "memory_limit": "8GB"})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')")
    return conn


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(query).fetchall()


@cache
def shared_facts(data_dir: str) -> set[Triple]:
    return {
        row
        for row in fetch_sql_rows(data_dir, "SELECT * FROM facts")
        if None not in row
    }


def load_shared_rules(data_dir: str) -> list[Rule]:
    return [Rule(*row) for row in fetch_sql_rows(data_dir, "SELECT * FROM rule_book")]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def sort_rows(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(actual: pa.Table, data_dir: str, query: str) -> None:
    """Assert that the schema and rows match the query result, ignoring row order and float rounding."""
    with connect(data_dir) as conn:
        expected = _normalize_table(pa.table(conn.sql(query).arrow()))
    actual = _normalize_table(actual)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
        return (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )

    table = pa.table(
        {name: normalize_timestamps(table[name]) for name in table.column_names}
    )
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
