"""Column expressions for tokenizing lines and concatenating values into lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column | str) -> Column:
    """Split a line on ASCII whitespace. Non-breaking spaces are treated as part of a token."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def join_with_spaces(*columns: Column | str) -> Column:
    """Concatenate the columns with single spaces, skipping nulls."""
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.concat_ws(" ", *[value.cast("string") for value in values])
