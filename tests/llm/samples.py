"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "x",
    "İ ẞ \u00a0 \U0001f600 日本語",
    "y" * 100_000,
]
# Output and intermediate column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key value node group kept score size rank run entry spans removed weight copies "
    "position shard verdict n_words a.b c`d"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with the rows spread over several partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in missing_columns)
    )


def assert_columns_preserved(result: DataFrame, replaced: Sequence[str] = ()) -> None:
    """Assert that each conflicting column appears once and only those in ``replaced`` changed."""
    assert len(set(result.columns)) == len(result.columns)
    first_row = result.first()
    assert {
        name for name in CONFLICTING_COLUMN_NAMES if first_row[name] != f"my {name}"
    } == set(replaced)


def random_words(rng: random.Random, n_words: int, n_kinds: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(n_kinds)}" for _ in range(n_words)]


def generate_text(rng: random.Random, syllables: Sequence[str], n_words: int) -> str:
    """Generate text in a synthetic language from random combinations of ``syllables``."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
