"""The text inputs of a mining run: a fact dump, a schema, and one candidate file per rule type.

All are headerless, whitespace-delimited UTF-8. A path may be a file, a directory or a glob.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.functions.shapes import OBJ, RULE_TYPES, SUBJ
from hornwork.functions.text import join_with_spaces
from hornwork.operators.facts import TRIPLE_COLUMNS
from hornwork.operators.lines import (
    parse_fact_lines,
    parse_rule_lines,
    require_valid_lines,
    parse_schema_lines,
    filter_valid_rows,
)
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.ordering import number_blocks
from hornwork.settings import MAX_BYTES_PER_BATCH

TYPE_PLACEHOLDER = "%d"


@dataclass(frozen=True)
class InputFiles:
    """Input paths for a mining run. In ``rules``, ``%d`` is a placeholder for the rule type."""

    facts: str
    schema: str
    rules: str

    def listing(self, spark: SparkSession, rule_types: Sequence[int]) -> DataFrame:
        """List each file's ``path``, ``length`` and ``modificationTime`` without opening it."""
        paths = [
            self.facts,
            self.schema,
            *(rule_type_path(self.rules, n) for n in rule_types),
        ]
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return files.drop("content")


def read_fact_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate the ``pred subj obj`` lines of a fact dump."""
    return parse_fact_lines(spark.read.text(path).toDF("line"))


def read_facts(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read a fact dump's triples, including duplicates. Malformed lines raise in strict mode."""
    parsed_df = read_fact_lines(spark, path)
    if strict:
        require_valid_lines(parsed_df)
    return filter_valid_rows(parsed_df).select(*TRIPLE_COLUMNS)


def read_dump_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream existing and newly arriving text files in ``input_dir`` as a ``line`` column."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return reader.text(input_dir).toDF("line")


def read_schema(spark: SparkSession, path: str) -> DataFrame:
    """Parse a file of ``pred [domain range]`` lines into ``line_no, pred, domain, range``."""
    return parse_schema_lines(read_numbered_lines(spark, path))


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text as ``line, line_no``, numbering from 1 across the files in path order."""
    return _add_line_numbers(_read_lines_with_split_metadata(spark, path))


def read_rules(
    spark: SparkSession,
    template: str,
    schema: DataFrame,
    rule_types: Sequence[int] = RULE_TYPES,
) -> DataFrame:
    """Read, number and validate the ``head body1 [body2]`` lines of each type's candidate file."""
    lines = read_all_rule_types(
        lambda n: _read_lines_with_split_metadata(spark, rule_type_path(template, n)),
        rule_types,
    )
    return parse_rule_lines(_add_line_numbers(lines, within=["rule_type"]), schema)


def write_schema(positions: DataFrame, path: str) -> None:
    """Write rows of ``pred, side, class_name`` as ``pred domain range``, or as ``pred`` alone."""
    domain, range_ = (
        F.expr(f"max(class_name) FILTER (WHERE side = '{s}')") for s in (SUBJ, OBJ)
    )
    lines = positions.groupBy("pred").agg(
        F.concat(domain, F.lit(" "), range_).alias("classes")
    )
    lines.orderBy("pred").select(join_with_spaces("pred", "classes")).write.text(path)


def write_rule_files(lines: DataFrame, template: str, order: str) -> None:
    """Write materialized ``rule_type, line`` rows to per-type files, sorted by ``order``."""

    def write_rule_type(rule_type: int) -> None:
        type_lines = lines.where(F.col("rule_type") == rule_type)
        type_lines.orderBy(order).select("line").write.text(
            rule_type_path(template, rule_type)
        )

    run_concurrently(
        lines.sparkSession,
        *[partial(write_rule_type, rule_type) for rule_type in RULE_TYPES],
    )


def read_all_rule_types(
    read_fn: Callable[[int], DataFrame], rule_types: Sequence[int]
) -> DataFrame:
    """Union ``read_fn(rule_type)`` across ``rule_types``, adding a ``rule_type`` column."""
    dfs = [
        read_fn(rule_type).withColumn("rule_type", F.lit(rule_type))
        for rule_type in rule_types
    ]
    return reduce(lambda acc, df: acc.union(df), dfs)


def rule_type_path(template: str, rule_type: int) -> str:
    """Return the path for ``rule_type`` by substituting it into ``template``."""
    if TYPE_PLACEHOLDER not in template:
        raise ValueError(
            f"The rule path needs {TYPE_PLACEHOLDER} for the type: {template}"
        )
    return template.replace(TYPE_PLACEHOLDER, str(rule_type))


def _read_lines_with_split_metadata(
    spark: SparkSession, path: str | list[str]
) -> DataFrame:
    return spark.read.text(path).select(
        F.col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )


def _add_line_numbers(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``line_no``, numbering consecutively across a directory's files in name order."""
    split_cols = ["file_path", "file_block_start"]
    return number_blocks(lines, split_cols, "line_no", within).drop(*split_cols)
