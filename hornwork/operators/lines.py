"""Parse and validate the lines of fact, schema and rule files.

The parsers skip blank lines. The fact and rule parsers add ``reason``, which is null for valid lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import has_two_atoms
from hornwork.functions.text import tokens
from hornwork.operators.facts import TRIPLE_COLUMNS
from hornwork.operators.rules import RULE_COLUMNS, RULE_PREDICATES, assign_rule_ids

TOKEN_COUNT = "token_count"
UNLISTED_PREDICATE = "unlisted_predicate"


class InvalidLineError(ValueError):
    """Raised when an input line is malformed in strict mode."""


def parse_fact_lines(lines: DataFrame) -> DataFrame:
    """Add ``pred, subj, obj`` and ``reason`` to the lines of a fact dump."""
    parsed = _tokenize_lines(lines, TRIPLE_COLUMNS).withColumn(
        "reason", F.when(F.size("tokens") != 3, TOKEN_COUNT)
    )
    return parsed.drop("tokens")


def extract_valid_triples(lines: DataFrame) -> DataFrame:
    """Return the triple from each valid line of a fact dump, including duplicates."""
    return filter_valid_rows(parse_fact_lines(lines)).select(*TRIPLE_COLUMNS)


def parse_schema_lines(lines: DataFrame) -> DataFrame:
    """Parse schema lines into ``line_no, pred, domain, range``; missing trailing fields are null."""
    columns = ["pred", "domain", "range"]
    return _tokenize_lines(lines, columns).select("line_no", *columns)


def get_type_declarations(schema: DataFrame) -> DataFrame:
    """Return the distinct schema entries that declare both a domain and a range."""
    return (
        schema.where(F.col("range").isNotNull())
        .select("pred", "domain", "range")
        .distinct()
    )


def parse_rule_lines(lines: DataFrame, schema: DataFrame) -> DataFrame:
    """Add ``head, body1, body2`` and ``reason`` to ``rule_type, line_no, line`` rows.

    If a line is rejected for predicates missing from the schema, ``token`` holds the leftmost one.
    """
    schema_predicates = schema.select(F.col("pred").alias("listed")).distinct()
    rules = _tokenize_lines(lines, RULE_PREDICATES).withColumn(
        "token", F.lit(None).cast("string")
    )
    for role in RULE_PREDICATES:
        unlisted_predicate = F.when(F.col("listed").isNull(), F.col(role))
        rules = rules.join(schema_predicates, F.col(role) == F.col("listed"), "left")
        rules = rules.withColumn("token", F.coalesce("token", unlisted_predicate)).drop(
            "listed"
        )

    is_well_formed = F.size("tokens") == F.when(has_two_atoms(), 3).otherwise(2)
    reason = F.when(~is_well_formed, TOKEN_COUNT).when(
        F.col("token").isNotNull(), UNLISTED_PREDICATE
    )
    error_columns = {"reason": reason, "token": F.when(is_well_formed, F.col("token"))}
    return rules.withColumns(error_columns).drop("tokens")


def extract_candidate_rules(parsed: DataFrame) -> DataFrame:
    """Return the rules from the valid parsed rule lines, with ids assigned."""
    return assign_rule_ids(filter_valid_rows(parsed)).select(*RULE_COLUMNS)


def get_line_errors(fact_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Return ``source, line_no, line, reason, token`` for each invalid parsed fact or rule line.

    ``line_no`` is optional for fact lines and is null when absent.
    """
    fact_errors = filter_invalid_rows(fact_lines).withColumn("source", F.lit("facts"))
    rule_errors = filter_invalid_rows(rule_lines).withColumn(
        "source", F.concat(F.lit("rules-"), "rule_type")
    )
    return fact_errors.unionByName(rule_errors, allowMissingColumns=True).select(
        "source", "line_no", "line", "reason", "token"
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def filter_invalid_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return parsed.where(F.col("reason").isNotNull())


def drop_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for valid rows, which halves the storage needed for parsed lines."""
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def require_valid_lines(parsed: DataFrame) -> None:
    """Raise :class:`InvalidLineError`, quoting the line, if any parsed line is invalid."""
    invalid_row = filter_invalid_rows(parsed).first()
    if invalid_row is not None:
        invalid_token = invalid_row.asDict().get("token")
        reason = (
            f"{invalid_row.reason} {invalid_token}"
            if invalid_token
            else invalid_row.reason
        )
        raise InvalidLineError(f"Invalid line ({reason}): {invalid_row.line!r}")


def _tokenize_lines(lines: DataFrame, column_names: list[str]) -> DataFrame:
    """Split non-blank lines into ``tokens`` and extract the leading tokens as ``column_names``."""
    # Filters are not pushed down through a generator, so the regex runs once per line.
    tokenized = lines.withColumn("tokens", F.explode(F.array(tokens("line"))))
    token_columns = {
        name: F.get("tokens", index) for index, name in enumerate(column_names)
    }
    return tokenized.where(F.size("tokens") > 0).withColumns(token_columns)
