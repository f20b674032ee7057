"""An append-only, human-readable report built from the text output of mining runs.

The report is a directory with one numbered section of text files per appended statistics file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.functions.text import tokens
from hornwork.operators.encoding import prepend_rule_names, get_rule_names
from hornwork.operators.rules import RULE_PREDICATES
from hornwork.sources.files import Location
from hornwork.sources.text import read_numbered_lines

_SECTION_PREFIX = "section-"


def append_to_report(
    spark: SparkSession,
    stats_path: str,
    rules_path: str,
    dictionary_path: str,
    report_path: str,
) -> None:
    """Append the statistics lines in file order, each prefixed with its rule's predicate names.

    The inputs are a run's ``out_rules_int-N``, ``cand_rules_int-N`` and ``predMap``, or files in
    the same formats. Blank lines are skipped.
    """
    rules = _read_fields(
        spark, rules_path, **dict.fromkeys(["rule_id", *RULE_PREDICATES], "long")
    )
    rule_names = get_rule_names(
        rules, _read_fields(spark, dictionary_path, pred="string", pred_id="long")
    )
    stats = read_numbered_lines(spark, stats_path).withColumn(
        "rule_id", _parse_field("line", 0, "long")
    )
    lines = prepend_rule_names(stats.where("rule_id IS NOT NULL"), rule_names).orderBy(
        "line_no"
    )
    report = Location(spark, report_path)
    section = (
        report / f"{_SECTION_PREFIX}{len(_list_finished_sections(report)) + 1:06d}"
    )
    section.publish(lines.select("line").write.text)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the completed sections of a report as ``(line_no, line)``."""
    sections = _list_finished_sections(Location(spark, report_path))
    if not sections:
        raise FileNotFoundError(f"{report_path} holds no report")
    return read_numbered_lines(spark, sections).select("line_no", "line")


def _list_finished_sections(report: Location) -> list[str]:
    sections = [
        report / name for name in report.children() if name.startswith(_SECTION_PREFIX)
    ]
    return [section.path for section in sections if section.is_finished()]


def _read_fields(spark: SparkSession, path: str, **types: str) -> DataFrame:
    fields = [
        _parse_field("value", index, types[name]).alias(name)
        for index, name in enumerate(types)
    ]
    return spark.read.text(path).select(*fields).dropna("all")


def _parse_field(line_col: str, index: int, data_type: str) -> Column:
    return F.get(tokens(line_col), index).cast(data_type)
