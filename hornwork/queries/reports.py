"""Queries that decode an archived run's output into human-readable reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hornwork.functions.shapes import RULE_TYPES
from hornwork.functions.text import join_with_spaces
from hornwork.jobs.mining import publish_scores
from hornwork.jobs.reporting import append_to_report, read_report
from hornwork.operators import encoding, rules
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.scratch import materialize, scratch_path
from hornwork.sources.dataset import Dataset
from hornwork.sources.files import Location
from hornwork.sources.run_files import RunFiles
from hornwork.sources.text import rule_type_path, write_rule_files


def stats_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archived statistics to a run's text files by rule type and read them back."""
    stats = Dataset(spark, data_dir).archived("archive_stats")
    run_files = RunFiles(
        Location(spark, output or scratch_path(spark))
    ).require_unused()
    run_concurrently(
        spark,
        *[
            partial(run_files.write_stats, rule_type, stats)
            for rule_type in run_files.rule_types
        ],
    )
    return run_files.stats().drop("attempt")


ARCHIVED_STATS_SQL = """
SELECT rule_id, rule_type, head_id AS head, body1_id AS body1, body2_id AS body2, support,
       n_predictions
FROM archive_stats"""


def rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived statistics with a confidence column."""
    return rules.with_confidence(Dataset(spark, data_dir).archived("archive_stats"))


ARCHIVED_CONFIDENCE_SQL = f"""
SELECT *, support / n_predictions AS confidence FROM ({ARCHIVED_STATS_SQL})"""


def decode_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived statistics with predicate IDs decoded to names."""
    dataset = Dataset(spark, data_dir)
    return encoding.decode_rules(
        dataset.archived("archive_stats"), dataset.table("archive_preds")
    )


DECODED_RULES_SQL = """
SELECT rule_id, rule_type, coalesce(h.pred, 'Undefined_predicate') AS head,
       coalesce(q.pred, 'Undefined_predicate') AS body1,
       if(body2_id IS NULL, NULL, coalesce(r.pred, 'Undefined_predicate')) AS body2,
       support, n_predictions
FROM archive_stats LEFT JOIN archive_preds h ON h.pred_id = head_id
LEFT JOIN archive_preds q ON q.pred_id = body1_id
LEFT JOIN archive_preds r ON r.pred_id = body2_id"""


def publish_scored_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archived statistics as final rule files and read them back."""
    dataset = Dataset(spark, data_dir)
    run_files = RunFiles(
        Location(spark, output or scratch_path(spark))
    ).require_unused()
    publish_scores(
        dataset.archived("archive_stats"), dataset.table("archive_preds"), run_files
    )
    return run_files.scored_rules()


PUBLISHED_RULES_SQL = f"""
SELECT rule_type, head, body1, body2, support, (support / n_predictions)::FLOAT AS confidence
FROM ({DECODED_RULES_SQL})"""


def annotate_rule_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the archived statistics, prefixed with predicate names, to the ``output`` report."""
    dataset = Dataset(spark, data_dir)
    stats = dataset.archived("archive_stats")
    archived_rules = dataset.archived("archive_rules")
    annotated = encoding.annotate_rule_stats(
        stats, archived_rules, dataset.table("archive_preds")
    )
    report_lines = materialize(annotated)
    report_lines.select("line").write.mode("append").text(
        output or scratch_path(spark, "report")
    )
    return report_lines


_ANNOTATED_STATS_BASE_SQL = """
WITH named AS (
    SELECT rule_id,
           concat_ws(' ', coalesce(h.pred, 'UnKnown Pred'), coalesce(q.pred, 'UnKnown Pred'),
                     if(body2_id IS NULL, NULL, coalesce(r.pred, 'UnKnown Pred'))) AS names
    FROM archive_rules LEFT JOIN archive_preds h ON h.pred_id = head_id
    LEFT JOIN archive_preds q ON q.pred_id = body1_id
    LEFT JOIN archive_preds r ON r.pred_id = body2_id)
SELECT rule_type, rule_id,
       concat_ws(' ', coalesce(names, 'UnKnown Pred UnKnown Pred'), rule_id, head_id, body1_id,
                 body2_id, support, n_predictions) AS line
FROM archive_stats LEFT JOIN named USING (rule_id)"""

ANNOTATED_STATS_SQL = f"SELECT rule_id, line FROM ({_ANNOTATED_STATS_BASE_SQL})"


def annotate_report_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as a run's text files and append each rule type's stats to a report."""
    dataset = Dataset(spark, data_dir)
    output = output or scratch_path(spark, "report")
    stats_template, rules_path, dictionary_path = map(
        partial(scratch_path, spark), ["stats-%d", "rules", "preds"]
    )
    dictionary_lines = dataset.table("archive_preds").select(
        join_with_spaces("pred", "pred_id")
    )
    rule_line = join_with_spaces("rule_id", *rules.RULE_PREDICATES)
    stats_lines = dataset.archived("archive_stats").withColumn(
        "line", join_with_spaces(rule_line, *rules.COUNT_COLUMNS)
    )
    run_concurrently(
        spark,
        lambda: write_rule_files(stats_lines, stats_template, order="rule_id"),
        lambda: dataset.archived("archive_rules")
        .select(rule_line)
        .write.text(rules_path),
        lambda: dictionary_lines.write.text(dictionary_path),
    )
    for rule_type in RULE_TYPES:
        append_to_report(
            spark,
            rule_type_path(stats_template, rule_type),
            rules_path,
            dictionary_path,
            output,
        )
    return read_report(spark, output)


REPORT_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY rule_type, rule_id) AS line_no, line FROM ({_ANNOTATED_STATS_BASE_SQL})"""
