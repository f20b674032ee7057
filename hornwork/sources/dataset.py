"""Access to the directory of Parquet tables that make up a knowledge base."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hornwork.operators import lines
from hornwork.operators.codes import with_entity_ids
from hornwork.operators.facts import dedup_facts, store_sorted
from hornwork.operators.rules import RULE_PREDICATES, RuleSet, with_confidence
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.scratch import materialize, scratch_path
from hornwork.settings import MAX_BYTES_PER_BATCH, TRUSTED_CONFIDENCE
from hornwork.sources.files import Location
from hornwork.sources.text import InputFiles, write_rule_files

SCHEMAS = {
    "facts": "pred string, subj string, obj string",
    "fact_lines": "line_id long, line string",
    "schema_lines": "line_no long, line string",
    "rule_lines": "rule_type int, line_no long, line string",
    "rule_book": (
        "rule_id long, rule_type int, head string, body1 string, body2 string, "
        "support long, n_predictions long"
    ),
    "fact_changes": (
        "change_id long, op string, pred string, subj string, obj string, "
        "changed_at timestamp, received_at timestamp"
    ),
    "fact_reviews": (
        "review_id long, pred string, subj string, obj string, verdict boolean, held_out boolean"
    ),
    "link_questions": "question_id long, pred string, entity string, wanted string",
    "archive_preds": "pred_id long, pred string",
    "archive_rules": "rule_id long, head_id long, body1_id long, body2_id long",
    "archive_stats": (
        "rule_id long, rule_type int, head_id long, body1_id long, body2_id long, "
        "support long, n_predictions long"
    ),
}


class Dataset:
    """Reads tables at ``<base_dir>/<name>.parquet``, each a single file or a directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = Location(spark, base_dir)

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            (self.folder / f"{name}.parquet").path
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        location = self.folder / f"{name}.parquet"
        # File stream sources require a directory or a glob, so pass a single file as a glob.
        source = (
            location if location.is_folder() else self.folder / f"{{{name}.parquet}}"
        )
        return reader.parquet(source.path)

    @cached_property
    def facts(self) -> DataFrame:
        """Deduplicated facts, materialized because most operators read them several times."""
        return materialize(dedup_facts(self.table("facts")))

    @cached_property
    def numbered_facts(self) -> DataFrame:
        """Deduplicated facts with integer entity IDs, for results that need no entity names."""
        facts_df = self.table("facts")
        return store_sorted(with_entity_ids(facts_df), facts_df.count())

    def facts_and(
        self, rules: DataFrame, roles: Sequence[str] = RULE_PREDICATES
    ) -> tuple[DataFrame, RuleSet]:
        """Return the deduplicated facts for the predicates used in ``rules``, and the rule set."""
        rule_set = RuleSet.of(rules)
        return (
            materialize(dedup_facts(rule_set.relevant(self.table("facts"), roles))),
            rule_set,
        )

    def schema(self) -> DataFrame:
        """Return the parsed schema entries."""
        return lines.parse_schema_lines(self.table("schema_lines"))

    def candidates(self) -> DataFrame:
        """Parse the rule lines and return the valid candidate rules."""
        parsed_df = lines.parse_rule_lines(self.table("rule_lines"), self.schema())
        return lines.extract_candidate_rules(parsed_df)

    def rule_book(self) -> DataFrame:
        """Return the rules supplied for inference, with their reported ``confidence``."""
        return with_confidence(self.table("rule_book"))

    def trusted_rules(self) -> DataFrame:
        """Return the rule book rules with a confidence of at least ``TRUSTED_CONFIDENCE``."""
        return self.rule_book().where(F.col("confidence") >= TRUSTED_CONFIDENCE)

    def archived(self, name: str) -> DataFrame:
        """Read the encoded rules or statistics of a previous run, with standard column names."""
        return self.table(name).withColumnsRenamed(
            {f"{role}_id": role for role in RULE_PREDICATES}
        )

    def export_fact_dump(self) -> str:
        """Write the raw fact lines to a directory of text files and return its path."""
        path = scratch_path(self.spark, "facts")
        self.table("fact_lines").select("line").write.text(path)
        return path

    def export_input_files(self) -> InputFiles:
        """Write the raw fact, schema and rule lines as input files for a mining run."""
        schema_path = scratch_path(self.spark, "schema")
        rules_template = scratch_path(self.spark, "rules-%d")
        schema_lines = self.table("schema_lines").orderBy("line_no").select("line")
        facts_path, *_ = run_concurrently(
            self.spark,
            self.export_fact_dump,
            lambda: schema_lines.write.text(schema_path),
            lambda: write_rule_files(
                self.table("rule_lines"), rules_template, order="line_no"
            ),
        )
        return InputFiles(facts_path, schema_path, rules_template)
