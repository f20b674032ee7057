"""The outputs of a mining run. Each is a directory under a common root; N is the rule type.

======================  =======================================================
``entMap``              ``(entity,entity_id)``
``predMap``             ``pred pred_id``
``facts_int``           ``pred subj obj``, as IDs
``cand_rules_int-N``    ``rule_id head body1 [body2]``, as IDs
``h1``, ``h2``          ``pred entity``, as IDs: the subject and object hubs
``preds``               the ID of each predicate with at least one fact
``batches``             ``rule_id batch`` for the rules that were not pruned
``out_rules_int-N``     ``rule_id head body1 [body2] support n_predictions``
``output_rules_str-N``  ``head body1 [body2] support confidence``, as names
``quarantine``          the rejected input lines, as JSON
``facts_by_pred``       the encoded facts as sorted Parquet, with a catalog
``batch_stats-N``       one Parquet table per completed batch, if multi-batch
======================  =======================================================
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import OBJ, RULE_TYPES, SUBJ
from hornwork.functions.text import join_with_spaces
from hornwork.operators.facts import TRIPLE_COLUMNS
from hornwork.operators.rules import COUNT_COLUMNS, RULE_COLUMNS, RULE_PREDICATES
from hornwork.plans.concurrency import run_concurrently
from hornwork.sources.clustered import ClusteredFacts
from hornwork.sources.files import Location
from hornwork.sources.text import read_all_rule_types

# Output directory names.
ENTITIES = "entMap"
PREDICATES = "predMap"
FACTS = "facts_int"
CANDIDATES = "cand_rules_int-{}"
HUBS = {SUBJ: "h1", OBJ: "h2"}
USED_PREDICATES = "preds"
BATCHES = "batches"
STATS = "out_rules_int-{}"
SCORED_RULES = "output_rules_str-{}"
QUARANTINE = "quarantine"
CLUSTERED_FACTS = "facts_by_pred"
BATCH_STATS = "batch_stats-{}"


class RunFiles:
    """Reads and writes the outputs of a mining run under one root directory.

    Writers skip completed outputs, and readers raise on incomplete ones. Writers evaluate their
    input once per output, so pass them materialized DataFrames.
    """

    def __init__(self, root: Location, rule_types: Sequence[int] = RULE_TYPES):
        self.root = root
        self.spark = root.spark
        self.rule_types = list(rule_types)

    def require_unused(self) -> RunFiles:
        """Raise if any output exists, complete or not, since the writers would preserve it."""
        name_templates = CANDIDATES, BATCH_STATS, STATS, SCORED_RULES
        outputs = {
            template.format(n) for template in name_templates for n in RULE_TYPES
        }
        outputs |= {ENTITIES, PREDICATES, FACTS, CLUSTERED_FACTS, QUARANTINE}
        outputs |= {*HUBS.values(), USED_PREDICATES, BATCHES}
        if not outputs.isdisjoint(self.root.children()):
            raise FileExistsError(
                f"The output root already holds results: {self.root.path}"
            )
        return self

    def has_encoding(self) -> bool:
        """Return whether the dictionaries, encoded facts and encoded rules are all complete."""
        return self._finished(
            ENTITIES, PREDICATES, FACTS, *map(CANDIDATES.format, self.rule_types)
        )

    def write_dictionaries(self, entities: DataFrame, predicates: DataFrame) -> None:
        """Write the entity and predicate dictionaries."""
        entity_line = F.concat(
            F.lit("("), "entity", F.lit(","), "entity_id", F.lit(")")
        )
        run_concurrently(
            self.spark,
            partial(self._write, ENTITIES, entities, entity_line),
            partial(
                self._write, PREDICATES, predicates, join_with_spaces("pred", "pred_id")
            ),
        )

    def write_facts(self, facts: DataFrame) -> None:
        """Write the encoded facts as text."""
        self._write(FACTS, facts, join_with_spaces(*TRIPLE_COLUMNS))

    def write_candidates(self, rules: DataFrame) -> None:
        """Write the encoded candidate rules."""
        self._write_each_type(
            CANDIDATES, rules, join_with_spaces("rule_id", *RULE_PREDICATES)
        )

    def write_quarantine(self, rejected_df: DataFrame) -> None:
        """Write the rejected lines with their rejection reasons."""
        (self.root / QUARANTINE).publish(rejected_df.write.json)

    def facts(self) -> DataFrame:
        """Read the encoded facts."""
        return self._numbers(FACTS, "pred int, subj long, obj long")

    def clustered_facts(self, facts: DataFrame | None = None) -> ClusteredFacts:
        """Cluster ``facts`` (default: the text output) by predicate. Only the first call writes."""
        facts = self.facts() if facts is None else facts
        return ClusteredFacts.store(facts, self.root / CLUSTERED_FACTS)

    def entities(self) -> DataFrame:
        """Read the entity dictionary."""
        # Entity names may contain commas and parentheses, so parse the ID after the last comma.
        line = F.col("value")
        id_suffix = F.substring_index(line, ",", -1)
        return self._lines(ENTITIES).select(
            F.substr(line, F.lit(2), F.length(line) - F.length(id_suffix) - 2).alias(
                "entity"
            ),
            F.substring_index(id_suffix, ")", 1).cast("long").alias("entity_id"),
        )

    def predicates(self) -> DataFrame:
        """Read the predicate dictionary."""
        fields = F.split("value", " ")
        return self._lines(PREDICATES).select(
            fields[0].alias("pred"), fields[1].cast("int").alias("pred_id")
        )

    def candidates(self) -> DataFrame:
        """Read the encoded candidate rules."""

        def read_rule_type(rule_type: int) -> DataFrame:
            schema = "rule_id long, head int, body1 int, body2 int"
            return self._numbers(CANDIDATES.format(rule_type), schema)

        return read_all_rule_types(read_rule_type, self.rule_types).select(
            *RULE_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Read the rejected lines. Lines from the fact dump have no line number."""
        schema = "source string, line_no long, line string, reason string, token string"
        return self.spark.read.json(self._finished_path(QUARANTINE), schema)

    def has_profile(self) -> bool:
        """Return whether both hub outputs and the used predicates output are complete."""
        return self._finished(*HUBS.values(), USED_PREDICATES)

    def write_profile(self, hubs: DataFrame, used_predicates: DataFrame) -> None:
        """Write the subject hubs, object hubs and used predicates."""
        hub_line = join_with_spaces("pred", "entity")
        run_concurrently(
            self.spark,
            partial(
                self._write, USED_PREDICATES, used_predicates, join_with_spaces("pred")
            ),
            *[
                partial(self._write, name, hubs.where(F.col("side") == side), hub_line)
                for side, name in HUBS.items()
            ],
        )

    def hubs(self) -> DataFrame:
        """Read the subject and object hubs as ``pred, entity, side``."""
        subject_hubs, object_hubs = (
            self._numbers(name, "pred int, entity long").withColumn("side", F.lit(side))
            for side, name in HUBS.items()
        )
        return subject_hubs.union(object_hubs)

    def used_predicates(self) -> DataFrame:
        """Read the IDs of the predicates with at least one fact."""
        return self._numbers(USED_PREDICATES, "pred int")

    def write_batches(self, rules: DataFrame) -> None:
        """Write the batch assignment of each rule to score. Batches are numbered per rule type."""
        self._write(BATCHES, rules, join_with_spaces("rule_id", "batch"))

    def batches(self) -> DataFrame:
        """Read ``rule_id, batch`` for the rules that were not pruned."""
        return self._numbers(BATCHES, "rule_id long, batch int")

    def batch_stats(self, rule_type: int, batch: int) -> Location:
        """Return where a batch's statistics are staged until its rule type is fully scored."""
        return self.root / BATCH_STATS.format(rule_type) / f"{batch:06d}"

    def has_stats(self, rule_type: int) -> bool:
        """Return whether the statistics for ``rule_type`` are complete."""
        return self._finished(STATS.format(rule_type))

    def write_stats(self, rule_type: int, stats: DataFrame, attempt: int = 1) -> None:
        """Write the encoded statistics for ``rule_type``, recording ``attempt`` in the marker."""
        type_stats = stats.where(F.col("rule_type") == rule_type)
        line = join_with_spaces("rule_id", *RULE_PREDICATES, *COUNT_COLUMNS)
        self._write(STATS.format(rule_type), type_stats, line, attempt=attempt)

    def stats(self) -> DataFrame:
        """Read the encoded rule statistics, with the run ``attempt`` that wrote them."""

        def read_rule_type(rule_type: int) -> DataFrame:
            name = STATS.format(rule_type)
            lines = self._lines(name)
            return lines.withColumn(
                "attempt", F.lit((self.root / name).notes()["attempt"])
            )

        fields = F.split("value", " ").cast("array<long>")
        return read_all_rule_types(read_rule_type, self.rule_types).select(
            fields[0].alias("rule_id"),
            "rule_type",
            fields[1].alias("head"),
            fields[2].alias("body1"),
            F.when(F.size(fields) == 6, fields[3]).alias("body2"),
            F.element_at(fields, -2).alias("support"),
            F.element_at(fields, -1).alias("n_predictions"),
            "attempt",
        )

    def write_scored_rules(self, scored_df: DataFrame) -> None:
        """Write scored rules with 32-bit float confidence, e.g. ``0.33333334`` or ``1.0E-4``."""
        line = join_with_spaces(
            *RULE_PREDICATES, "support", F.col("confidence").cast("float")
        )
        self._write_each_type(SCORED_RULES, scored_df, line)

    def scored_rules(self) -> DataFrame:
        """Read and parse the final scored rule files."""
        lines = read_all_rule_types(
            lambda n: self._lines(SCORED_RULES.format(n)), self.rule_types
        )
        fields = F.split("value", " ")
        return lines.select(
            "rule_type",
            fields[0].alias("head"),
            fields[1].alias("body1"),
            F.when(F.size(fields) == 5, fields[2]).alias("body2"),
            F.element_at(fields, -2).cast("long").alias("support"),
            F.element_at(fields, -1).cast("float").alias("confidence"),
        )

    def _write(self, name: str, df: DataFrame, line: Column, **metadata: Any) -> None:
        (self.root / name).publish(df.select(line).write.text, **metadata)

    def _write_each_type(self, template: str, df: DataFrame, line: Column) -> None:
        def write_rule_type(rule_type: int) -> None:
            self._write(
                template.format(rule_type),
                df.where(F.col("rule_type") == rule_type),
                line,
            )

        run_concurrently(
            self.spark,
            *[partial(write_rule_type, rule_type) for rule_type in self.rule_types],
        )

    def _finished(self, *names: str) -> bool:
        return all((self.root / name).is_finished() for name in names)

    def _finished_path(self, name: str) -> str:
        if not self._finished(name):
            raise FileNotFoundError(f"{self.root.path} holds no finished {name}")
        return (self.root / name).path

    def _lines(self, name: str) -> DataFrame:
        return self.spark.read.text(self._finished_path(name))

    def _numbers(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.csv(self._finished_path(name), schema, sep=" ")
