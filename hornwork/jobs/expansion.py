"""Expand a stored knowledge base with the facts inferred by its reliable rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.jobs.provenance import bind_to_inputs
from hornwork.operators.codes import EntityCodes
from hornwork.operators.derivation import only_new
from hornwork.operators.facts import TRIPLE_COLUMNS, dedup_facts, store_sorted
from hornwork.operators.inference import infer_facts
from hornwork.operators.scoring import mine_rules, filter_reliable_rules
from hornwork.plans.scratch import materialize, scratch_scope, store
from hornwork.plans.sieves import bloom_prefilter
from hornwork.settings import MAX_DEGREE, MIN_CONFIDENCE, MIN_SUPPORT
from hornwork.sources.files import Location
from hornwork.sources.versioned import VersionedTable


class ExpandingKnowledgeBase:
    """Versioned tables of facts (with ``confidence`` and ``rule_id``) and accepted rules.

    Base facts have confidence 1 and a null ``rule_id``. Each round adds one version to both tables.
    """

    def __init__(self, root: Location):
        self.root = root
        self.facts = VersionedTable(root / "facts")
        self.accepted_rules = VersionedTable(root / "accepted_rules")

    def expand(
        self,
        base_facts: DataFrame,
        candidate_rules: DataFrame,
        times: int = 1,
        min_support: int = MIN_SUPPORT,
        min_confidence: float = MIN_CONFIDENCE,
        max_degree: int = MAX_DEGREE,
    ) -> None:
        """Run ``times`` rounds of rescoring the rules and appending the accepted rules' new facts.

        Existing facts are never overwritten. Completed rounds are skipped, so a rerun resumes an
        interrupted job and is otherwise a no-op. A rerun with different inputs is rejected.
        """
        candidate_rules = materialize(candidate_rules)
        thresholds = {"min_support": min_support, "min_confidence": min_confidence}
        bind_to_inputs(
            self.root,
            facts=base_facts,
            rules=candidate_rules,
            max_degree=max_degree,
            **thresholds,
        )
        provenance_cols = {
            "confidence": F.lit(1.0),
            "rule_id": F.lit(None).cast("long"),
        }
        if self.facts.latest_version() < 0:
            self.facts.commit(
                dedup_facts(base_facts, stored=True).withColumns(provenance_cols),
                version=0,
            )
        pending_steps = range(self.facts.latest_version() + 1, times + 1)
        if not pending_steps:
            return
        # Inference never creates entities, so the same encoding can be reused for every step.
        entity_codes = EntityCodes.of(self.facts.read())
        encoded_facts = store_sorted(
            entity_codes.encode(self.facts.read().select(*TRIPLE_COLUMNS))
        )
        for step in pending_steps:
            with scratch_scope(self.root.spark):
                if self.accepted_rules.latest_version() < step:
                    rule_stats = mine_rules(encoded_facts, candidate_rules, max_degree)
                    reliable_rules = filter_reliable_rules(rule_stats, **thresholds)
                    self.accepted_rules.commit(
                        reliable_rules.withColumn("round", F.lit(step)), step
                    )
                inferred = store(
                    infer_facts(encoded_facts, self.accepted_rules.rows_of(step).df)
                )
                known_facts = bloom_prefilter(encoded_facts, inferred, TRIPLE_COLUMNS)
                new_facts = entity_codes.decode(
                    materialize(only_new(inferred.df, known_facts))
                )
                added_facts = self.facts.commit(new_facts, step).df
            encoded_facts = encoded_facts.union(
                entity_codes.encode(added_facts.select(*TRIPLE_COLUMNS))
            )

    def history(self) -> DataFrame:
        """Return each completed round's accepted rules, with the fact total as ``n_facts_after``."""
        latest_version = self.facts.latest_version()
        row_counts = [
            self.facts.rows_of(version).n_rows for version in range(latest_version + 1)
        ]
        running_totals = F.array(
            *[
                F.lit(sum(row_counts[: n + 1])).cast("long")
                for n in range(latest_version + 1)
            ]
        )
        return self.accepted_rules.read(latest_version).withColumn(
            "n_facts_after", running_totals[F.col("round")]
        )
