"""Forward chaining: apply scored rules iteratively until a fixpoint is reached.

Uses semi-naive evaluation. After the first step, only derivations with a premise from the previous
step are evaluated, so the cost of a step scales with the new facts rather than all known facts.
An ``output`` directory that was initialized with different facts or rules is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornwork.jobs.provenance import bind_to_inputs
from hornwork.operators.derivation import (
    IncrementalDeriver,
    derivations,
    attach_rule_heads,
)
from hornwork.operators.facts import TRIPLE_COLUMNS
from hornwork.operators.inference import select_best_rules
from hornwork.operators.rules import RULE_COLUMNS, Rules, RuleSet
from hornwork.plans.joins import anti_join, prefilter_by_keys
from hornwork.plans.scratch import scratch_scope, store
from hornwork.sources.files import Location
from hornwork.sources.versioned import VersionedTable

# A score must grow by more than this factor to count as improved rather than as rounding noise.
_MIN_IMPROVEMENT_FACTOR = 1 + 1e-13


def forward_chain(
    facts: DataFrame, rules: Rules, output: str, stop_after: int | None = None
) -> DataFrame:
    """Return ``pred, subj, obj, round, rule_id`` for every derivable triple not in ``facts``.

    ``round`` is the first step that predicts the triple, and ``rule_id`` is its best rule in that
    step. Each step is committed to ``output``, and a rerun resumes after the last completed step.
    """
    rules = RuleSet.of(rules)
    deriver = IncrementalDeriver(rules)
    derived_table = _init_steps_table(facts, rules, output)
    for step in _iter_pending_steps(derived_table):
        with scratch_scope(facts.sparkSession):
            if step == 1:
                known_facts, step_derivations = facts, derivations(facts, rules)
            else:
                known_facts = facts.unionByName(
                    derived_table.read().select(*TRIPLE_COLUMNS)
                )
                step_derivations = deriver.of(
                    derived_table.rows_of(step - 1).select(*TRIPLE_COLUMNS), known_facts
                )
            new_facts = anti_join(
                store(select_best_rules(step_derivations, rules)),
                known_facts,
                TRIPLE_COLUMNS,
            )
            derived_table.commit(
                new_facts.select(
                    *TRIPLE_COLUMNS, F.lit(step).alias("round"), "rule_id"
                ),
                step,
            )
        if step == stop_after:
            break
    return derived_table.read()


def propagate_confidence(facts: DataFrame, rules: Rules, output: str) -> DataFrame:
    """Return ``pred, subj, obj, score`` for every derivable triple not in ``facts``.

    Input facts have score 1. A derivation's score is its rule's confidence times the scores of its
    premises, and a triple's score is the maximum over its derivations at any depth. Improved scores
    are propagated again. No factor exceeds 1, so cycles cannot raise a score and the job converges.
    """
    rules = RuleSet.of(rules)
    deriver = IncrementalDeriver(rules)
    score_updates = _init_steps_table(facts, rules, output)
    base_facts = facts.withColumn("score", F.lit(1.0))
    for step in _iter_pending_steps(score_updates):
        with scratch_scope(facts.sparkSession):
            if step == 1:
                known_facts, step_derivations, premise_score = (
                    base_facts,
                    derivations(facts, rules),
                    F.lit(1.0),
                )
            else:
                known_facts = base_facts.unionByName(score_updates.read())
                partner_facts = known_facts.withColumnRenamed("score", "partner_score")
                step_derivations = deriver.of(
                    score_updates.rows_of(step - 1), partner_facts
                )
                premise_score = F.col("score") * F.coalesce("partner_score", F.lit(1.0))
            candidate_scores = store(
                attach_rule_heads(step_derivations, rules, "confidence")
                .groupBy(*TRIPLE_COLUMNS)
                .agg(F.max(F.col("confidence") * premise_score).alias("score"))
            )
            existing_scores = prefilter_by_keys(
                known_facts, candidate_scores, TRIPLE_COLUMNS
            )
            existing_scores = existing_scores.groupBy(*TRIPLE_COLUMNS).agg(
                F.max("score").alias("held")
            )
            improved_scores = candidate_scores.df.join(
                existing_scores, TRIPLE_COLUMNS, "left"
            ).where(
                F.col("held").isNull()
                | (F.col("score") > F.col("held") * _MIN_IMPROVEMENT_FACTOR)
            )
            score_updates.commit(improved_scores.drop("held"), step)
    return (
        score_updates.read().groupBy(*TRIPLE_COLUMNS).agg(F.max("score").alias("score"))
    )


def _init_steps_table(facts: DataFrame, rules: RuleSet, output: str) -> VersionedTable:
    root = Location(facts.sparkSession, output)
    bind_to_inputs(
        root, facts=facts, rules=rules.df.select(*RULE_COLUMNS, "confidence")
    )
    return VersionedTable(root)


def _iter_pending_steps(table: VersionedTable) -> Iterator[int]:
    """Yield the next step number until the last committed step is empty."""
    while (latest_version := table.latest_version()) < 1 or table.rows_of(
        latest_version
    ).n_rows > 0:
        yield max(latest_version, 0) + 1
