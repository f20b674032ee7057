"""Single-step inference using scored rules, which have a ``confidence`` column.

Rules are not pruned here, and predictions are not used as input to other rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornwork.functions.shapes import opposite_side, premise
from hornwork.functions.text import join_with_spaces
from hornwork.operators.derivation import (
    BODY_PAIR_KEY,
    derivations,
    only_new,
    attach_rule_heads,
)
from hornwork.operators.facts import TRIPLE_COLUMNS, to_edges
from hornwork.operators.rules import (
    BODY_COLUMNS,
    RULE_PREDICATES,
    Rules,
    RuleSet,
    as_rules_df,
)
from hornwork.plans.joins import balanced_join, prefilter_by_keys
from hornwork.plans.ordering import first_rows
from hornwork.plans.scratch import store


def infer_facts(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return each predicted triple with its best rule: ``pred, subj, obj, confidence, rule_id``.

    Existing facts are included. Confidence ties are broken by the lowest rule id.
    """
    rules = RuleSet.of(rules)
    return select_best_rules(derivations(facts, rules), rules)


def infer_new_facts(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return the inferred triples that are not already in ``facts``."""
    return only_new(infer_facts(facts, rules), facts)


def select_best_rules(derived: DataFrame, rules: RuleSet) -> DataFrame:
    """Reduce derivations to one row per predicted triple, with ``confidence`` and ``rule_id``."""
    # min() over an integer priority uses a hash aggregate; over a struct it would need a sort.
    best_priorities = (
        attach_rule_heads(derived, rules, "priority")
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.min("priority").alias("priority"))
    )
    return lookup_rule_by_priority(best_priorities, rules, "confidence", "rule_id")


def lookup_rule_by_priority(df: DataFrame, rules: RuleSet, *columns: str) -> DataFrame:
    """Replace ``priority`` with the given columns of the rule matching ``pred, priority``."""
    join_keys = ["pred", "priority"]
    joined = balanced_join(df, rules.select(*join_keys, *columns), join_keys, "left")
    return joined.select(*df.drop("priority").columns, *columns)


def combine_evidence(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return each new triple with ``n_rules``, ``best_confidence`` and noisy-or score ``combined``.

    Rules with the same type and predicates are deduplicated, keeping the highest confidence.
    """
    distinct_rules = RuleSet.of(
        as_rules_df(rules)
        .groupBy("rule_type", *RULE_PREDICATES)
        .agg(F.min("rule_id").alias("rule_id"), F.max("confidence").alias("confidence"))
    )
    pairs = derivations(facts, distinct_rules).select(*BODY_PAIR_KEY).distinct()
    max_confidence = F.max("confidence")
    noisy_or = 1 - F.product(1 - F.col("confidence"))
    evidence = (
        attach_rule_heads(pairs, distinct_rules, "confidence")
        .groupBy(*TRIPLE_COLUMNS)
        .agg(
            F.count("*").alias("n_rules"),
            max_confidence.alias("best_confidence"),
            F.when(F.count("*") == 1, max_confidence)
            .otherwise(noisy_or)
            .alias("combined"),
        )
    )
    return only_new(evidence, facts)


def explain_new_facts(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return each new triple with its best rule and the premises of that rule's first derivation."""
    rules = RuleSet.of(rules)
    pairs = (
        derivations(facts, rules)
        .groupBy(*BODY_PAIR_KEY)
        .agg(F.count("*").alias("n_derivations"), F.min("via").alias("via"))
    )
    best_derivations = (
        attach_rule_heads(pairs, rules, "priority")
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.min(F.struct("priority", "n_derivations", "via")).alias("best"))
        .select(*TRIPLE_COLUMNS, "best.*")
    )

    def format_fact(fact: Column) -> Column:
        return F.when(
            fact.isNotNull(),
            join_with_spaces(*[fact[field] for field in TRIPLE_COLUMNS]),
        )

    return lookup_rule_by_priority(
        only_new(best_derivations, facts), rules, "rule_id", *BODY_COLUMNS
    ).select(
        *TRIPLE_COLUMNS,
        "rule_id",
        "n_derivations",
        "via",
        format_fact(premise(1)).alias("premise1"),
        format_fact(premise(2)).alias("premise2"),
    )


def answer_questions(
    inferred: DataFrame, questions: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` answers per question: ``question_id, rank, answer, confidence``.

    A question is ``question_id, pred, entity, wanted``, where ``wanted`` is the side to predict.
    Duplicate questions are evaluated only once.
    """
    join_keys = ["pred", "entity", "wanted"]
    distinct_questions = store(questions.select(*join_keys).distinct())
    candidates = to_edges(inferred).withColumn("wanted", opposite_side(F.col("side")))
    candidates = prefilter_by_keys(candidates, distinct_questions, join_keys).select(
        *join_keys, F.col("other").alias("answer"), "confidence"
    )
    answers = store(
        first_rows(candidates, join_keys, [F.desc("confidence"), "answer"], count)
    )
    return balanced_join(questions, answers, join_keys).select(
        "question_id", "rank", "answer", "confidence"
    )
