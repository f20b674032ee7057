"""Data curation checks that find missing, suspect and critical facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hornwork.functions.shapes import premise
from hornwork.operators.derivation import (
    derivations,
    distinct_predictions,
    only_new,
    attach_rule_heads,
)
from hornwork.operators.facts import TRIPLE_COLUMNS
from hornwork.operators.inference import infer_facts
from hornwork.operators.profiling import single_valued_predicates
from hornwork.operators.rules import (
    BODY_COLUMNS,
    HEAD_PREDICATE,
    Rules,
    RuleSet,
    as_rules_df,
)
from hornwork.plans.joins import balanced_join
from hornwork.plans.ordering import first_rows
from hornwork.plans.scratch import materialize, store
from hornwork.settings import TRUSTED_CONFIDENCE

_SUBJECT_KEY = ["pred", "subj"]


def find_counterexamples(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return new predictions whose subject already has other values for the predicate.

    ``n_known`` counts the existing values, and ``known_obj`` is the smallest of them.
    """
    rules = RuleSet.of(rules)
    new_predictions = store(
        only_new(distinct_predictions(facts, rules), facts).drop("n_derivations")
    )
    known_values = (
        rules.relevant(facts, HEAD_PREDICATE)
        .groupBy(*_SUBJECT_KEY)
        .agg(F.count("*").alias("n_known"), F.min("obj").alias("known_obj"))
    )
    return balanced_join(known_values, new_predictions, _SUBJECT_KEY).select(
        "rule_id", *TRIPLE_COLUMNS, "n_known", "known_obj"
    )


def impute_missing_values(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return the highest-confidence ``obj`` for each subject missing a single-valued predicate.

    ``n_rivals`` counts the other predicted objects; ``rival_confidence`` is their highest confidence.
    """
    rules = _filter_single_valued_rules(facts, rules)
    # Confidences come from rules, so a subject has few distinct ones regardless of its object count.
    confidence_levels = (
        infer_facts(facts, rules)
        .groupBy(*_SUBJECT_KEY, "confidence")
        .agg(F.count("*").alias("n_objects"), F.min("obj").alias("obj"))
        .join(
            rules.relevant(facts, HEAD_PREDICATE).select(*_SUBJECT_KEY).distinct(),
            _SUBJECT_KEY,
            "left_anti",
        )
    )
    rank_window = Window.partitionBy(*_SUBJECT_KEY).orderBy(F.desc("confidence"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tied_confidence = F.when(F.col("n_objects") > 1, F.col("confidence"))
    return (
        confidence_levels.select(
            *TRIPLE_COLUMNS,
            "confidence",
            (F.sum("n_objects").over(full_window) - 1).alias("n_rivals"),
            tied_confidence.otherwise(F.lead("confidence").over(rank_window)).alias(
                "rival_confidence"
            ),
            F.row_number().over(rank_window).alias("level"),
        )
        .where(F.col("level") == 1)
        .drop("level")
    )


def find_suspect_facts(
    facts: DataFrame, rules: Rules, min_confidence: float = TRUSTED_CONFIDENCE
) -> DataFrame:
    """Return facts of single-valued predicates that no rule predicts and a trusted rule contradicts.

    Adds ``proposed_obj``, ``confidence`` and ``rule_id`` from the highest-confidence conflicting
    prediction.
    """
    rules = _filter_single_valued_rules(facts, rules)
    head_facts = rules.relevant(facts, HEAD_PREDICATE)
    inferred = materialize(infer_facts(facts, rules))
    trusted_predictions = only_new(
        inferred.where(F.col("confidence") >= min_confidence), head_facts
    )
    top_predictions = first_rows(
        trusted_predictions, _SUBJECT_KEY, [F.desc("confidence"), "rule_id", "obj"], 1
    )
    proposals = store(top_predictions.withColumnRenamed("obj", "proposed_obj"))
    return (
        balanced_join(head_facts, proposals, _SUBJECT_KEY)
        .join(inferred, TRIPLE_COLUMNS, "left_anti")
        .select(*TRIPLE_COLUMNS, "proposed_obj", "confidence", "rule_id")
    )


def find_critical_facts(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return the facts used to derive new triples, with ``n_supported`` and ``n_dependent`` counts.

    A triple depends on a fact if every one of its derivations uses that fact.
    """
    rules = RuleSet.of(rules)
    derived = materialize(
        attach_rule_heads(derivations(facts, rules), rules, *BODY_COLUMNS)
    )
    derivation_counts = store(
        only_new(
            derived.groupBy(*TRIPLE_COLUMNS).agg(F.count("*").alias("n_total")), facts
        )
    )

    premises = F.array(premise(1), F.when(premise(2) != premise(1), premise(2)))
    premise_counts = (
        balanced_join(derived, derivation_counts, TRIPLE_COLUMNS)
        .select(
            F.struct(*TRIPLE_COLUMNS).alias("triple"), "n_total", F.inline(premises)
        )
        .where(F.col("pred").isNotNull())
        .groupBy("triple", "n_total", *TRIPLE_COLUMNS)
        .count()
    )
    return premise_counts.groupBy(*TRIPLE_COLUMNS).agg(
        F.count("*").alias("n_supported"),
        F.count_if(F.col("count") == F.col("n_total")).alias("n_dependent"),
    )


def _filter_single_valued_rules(facts: DataFrame, rules: Rules) -> RuleSet:
    heads = single_valued_predicates(facts).toDF("head")
    return RuleSet.of(as_rules_df(rules).join(heads, "head", "left_semi"))
