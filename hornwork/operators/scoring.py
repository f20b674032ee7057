"""Score rules against facts.

A rule's ``n_predictions`` counts the distinct pairs that satisfy its body, and its ``support``
counts those for which the head is a fact. Missing facts count against the rule (closed-world
assumption). Rules with no predictions are omitted, and no threshold is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hornwork.operators.body_join import BodyJoin
from hornwork.operators.codes import compact_facts
from hornwork.operators.derivation import (
    BODY_PAIR_KEY,
    body_pairs,
    derivations,
    plan_body_join,
    two_atom_derivations,
)
from hornwork.operators.profiling import find_hubs, predicate_sizes
from hornwork.operators.pruning import flag_pruned_rules, join_body_atoms, prune_rules
from hornwork.operators.rules import (
    COUNT_COLUMNS,
    HEAD_PREDICATE,
    RULE_COLUMNS,
    RULE_PREDICATES,
    Rules,
    RuleSet,
    is_tautology,
    with_confidence,
)
from hornwork.operators.tallying import BitmapCounter, run_scaled_counts
from hornwork.plans.concurrency import run_concurrently
from hornwork.plans.joins import find_hot_keys
from hornwork.plans.ordering import first_rows
from hornwork.plans.scratch import materialize, measure_table, store
from hornwork.settings import MAX_DEGREE, MIN_CONFIDENCE, MIN_SUPPORT


def get_unpruned_rules(
    facts: DataFrame, rules: DataFrame, max_degree: int = MAX_DEGREE
) -> RuleSet:
    """Return the rules that pass hub pruning and are safe to evaluate on these facts."""
    return RuleSet.of(
        prune_rules(rules, materialize(find_hubs(facts, max_degree, stored=True)))
    )


def mine_rules(
    facts: DataFrame, rules: DataFrame, max_degree: int = MAX_DEGREE
) -> DataFrame:
    """Prune candidate rules of any mix of types, and score the rest in one pass."""
    facts = compact_facts(facts)
    return measure_rules(facts, get_unpruned_rules(facts, rules, max_degree))


def measure_rules(
    facts: DataFrame,
    rules: Rules,
    join: BodyJoin | None = None,
    n_facts: int | None = None,
) -> DataFrame:
    """Compute ``support`` and ``n_predictions`` for each rule with predictions, without pruning.

    Pass the body ``join`` and ``n_facts`` if they are already known.
    """
    rules = RuleSet.of(rules)
    counter, derived = run_concurrently(
        facts.sparkSession,
        lambda: BitmapCounter(rules),
        lambda: derivations(facts, rules, join=join),
    )
    return run_scaled_counts(
        counter.count_hits(derived, support=facts), facts, n_triples=n_facts
    )


def measure_all_rules(facts: DataFrame, rules: Rules) -> DataFrame:
    """Like :func:`measure_rules`, but keep rules without predictions, with counts of 0."""
    rules = RuleSet.of(rules)
    relevant_facts = measure_table(rules.relevant(facts))
    facts = compact_facts(relevant_facts.df, relevant_facts)
    stats = measure_rules(
        facts, rules, plan_body_join(facts, rules), relevant_facts.n_rows
    )
    stats = stats.select("rule_id", *COUNT_COLUMNS)
    return (
        rules.df.select(*RULE_COLUMNS)
        .join(stats, "rule_id", "left")
        .fillna(0, COUNT_COLUMNS)
    )


def path_weighted_stats(facts: DataFrame, rules: Rules) -> DataFrame:
    """Like :func:`measure_rules`, but weight each pair by its number of derivations in both counts."""
    rules = RuleSet.of(rules)
    derived = derivations(facts, rules)
    pair_key = ["subj", "obj"]
    # Pre-aggregating a pair's derivations costs an extra shuffle, which only pays off for hot keys.
    hot_keys = find_hot_keys(derived, pair_key)
    non_skewed_paths = derived.join(hot_keys, pair_key, "left_anti").selectExpr(
        *BODY_PAIR_KEY, "1L AS n_derivations"
    )
    paths = non_skewed_paths.unionByName(
        body_pairs(derived.join(hot_keys, pair_key, "left_semi"))
    )
    # A pair linked by several head predicates joins to several rows, but must be counted only once.
    row_number = F.row_number().over(Window.partitionBy(*pair_key).orderBy("pred"))
    head_facts = rules.relevant(facts, HEAD_PREDICATE).withColumn(
        "is_repeat", row_number > 1
    )
    deduplicated_count = F.when(F.col("is_repeat"), 0).otherwise(F.col("n_derivations"))
    counts_by_head = materialize(
        paths.join(head_facts, pair_key, "left")
        .groupBy("body_id", F.col("pred").alias("head"))
        .agg(
            F.sum("n_derivations").alias("support"),
            F.sum(deduplicated_count).alias("n_paths"),
        )
    )
    totals = counts_by_head.groupBy("body_id").agg(
        F.sum("n_paths").alias("n_predictions")
    )
    stats = rules.df.select("body_id", *RULE_COLUMNS).join(totals, "body_id")
    stats = stats.join(counts_by_head, ["body_id", "head"], "left").fillna(0, "support")
    return stats.select(*RULE_COLUMNS, *COUNT_COLUMNS)


def compute_rule_stats(labelled_predictions: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate labelled predictions into per-rule counts and join them to the rules."""
    counts = labelled_predictions.groupBy("rule_id").agg(
        F.count_if("known").alias("support"), F.count("*").alias("n_predictions")
    )
    return rules.select(*RULE_COLUMNS).join(counts, "rule_id")


def filter_reliable_rules(
    stats: DataFrame,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add ``confidence`` and keep the rules that meet the support and confidence thresholds."""
    return with_confidence(stats).where(
        (F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)
    )


def partial_completeness_scores(facts: DataFrame, rules: Rules) -> DataFrame:
    """Score rules assuming facts are complete only for subjects that have a value for the head.

    Adds ``n_judged`` (the number of predictions about such subjects), ``judged_confidence`` and
    ``head_coverage`` to the standard counts.
    """
    rules = RuleSet.of(rules)
    return (
        BitmapCounter(rules)
        .count_judged(derivations(facts, rules), facts)
        .join(predicate_sizes(facts).withColumnRenamed("pred", "head"), "head", "left")
        .withColumn("judged_confidence", F.try_divide("support", "n_judged"))
        .withColumn("head_coverage", F.col("support") / F.col("n_facts"))
        .drop("n_facts")
    )


def score_excluding_hubs(
    facts: DataFrame, rules: DataFrame, max_degree: int = MAX_DEGREE
) -> DataFrame:
    """Score the rules that pruning would drop, excluding only their ``n_skipped`` shared hubs."""
    hubs = materialize(find_hubs(facts, max_degree, stored=True))
    pruned_rules = RuleSet.of(flag_pruned_rules(rules, hubs).where("pruned"))
    shared_hubs = store(join_body_atoms(hubs, pruned_rules).select("body_id", "via"))
    derived = two_atom_derivations(facts, pruned_rules, skipping=shared_hubs)
    stats = run_scaled_counts(
        BitmapCounter(pruned_rules).count_hits(derived, support=facts), facts
    )
    return (
        pruned_rules.df.select(*RULE_COLUMNS, F.col("n_shared_hubs").alias("n_skipped"))
        .join(stats.select("rule_id", *COUNT_COLUMNS), "rule_id", "left")
        .fillna(0, COUNT_COLUMNS)
    )


def drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop tautologies and deduplicate the remaining rules, keeping the lowest ``rule_id``."""
    return (
        rules.where(~is_tautology())
        .groupBy("rule_type", *RULE_PREDICATES)
        .agg(F.min("rule_id").alias("rule_id"))
    )


def top_rules_per_head(
    stats: DataFrame, count: int = 5, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return each head's ``count`` most confident rules that meet ``min_support``, with ``rank``."""
    supported_rules = with_confidence(stats).where(F.col("support") >= min_support)
    sort_order = [F.desc("confidence"), F.desc("support"), "rule_id"]
    return first_rows(supported_rules, ["head"], sort_order, count)
