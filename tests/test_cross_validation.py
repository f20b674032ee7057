"""Tests that cross-validation matches mining each fold's training facts independently."""

from itertools import groupby

import pytest

from hornwork.operators.cross_validation import CrossValidation
from tests import brute_force, samples
from tests.comparison import rows
from tests.samples import make_facts_df, make_rules_df

N_FOLDS, MAX_DEGREE = 3, 6
FACTS = samples.random_facts(7, size=260, n_entities=12) | {("rare", "a", "b")}
RULES = [*samples.random_rules(7), brute_force.Rule(300, 1, "unused", "p")]


def held_out_facts(fold: int) -> set:
    by_predicate = groupby(sorted(FACTS), key=lambda fact: fact[0])
    return {fact for _, group in by_predicate for fact in list(group)[fold::N_FOLDS]}


@pytest.fixture(scope="module")
def validation(spark):
    input_dfs = make_facts_df(spark, FACTS), make_rules_df(spark, RULES)
    return CrossValidation(*input_dfs, N_FOLDS, MAX_DEGREE)


@pytest.fixture(scope="module")
def scores():
    training_sets = (FACTS - held_out_facts(fold) for fold in range(N_FOLDS))
    return [brute_force.scores(facts, RULES, MAX_DEGREE) for facts in training_sets]


def test_rules_are_pruned_and_scored_on_each_training_set(validation, scores):
    assert len({frozenset(by_rule) for by_rule in scores}) > 1
    expected = [
        (fold, n, *by_rule[n])
        for fold, by_rule in enumerate(scores)
        for n in by_rule
        if by_rule[n][1]
    ]
    actual = rows(
        validation.rule_scores(), "fold", "rule_id", "support", "n_predictions"
    )
    assert actual == sorted(expected)


@pytest.mark.parametrize("min_support, min_confidence", [(0, 0.0), (5, 0.25)])
def test_recovery_counts_facts_inferred_by_accepted_rules(
    validation, scores, min_support, min_confidence
):
    expected = []
    for fold, by_rule in enumerate(scores):
        held_out = held_out_facts(fold)
        accepted_ids = {
            n
            for n in by_rule
            if by_rule[n][0] >= max(min_support, min_confidence * by_rule[n][1])
        }
        accepted_rules = [rule for rule in RULES if rule.rule_id in accepted_ids]
        inferred = set(brute_force.best_rules(FACTS - held_out, accepted_rules)) - (
            FACTS - held_out
        )
        for pred in {fact[0] for fact in FACTS}:
            sizes = [
                sum(fact[0] == pred for fact in subset)
                for subset in (held_out, inferred, held_out & inferred)
            ]
            ratios = [sizes[2] / size if size else None for size in sizes[:2]]
            expected.append((pred, fold, *sizes, *ratios))
    assert any(row[4] for row in expected)
    assert rows(validation.recovery(min_support, min_confidence)) == sorted(expected)
