"""Tests for partial completeness scores.

Predictions are evaluated against their subject's facts in the same shuffle that deduplicates them.
"""

import pytest

from hornwork.operators.scoring import partial_completeness_scores
from hornwork.operators.tallying import BitmapCounter
from tests import brute_force
from tests.brute_force import Rule
from tests.comparison import rows
from tests.samples import make_facts_df, random_facts, random_rules, make_rules_df
from tests.spying import capture_first_call


def assert_matches_brute_force(spark, facts, rules):
    known_pred_subjects = {fact[:2] for fact in facts}
    expected = []
    for rule in rules:
        if predictions := {
            derivation.triple for derivation in brute_force.derivations(facts, rule)
        }:
            n_judged = sum(triple[:2] in known_pred_subjects for triple in predictions)
            expected.append(
                (rule.rule_id, len(predictions & facts), len(predictions), n_judged)
            )
    scores = partial_completeness_scores(
        make_facts_df(spark, facts), make_rules_df(spark, rules)
    )
    counts = scores.select("rule_id", "support", "n_predictions", "n_judged")
    assert rows(counts) == sorted(expected)


def test_counts_combine_skewed_and_non_skewed_subjects(spark, as_at_scale):
    assert_matches_brute_force(spark, random_facts(7, n_entities=60), random_rules(7))


def test_heads_and_bodies_can_span_multiple_bitmap_words(spark):
    facts = {
        (f"{pred}{n}", subj, obj)
        for n in range(20)
        for pred, subj, obj in random_facts(n)
    }
    preds = sorted({pred for pred, _, _ in facts})
    rules = [
        Rule(n, n % 6 + 1, preds[n % 80], preds[n % 7], preds[n % 11])
        for n in range(200)
    ]
    assert_matches_brute_force(spark, facts, rules)


def test_only_skewed_subjects_are_pre_aggregated_by_pair(spark, as_at_scale):
    facts = [("q", subj, f"o{n}") for n in range(50) for subj in ("hub", f"s{n}")]
    facts_df = make_facts_df(spark, facts)
    rules_df = make_rules_df(spark, [Rule(1, 1, "p", "q")])
    by_pair = capture_first_call(
        BitmapCounter,
        "pair_sets",
        lambda: partial_completeness_scores(facts_df, rules_df),
    )[1]
    assert rows(by_pair.groupBy("subj").count()) == [("hub", 50)]
