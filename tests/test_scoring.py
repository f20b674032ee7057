"""Test rule pruning, application and scoring against worked examples and brute-force results."""

from collections import Counter

import pytest

from hornwork.operators.derivation import (
    apply_rules,
    derivations,
    derivations_through_hubs,
)
from hornwork.operators.encoding import encode_rules
from hornwork.operators.inference import infer_facts
from hornwork.operators.profiling import find_hubs
from hornwork.operators.proving import prove_goals
from hornwork.operators.rules import RuleSet, with_confidence
from hornwork.operators.scoring import (
    measure_rules,
    mine_rules,
    path_weighted_stats,
    score_excluding_hubs,
)
from hornwork.operators.tallying import BitmapCounter
from tests import brute_force
from tests.brute_force import Rule
from tests.comparison import sort_rows, rows
from tests.samples import (
    make_facts_df,
    family_facts,
    family_rules,
    make_df,
    random_facts,
    random_rules,
    make_rules_df,
)

FAMILY_SCORES = {
    100000001: (1, 3),
    100000002: (1, 1),
    100000004: (0, 1),
    100000005: (1, 3),
    200000001: (2, 3),
    200000002: (1, 5),
    300000001: (1, 5),
    300000002: (1, 2),
    400000001: (4, 4),
    400000002: (2, 2),
    500000001: (1, 4),
    600000001: (2, 5),
    600000002: (1, 10),
}


def counts(stats_df):
    return {row.rule_id: (row.support, row.n_predictions) for row in stats_df.collect()}


@pytest.fixture
def family(spark):
    return make_facts_df(spark, family_facts()), make_rules_df(spark, family_rules())


@pytest.mark.parametrize(
    "max_degree, pruned",
    [(100, []), (2, [600000002]), (1, [300000001, 600000001, 600000002])],
)
def test_family_scores(family, max_degree, pruned):
    expected = {
        rule_id: score
        for rule_id, score in FAMILY_SCORES.items()
        if rule_id not in pruned
    }
    assert counts(mine_rules(*family, max_degree)) == expected


def test_family_path_weighted_scores(family):
    multi_path_scores = {300000001: (2, 9), 300000002: (2, 4), 600000001: (4, 9)}
    assert counts(path_weighted_stats(*family)) == FAMILY_SCORES | multi_path_scores


def test_family_inference_prefers_highest_confidence_then_lowest_rule_id(family):
    inferred_df = infer_facts(family[0], with_confidence(mine_rules(*family)))
    best_rule_ids = {tuple(row[:3]): row.rule_id for row in inferred_df.collect()}
    assert (len(best_rule_ids), len(best_rule_ids.keys() - family_facts())) == (37, 24)
    assert best_rule_ids["hasParent", "cid", "ann"] == 500000001
    assert best_rule_ids["knows", "ann", "bob"] == 100000001


def test_rule_is_pruned_only_when_both_atoms_share_a_hub(spark):
    cases = [
        (101, 101, "z", None),
        (101, 100, "z", 10101),
        (100, 100, "z", 10001),
        (101, 101, "w", 1),
    ]
    facts, rules, expected = {("h", "u", "v")}, [], {}
    for rule_type in (3, 4, 5, 6):
        for n_first, n_second, second_join_key, n_predictions in cases:
            rule = Rule(len(rules), rule_type, "h", f"q{len(rules)}", f"r{len(rules)}")
            rules.append(rule)
            first_pairs = [("m", "u"), *[("z", f"a{n}") for n in range(n_first)]]
            second_pairs = [
                ("m", "v"),
                *[(second_join_key, f"b{n}") for n in range(n_second)],
            ]
            atoms = zip(
                [rule.body1, rule.body2],
                brute_force.BODIES[rule_type],
                [first_pairs, second_pairs],
            )
            for pred, variables, pairs in atoms:
                facts |= {
                    (pred, *(pair if variables[0] == "z" else pair[::-1]))
                    for pair in pairs
                }
            if n_predictions:
                expected[rule.rule_id] = (1, n_predictions)
    assert (
        counts(mine_rules(make_facts_df(spark, facts), make_rules_df(spark, rules)))
        == expected
    )


def test_scores_match_brute_force(spark, as_at_scale):
    facts, rules = random_facts(1), random_rules(1)
    expected = brute_force.scores(facts, rules, max_degree=7)
    assert 8 < len(expected) < len(rules)
    stats_df = mine_rules(
        make_facts_df(spark, facts), make_rules_df(spark, rules), max_degree=7
    )
    assert counts(stats_df) == {
        rule_id: score for rule_id, score in expected.items() if score[1]
    }


@pytest.mark.parametrize("rules_per_page", [1000, 40])
def test_counts_do_not_depend_on_paging_or_word_boundaries(spark, rules_per_page):
    facts = {
        (f"{pred}{n}", subj, obj)
        for n in range(20)
        for pred, subj, obj in random_facts(n)
    }
    preds = sorted({pred for pred, _, _ in facts})
    rules = [
        Rule(n, n % 6 + 1, preds[n % 80], preds[n % 7], preds[n % 11])
        for n in range(500)
    ]
    facts_df = make_facts_df(spark, facts)
    rule_set = RuleSet.of(make_rules_df(spark, rules))
    stats_df = BitmapCounter(rule_set, rules_per_page).count_hits(
        derivations(facts_df, rule_set), support=facts_df
    )
    assert counts(stats_df) == brute_force.scores(facts, rules, max_degree=len(facts))


def test_scores_excluding_hubs_match_brute_force(spark, as_at_scale):
    facts, rules = random_facts(1), random_rules(1)
    expected = {}
    for rule in rules:
        if brute_force.is_pruned(facts, rule, max_degree=7):
            predictions = {
                d.triple for d in brute_force.derivations(facts, rule) if d.via != "hub"
            }
            expected[rule.rule_id] = (len(predictions & facts), len(predictions))
    stats_df = score_excluding_hubs(
        make_facts_df(spark, facts), make_rules_df(spark, rules), max_degree=7
    )
    assert counts(stats_df) == expected


def test_splitting_groups_does_not_drop_or_duplicate_derivations(spark):
    facts, rules = random_facts(2), random_rules(2)
    derived_df = apply_rules(
        make_facts_df(spark, facts), make_rules_df(spark, rules), max_group_size=2
    )
    assert rows(derived_df) == sort_rows(
        (rule.rule_id, *derivation.triple, derivation.via)
        for rule in rules
        for derivation in brute_force.derivations(facts, rule)
    )


def test_inference_matches_brute_force(spark, as_at_scale):
    facts, rules = random_facts(3), random_rules(3)
    best_rules = brute_force.best_rules(facts, rules)
    inferred_df = infer_facts(make_facts_df(spark, facts), make_rules_df(spark, rules))
    assert rows(inferred_df) == sorted(
        (*t, rule.confidence, rule.rule_id) for t, rule in best_rules.items()
    )


def test_proofs_match_brute_force(spark, as_at_scale):
    facts = random_facts(4)
    rules = random_rules(4)
    goals = random_facts(5)
    expected = Counter(
        (rule.rule_id, *derivation.triple)
        for rule in rules
        for derivation in brute_force.derivations(facts, rule)
        if derivation.triple in goals
    )
    proofs_df = prove_goals(
        make_facts_df(spark, goals),
        make_facts_df(spark, facts),
        make_rules_df(spark, rules),
    )
    assert rows(proofs_df) == sorted((*goal, n) for goal, n in expected.items())


def test_large_rule_set_scores_match_brute_force(spark):
    facts = random_facts(6)
    base_rules = random_rules(6)
    unmatched_rules = [
        Rule(1000 + n, n % 4 + 3, "p", "q", f"unused{n}") for n in range(5100)
    ]
    rule_set = RuleSet.of(make_rules_df(spark, [*base_rules, *unmatched_rules]))
    relevant_df = rule_set.relevant(
        make_facts_df(spark, [*facts, ("unnamed", "a", "b")])
    )
    assert rows(relevant_df) == sorted(facts)
    expected = brute_force.scores(facts, base_rules, max_degree=10**6)
    assert counts(measure_rules(relevant_df, rule_set)) == {
        n: c for n, c in expected.items() if c[1]
    }


def test_returns_all_derivations_through_large_hub(spark):
    citizens_df = spark.range(100_000).selectExpr(
        "'citizenOf'", "concat('person', id)", "'big'"
    )
    other_facts = [("speaks", "big", "l1"), ("speaks", "big", "l2")]
    other_facts += [("citizenOf", "someone", "small"), ("speaks", "small", "l3")]
    facts_df = make_facts_df(spark, other_facts).union(citizens_df)
    rules_df = make_rules_df(spark, [Rule(1, 4, "understands", "citizenOf", "speaks")])
    derived_df = derivations_through_hubs(facts_df, rules_df, find_hubs(facts_df))
    assert rows(derived_df.groupBy("via", "obj").count()) == [
        ("big", "l1", 100_000),
        ("big", "l2", 100_000),
    ]


def test_encode_rules_error_reports_unknown_predicate(spark):
    predicates_df = make_df(spark, [("p", 1)], "pred string, pred_id int")
    with pytest.raises(Exception, match="unlisted predicate mystery"):
        encode_rules(
            make_rules_df(spark, [Rule(1, 1, "p", "mystery")]), predicates_df
        ).collect()
