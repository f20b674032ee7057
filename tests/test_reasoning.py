"""Test rule discovery and multi-step reasoning on small graphs against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count, product

import pytest

from hornwork.jobs.chaining import forward_chain, propagate_confidence
from hornwork.jobs.expansion import ExpandingKnowledgeBase
from hornwork.operators import traits
from hornwork.operators.compression import compress_facts
from hornwork.operators.triangles import discover_two_atom_rules
from hornwork.queries import reasoning
from hornwork.sources.files import Location
from tests import brute_force
from tests.brute_force import Rule
from tests.comparison import rows, shared_facts, load_shared_rules
from tests.samples import (
    PREDICATES,
    make_facts_df,
    random_facts,
    random_rules,
    make_rules_df,
)


def test_discovered_rule_scores_match_brute_force(spark, as_at_scale):
    facts = random_facts(6)
    rule_specs = product((3, 4, 5, 6), PREDICATES, PREDICATES, PREDICATES)
    rules = [Rule(rule_id, *spec) for rule_id, spec in enumerate(rule_specs)]
    scores = brute_force.scores(facts, rules, max_degree=8)
    expected = [
        (*rules[rule_id][1:5], *score)
        for rule_id, score in scores.items()
        if score[0] >= 2
    ]
    assert 0 < len(expected) < len(scores) < len(rules)
    result_df = discover_two_atom_rules(
        make_facts_df(spark, facts), min_support=2, max_degree=8
    )
    assert rows(result_df) == sorted(expected)


@pytest.mark.parametrize("crowded_above", [100, 6])
def test_rules_with_constants_count_high_degree_subjects(spark, crowded_above):
    facts = random_facts(7, size=260, n_entities=20)
    subjects_by_trait = defaultdict(set)
    for pred, subj, obj in facts:
        subjects_by_trait[pred, obj].add(subj)
    expected = [
        (*head, *body, support, len(subjects_by_trait[body]))
        for head, body in product(subjects_by_trait, repeat=2)
        if head[0] != body[0]
        and (support := len(subjects_by_trait[head] & subjects_by_trait[body]))
        >= max(3, len(subjects_by_trait[body]) / 2)
    ]
    result_df = traits.discover_rules_with_constants(
        make_facts_df(spark, facts), 3, 0.5, crowded_above
    )
    assert expected and rows(result_df) == sorted(expected)


def test_similar_entities_match_pairwise_comparison(spark, as_at_scale):
    facts = random_facts(8, size=300, n_entities=14)
    trait_counts = Counter((pred, obj) for pred, _, obj in facts)
    traits_by_subject = defaultdict(set)
    for pred, subj, obj in facts:
        if trait_counts[pred, obj] <= 6:
            traits_by_subject[subj].add((pred, obj))
    expected = [
        (a, b, n_shared, n_shared / len(traits_by_subject[a] | traits_by_subject[b]))
        for a, b in combinations(sorted(traits_by_subject), 2)
        if (n_shared := len(traits_by_subject[a] & traits_by_subject[b])) >= 3
    ]
    result_df = traits.find_similar_entities(make_facts_df(spark, facts), max_degree=6)
    assert expected and rows(result_df) == expected


def test_forward_chaining_resumes_and_reaches_the_fixpoint(spark, tmp_path):
    facts = random_facts(9, size=25)
    rules = random_rules(9, size=6)
    known_facts, expected = set(facts), []
    for step in count(1):
        best_rules = brute_force.best_rules(known_facts, rules)
        new_facts = {
            triple: rule
            for triple, rule in best_rules.items()
            if triple not in known_facts
        }
        if not new_facts:
            break
        expected += [
            (*triple, step, rule.rule_id) for triple, rule in new_facts.items()
        ]
        known_facts |= new_facts.keys()
    assert step > 3

    inputs = make_facts_df(spark, facts), make_rules_df(spark, rules), str(tmp_path)
    assert rows(forward_chain(*inputs, stop_after=2)) == sorted(
        e for e in expected if e[3] <= 2
    )
    assert rows(forward_chain(*inputs)) == sorted(expected)


def test_propagation_prefers_longer_chain_with_higher_confidence(spark, tmp_path):
    rules = [
        Rule(1, 1, "goal", "given", None, 5),
        Rule(2, 1, "step", "given", None, 9),
        Rule(3, 1, "goal", "step", None, 9),
        Rule(4, 2, "goal", "goal", None, 10),
        Rule(5, 3, "twice", "goal", "goal", 8),
    ]
    facts_df = make_facts_df(spark, [("given", "a", "b")])
    scored_df = propagate_confidence(
        facts_df, make_rules_df(spark, rules), str(tmp_path)
    )
    assert {tuple(row[:3]): row.score for row in scored_df.collect()} == pytest.approx(
        {
            ("step", "a", "b"): 0.9,
            ("goal", "a", "b"): 0.81,
            ("goal", "b", "a"): 0.81,
            ("twice", "a", "a"): 0.8 * 0.81**2,
            ("twice", "b", "b"): 0.8 * 0.81**2,
        }
    )


def assert_maximal_compression(flagged_rows, facts, rules):
    premise_sets = defaultdict(list)
    for rule in rules:
        for triple, _, premises in brute_force.derivations(facts, rule):
            if triple in facts and triple not in premises:
                premise_sets[triple].append(set(premises))
    assert sorted(tuple(row[:3]) for row in flagged_rows) == sorted(facts)
    assert {
        tuple(row[:3]) for row in flagged_rows if row.derivable
    } == premise_sets.keys()

    dropped = {tuple(row[:3]) for row in flagged_rows if not row.kept}
    valid_proofs = {
        fact: [p for p in proofs if not p & dropped]
        for fact, proofs in premise_sets.items()
    }
    assert dropped and all(valid_proofs.get(fact) for fact in dropped)
    required = set().union(*[set.intersection(*valid_proofs[fact]) for fact in dropped])
    assert all(
        fact in dropped or fact in required
        for fact in valid_proofs
        if valid_proofs[fact]
    )


@pytest.mark.parametrize("seed", [10, 11])
def test_dense_graph_compression_is_lossless_and_maximal(spark, seed):
    facts = random_facts(seed, n_entities=12)
    rules = random_rules(seed)
    flagged_df = compress_facts(
        make_facts_df(spark, facts), make_rules_df(spark, rules)
    )
    assert_maximal_compression(flagged_df.collect(), facts, rules)


def test_shared_graph_compression_is_lossless_and_maximal(spark, data_dir):
    confident_rules = [
        rule for rule in load_shared_rules(data_dir) if rule.confidence >= 0.8
    ]
    flagged_rows = reasoning.compress_facts_by_rules(spark, data_dir).collect()
    assert_maximal_compression(flagged_rows, shared_facts(data_dir), confident_rules)


def test_expansion_resumes_and_raises_second_rule_above_thresholds(spark, tmp_path):
    pairs = [(f"s{n}", "o") for n in range(4)]
    pairs_by_pred = {"a": pairs, "b": pairs[:3], "c": [*pairs[2:], ("t1", "o")]}
    facts_df = make_facts_df(
        spark,
        [
            (pred, *pair)
            for pred, pred_pairs in pairs_by_pred.items()
            for pair in pred_pairs
        ],
    )
    rules_df = make_rules_df(spark, [Rule(1, 1, "b", "a"), Rule(2, 1, "b", "c")])

    for n_rounds in (1, 2, 2):
        knowledge_base = ExpandingKnowledgeBase(Location(spark, str(tmp_path)))
        knowledge_base.expand(
            facts_df, rules_df, n_rounds, min_support=2, min_confidence=0.6
        )
    history = rows(
        knowledge_base.history(), "round", "rule_id", "support", "n_facts_after"
    )
    assert history == [(1, 1, 3, 11), (2, 1, 4, 12), (2, 2, 2, 12)]
    inferred_df = knowledge_base.facts.read().where("rule_id IS NOT NULL")
    assert rows(inferred_df) == [("b", "s3", "o", 0.75, 1), ("b", "t1", "o", 2 / 3, 2)]
