"""Test that scoring avoids shuffling unnecessary rows and keeps its counts exact."""

import pytest
from pyspark.sql import functions as F

from hornwork.operators import body_join, scoring
from hornwork.operators.derivation import derivations
from hornwork.operators.profiling import ENTITY_POSITION_KEY
from hornwork.operators.rules import RuleSet
from hornwork.settings import MAX_BROADCAST_BYTES_KEY
from tests import brute_force, samples
from tests.brute_force import Rule
from tests.comparison import rows
from tests.samples import make_facts_df, make_rules_df
from tests.spying import capture_calls


@pytest.fixture
def few_broadcasts(spark):
    """Lower the broadcast threshold so that a few rules fit but a few hundred facts do not."""
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, "5000")
    yield
    spark.conf.unset(MAX_BROADCAST_BYTES_KEY)


def test_only_paths_of_skewed_pairs_are_aggregated_before_join(spark, as_at_scale):
    facts = samples.random_facts(1, size=60) | {("p", "x", "y"), ("r", "x", "y")}
    facts |= {("q", "x", f"z{n}") for n in range(40)} | {
        ("r", f"z{n}", "y") for n in range(40)
    }
    rules = [Rule(1, 4, "p", "q", "r"), Rule(2, 4, "r", "q", "r")]
    expected = []
    for rule in rules:
        paths = [
            derivation.triple for derivation in brute_force.derivations(facts, rule)
        ]
        expected.append(
            (rule.rule_id, sum(triple in facts for triple in paths), len(paths))
        )

    def check_scores():
        stats_df = scoring.path_weighted_stats(
            make_facts_df(spark, facts), make_rules_df(spark, rules)
        )
        assert rows(stats_df.select("rule_id", "support", "n_predictions")) == expected

    [(skewed_paths_df,)] = capture_calls(scoring, "body_pairs", check_scores)
    assert rows(skewed_paths_df.groupBy("subj", "obj").count()) == [("x", "y", 40)]


def test_degrees_are_counted_only_for_candidate_hubs(spark, few_broadcasts):
    degrees = {"hub": 101, "almost": 100} | {f"z{n}": 1 for n in range(2000)}
    facts = [
        ("q", via, f"{via}-{n}")
        for via, degree in degrees.items()
        for n in range(degree)
    ]
    facts_df = make_facts_df(spark, facts)
    rules_df = make_rules_df(spark, [Rule(1, 3, "p", "q", "q")])

    def check_scores():
        stats_df = scoring.score_excluding_hubs(facts_df, rules_df)
        assert rows(stats_df.select("n_skipped", "n_predictions")) == [
            (1, 100 * 100 + 2000)
        ]

    group_by_calls = capture_calls(type(facts_df), "groupBy", check_scores)
    [candidate_edges_df] = [
        df for df, *key in group_by_calls if list(map(str, key)) == ENTITY_POSITION_KEY
    ]
    assert candidate_edges_df.count() < len(facts) / 5


@pytest.mark.parametrize("n_paths, n_tasks", [(300, 6), (900, 18)])
def test_join_partition_count_scales_with_fact_count(
    spark, few_broadcasts, monkeypatch, n_paths, n_tasks
):
    monkeypatch.setattr(body_join, "_ROWS_PER_TASK", 100, raising=False)
    facts = [(pred, f"z{n}", f"{pred}{n}") for pred in "qr" for n in range(n_paths)]
    rule_set = RuleSet.of(make_rules_df(spark, [Rule(1, 3, "p", "q", "r")]))
    derived_df = derivations(make_facts_df(spark, facts), rule_set)
    assert derived_df.rdd.getNumPartitions() == n_tasks
    assert rows(derived_df.select("subj", "obj")) == sorted(
        (f"q{n}", f"r{n}") for n in range(n_paths)
    )


def test_fact_replicated_for_multiple_bodies_stays_in_one_partition(
    spark, few_broadcasts
):
    facts = [(pred, f"z{n}", f"{pred}{n}") for pred in "qrstu" for n in range(100)]
    rules_df = make_rules_df(
        spark, [Rule(n, 3, "p", "q", pred) for n, pred in enumerate("rstu")]
    )
    derived_df = derivations(make_facts_df(spark, facts), RuleSet.of(rules_df))
    partition_counts_df = derived_df.groupBy("via", F.spark_partition_id()).count()
    assert rows(partition_counts_df.select("count")) == [(4,)] * 100
