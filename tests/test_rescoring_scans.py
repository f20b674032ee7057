"""Test that rescoring avoids redundant scans of the facts and still salts skewed join keys."""

from functools import partial

from hornwork.operators import derivation
from hornwork.operators.rules import RuleSet
from hornwork.plans import joins
from hornwork.queries import maintenance
from tests import samples
from tests.brute_force import Rule
from tests.comparison import assert_matches_sql, rows
from tests.scans import (
    small_broadcasts,
    add_duplicates_and_nulls,
    run_with_scan_count,
    write_tables,
)
from tests.spying import capture_calls

NON_HUB_FACTS = {
    fact for fact in samples.random_facts(3, 8000, n_entities=1500) if "hub" not in fact
}
# `z` exceeds the hub threshold by one in both atoms of `p q r`, so after removing one fact
# that rule is no longer pruned.
FACTS = NON_HUB_FACTS | {
    fact for n in range(101) for fact in [("q", f"e{n}", "z"), ("r", "z", f"e{n}")]
}
HUB_REMOVAL_CHANGE = (1000, "remove", "q", "e0", "z", samples.START, samples.START)


def test_rescoring_large_delta_with_duplicates_and_nulls_limits_scans(spark, tmp_path):
    changes = [*samples.random_changes(3, NON_HUB_FACTS, size=600), HUB_REMOVAL_CHANGE]
    data_path = write_tables(tmp_path, add_duplicates_and_nulls(FACTS), changes)
    with small_broadcasts(spark):
        scores, n_scanned = run_with_scan_count(
            partial(maintenance.rescore_after_changes, spark, data_path)
        )
    assert scores["old_support"].null_count == 1
    assert_matches_sql(scores, data_path, maintenance.CHANGED_SCORES_SQL)
    assert n_scanned < 41 * len(FACTS)


def test_rescoring_empty_input_returns_no_rows(spark, tmp_path):
    assert not rows(
        maintenance.rescore_after_changes(spark, write_tables(tmp_path, []))
    )


def test_salt_grid_from_degrees_matches_grid_from_key_counts(spark):
    rules = RuleSet.of(samples.make_rules_df(spark, [Rule(1, 4, "p", "q", "r")]))
    facts = [("q", f"s{n}", "hub") for n in range(300)] + [("q", "s0", "other")]
    facts = samples.make_facts_df(
        spark, facts + [("r", "hub", f"o{n}") for n in range(3000)]
    )

    def get_grid_shape(join):
        derive = partial(derivation.derivations, facts, rules, join=join)
        (_, _, grid, *_), _ = capture_calls(joins, "_spread", derive)
        return rows(grid.df, "_left", "_right")

    with small_broadcasts(spark):
        assert (
            get_grid_shape(derivation.plan_body_join(facts, rules))
            == get_grid_shape(None)
            == [(3, 24)]
        )
