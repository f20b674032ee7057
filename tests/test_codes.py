"""Tests that entity encoding is lossless, even with hash collisions."""

from hornwork.operators import codes
from hornwork.operators.changes import FactDelta
from hornwork.operators.rules import RuleSet
from hornwork.plans.scratch import store
from hornwork.sources.dataset import SCHEMAS
from tests import brute_force, samples
from tests.comparison import rows
from tests.samples import make_facts_df, make_df, make_rules_df
from tests.spying import capture_join_entity_type


def test_hash_collisions_get_unique_deterministic_codes(spark, monkeypatch):
    monkeypatch.setattr(codes, "_MAX_BITS", 2)
    names = [*samples.EDGE_CASE_NAMES, "", *map(str, range(20))]
    triples = [(name, name, None) for name in names]
    facts = make_facts_df(spark, triples)
    reordered = make_facts_df(spark, triples[::-1]).repartition(3)
    entity_codes = codes.EntityCodes.of(facts)
    encoded = rows(entity_codes.encode(facts))
    assert len({subj for _, subj, _ in encoded}) == len(set(names))
    assert encoded == rows(codes.EntityCodes.of(reordered).encode(facts))
    assert rows(entity_codes.decode(entity_codes.encode(facts))) == rows(facts)


def test_large_delta_is_scored_exactly_on_encoded_entities(spark, as_at_scale):
    before = samples.random_facts(1)
    after = samples.random_facts(2)
    rule_rows = samples.random_rules(1)
    old, new = (brute_force.scores(graph, rule_rows, 999) for graph in (before, after))
    expected = [
        (n, new[n][0] - old[n][0], new[n][1] - old[n][1])
        for n in old
        if old[n] != new[n]
    ]
    changes = [(*triple, triple in after) for triple in before ^ after]
    changes = store(make_df(spark, changes, f"{SCHEMAS['facts']}, present boolean"))
    delta = FactDelta(make_facts_df(spark, before), changes)
    rules = RuleSet.of(make_rules_df(spark, rule_rows))
    assert capture_join_entity_type(lambda: delta.score_shifts(rules)) == "bigint"
    assert [row for row in rows(delta.score_shifts(rules)) if any(row[1:])] == sorted(
        expected
    )
