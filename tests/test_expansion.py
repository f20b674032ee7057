"""Tests that expansion shuffles few input facts when storing them and identifying new facts."""

from hornwork.jobs import expansion
from hornwork.sources.files import Location
from tests.brute_force import Rule
from tests.comparison import rows
from tests.samples import make_facts_df, make_rules_df
from tests.spying import capture_first_call


def test_unique_unpredicted_facts_are_not_shuffled(spark, tmp_path, monkeypatch):
    sizes = {"p": 80, "q": 100, "r": 4000}
    triples = [
        (pred, f"s{n}", f"o{n}") for pred, size in sizes.items() for n in range(size)
    ]
    facts = make_facts_df(spark, triples + triples[:50])
    rules = [Rule(1, 1, "p", "q")]
    knowledge_base = expansion.ExpandingKnowledgeBase(Location(spark, str(tmp_path)))
    n_compared = []
    original_only_new = expansion.only_new

    def only_new_spy(inferred, known):
        n_compared.append(known.count())
        return original_only_new(inferred, known)

    def expand():
        knowledge_base.expand(facts, make_rules_df(spark, rules))

    assert capture_first_call(type(facts), "distinct", expand)[0].count() < 600
    monkeypatch.setattr(expansion, "only_new", only_new_spy)
    expand()
    assert n_compared == [80]
    inferred_rows = [("p", f"s{n}", f"o{n}", 0.8, 1) for n in range(80, 100)]
    input_rows = [(*triple, 1.0, None) for triple in triples]
    assert rows(knowledge_base.facts.read()) == sorted(input_rows + inferred_rows)
