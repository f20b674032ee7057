"""Test jobs on synthetic graphs that are small enough to verify by hand."""

from pathlib import Path

import pytest

from hornwork.queries import inference, reasoning
from tests import samples
from tests.brute_force import Rule
from tests.comparison import rows


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, facts: str, *args, **tables):
        samples.add_file(
            tmp_path, "facts", [tuple(fact.split()) for fact in facts.split(",")]
        )
        for name, table_rows in tables.items():
            samples.add_file(tmp_path, name, table_rows)
        return job(spark, str(tmp_path), *args)

    return run_job


# Infer residence from workplace (confidence 0.9) or birthplace (confidence 0.5).
RESIDENCE_RULES = [
    Rule(1, 1, "lives", "works", None, 9),
    Rule(2, 1, "lives", "born", None, 5),
]


def test_fact_is_critical_when_every_derivation_uses_it(run):
    facts = "in ann a, in ann b, in bob a, in cid a, has a x, has b x, gets cid x"
    result_df = run(
        inference.critical_facts, facts, rule_book=[Rule(1, 4, "gets", "in", "has")]
    )
    assert rows(result_df, "pred", "subj", "obj", "n_supported", "n_dependent") == [
        ("has", "a", "x", 2, 1),
        ("has", "b", "x", 1, 0),
        ("in", "ann", "a", 1, 0),
        ("in", "ann", "b", 1, 0),
        ("in", "bob", "a", 1, 1),
    ]


def test_fact_is_suspect_when_unsupported_and_contradicted_with_high_confidence(run):
    facts = "lives ann rome, works ann pisa, works ann oslo"
    facts += (
        ", lives bob rome, works bob oslo, born bob rome, lives cid rome, born cid oslo"
    )
    result_df = run(inference.suspect_facts, facts, rule_book=RESIDENCE_RULES)
    assert rows(result_df) == [("lives", "ann", "rome", "oslo", 0.9, 1)]


def test_missing_value_is_filled_by_highest_confidence_prediction(run):
    facts = (
        "lives ann rome, works ann oslo, works bob pisa, born bob pisa, born bob bern"
    )
    result_df = run(
        inference.fill_single_valued_gaps,
        f"{facts}, born cid oslo",
        rule_book=RESIDENCE_RULES,
    )
    assert rows(result_df) == [
        ("lives", "bob", "pisa", 0.9, 1, 0.5),
        ("lives", "cid", "oslo", 0.5, 0, None),
    ]


def test_subject_and_object_must_match_same_schema_declaration(run):
    facts = "instanceOf ann Poet, subclassOf Poet Person, instanceOf rome Town, instanceOf it Land"
    facts += (
        ", in ann rome, in rome it, in untyped it, in ann it, in it ann, free it ann"
    )
    schema = [(1, "in Person Town"), (2, "in Town Land")]
    result_df = run(reasoning.type_check_facts, facts, schema_lines=schema)
    assert rows(result_df) == [
        ("in", "ann", "it", True, True),
        ("in", "it", "ann", False, False),
    ]


def test_schema_induction_selects_rarest_class_covering_nearly_all_entities(
    run, tmp_path: Path
):
    facts = ",".join(f"instanceOf p{n} Poet, wrote p{n} book" for n in range(9))
    facts += (
        ", instanceOf bot Tool, wrote bot book, wrote anon book, instanceOf book Work"
    )
    facts += ", subclassOf Poet Person, instanceOf cook Person, likes cook tea, likes bot tea"
    result_df = run(reasoning.induce_schema, facts, str(tmp_path / "schema"))
    assert rows(result_df.where("pred IN ('wrote', 'likes')")) == [
        ("likes", "obj", 1, 0, None, None),
        ("likes", "subj", 2, 2, None, None),
        ("wrote", "obj", 1, 1, "Work", 1.0),
        ("wrote", "subj", 11, 10, "Poet", 0.9),
    ]
    schema_text = "".join(
        part.read_text() for part in sorted((tmp_path / "schema").glob("part-*"))
    )
    assert schema_text.splitlines() == [
        "instanceOf",
        "likes",
        "subclassOf",
        "wrote Poet Work",
    ]
