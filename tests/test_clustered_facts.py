"""Tests for facts clustered by predicate and file pruning for rule batches."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hornwork.operators.rules import RuleSet
from hornwork.plans.concurrency import run_with_prefetch
from hornwork.sources import clustered as clustering
from hornwork.sources.clustered import ClusteredFacts
from tests.brute_force import Rule
from tests.comparison import rows
from tests.samples import make_facts_df, make_rules_df
from tests.test_scoring import counts

# Skewed input: one predicate accounts for half of the facts.
FACTS = {
    (f"p{p:02}", f"e{n}", f"e{(n + p) % 100}") for p in range(20) for n in range(100)
}
FACTS |= {("vast", f"e{n}", "hub") for n in range(2000)}
RULES = [Rule(1, 4, "p03", "p01", "p02"), Rule(2, 1, "p00", "p04")]


@pytest.fixture(scope="module")
def clustered(spark):
    return ClusteredFacts.store(make_facts_df(spark, FACTS))


def read_predicates(file_uri: str) -> list[str]:
    return pq.read_table(urlparse(file_uri).path)["pred"].to_pylist()


def test_skewed_predicate_is_split_across_evenly_sized_files(clustered):
    row_counts = [len(read_predicates(file)) for file in clustered.df.inputFiles()]
    assert len(row_counts) == 4 and max(row_counts) < 1.3 * len(FACTS) / 4
    catalog = {row.pred: row for row in clustered.catalog.collect()}
    assert catalog["vast"].size.rows == 2000 and len(catalog["vast"].files) > 1


@pytest.mark.parametrize("most_pushed", [0, 10])
def test_files_are_pruned_by_rule_predicates(
    spark, clustered, monkeypatch, most_pushed
):
    monkeypatch.setattr(clustering, "_MAX_PUSHED_PREDICATES", most_pushed)
    rules = RuleSet.of(make_rules_df(spark, [*RULES, Rule(3, 2, "vast", "unused")]))
    body_facts = clustered.relevant_to(rules, ["body1", "body2"])
    body_preds = {"p01", "p02", "p04"}
    assert rows(body_facts) == sorted(fact for fact in FACTS if fact[0] in body_preds)
    expected_files = {
        file
        for file in clustered.df.inputFiles()
        if body_preds & set(read_predicates(file))
    }
    assert clustered.files_in(body_facts) == expected_files and len(expected_files) == 1
    assert clustered.relevant_to(rules.of_type(2), ["body1"]).inputFiles() == []


def test_filter_is_pushed_down_for_many_rules_with_few_predicates(
    spark, clustered, capsys
):
    rules_df = spark.range(50_000).selectExpr(
        "id AS rule_id", "4 AS rule_type", "concat('h', id) AS head", "'p01' AS body1"
    )
    rules = RuleSet.of(rules_df.withColumn("body2", F.lit("p02")))
    relevant_facts = clustered.relevant_to(rules)
    relevant_facts.explain("formatted")
    plan = capsys.readouterr().out
    assert "In(pred, [p01,p02])" in plan and "Join" not in plan
    assert rows(relevant_facts) == rows(rules.relevant(clustered.df))
    assert rows(relevant_facts) == sorted(
        fact for fact in FACTS if fact[0] in ("p01", "p02")
    )


def test_prefetch_depth_is_bounded(spark):
    numbers = iter(range(10))
    results = run_with_prefetch(
        spark, (lambda number=number: number for number in numbers), n_ahead=2
    )
    assert (next(results), next(numbers)) == (0, 3)
    assert list(results) == [1, 2, *range(4, 10)]
