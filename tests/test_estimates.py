"""Tests that sketch-based and sampling-based estimates stay within their error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from hornwork.operators import estimation, sketches
from hornwork.queries import mining, profiles
from tests import brute_force, samples
from tests.brute_force import Rule
from tests.comparison import rows, shared_facts, fetch_sql_rows
from tests.samples import make_facts_df, make_rules_df


def iter_entity_positions(triples):
    for pred, subj, obj in triples:
        yield from [(pred, "subj", subj), (pred, "obj", obj)]


def test_heavy_hitters(spark, data_dir):
    triples = [
        row
        for row in fetch_sql_rows(data_dir, "SELECT * FROM facts")
        if None not in row
    ]
    exact = Counter(iter_entity_positions(triples))
    tolerance = 0.001 * len(triples)
    estimates = {
        row[:3]: row[3] for row in rows(profiles.approx_heavy_entities(spark, data_dir))
    }
    assert estimates.keys() >= {key for key, n in exact.items() if n >= 2 * tolerance}
    assert all(
        exact[key] >= tolerance and abs(n - exact[key]) <= tolerance
        for key, n in estimates.items()
    )


def test_heavy_hitters_distinguish_names_with_spaces(spark):
    triples = [("a b", "c", ""), ("a", "b c", "\U0001d4b3"), ("a", "b c", None)]
    expected = sorted((*key, 1) for key in iter_entity_positions(triples[:2]))
    assert rows(sketches.find_heavy_hitters(make_facts_df(spark, triples))) == expected


def test_degree_percentiles(spark, data_dir):
    degrees = defaultdict(list)
    for (pred, side, _), degree in Counter(
        iter_entity_positions(shared_facts(data_dir))
    ).items():
        degrees[pred, side].append(degree)
    estimates = profiles.approx_degree_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(degrees)
    for row in estimates:
        values = degrees[row.pred, row.side]
        assert row.est_entities == len(values)
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}"]
            assert value in values
            assert 100 * sum(other <= value for other in values) >= (
                percentile - 0.5
            ) * len(values)
            assert 100 * sum(other < value for other in values) <= (
                percentile + 0.5
            ) * len(values)


def test_argument_overlap(spark, data_dir):
    assert_close_overlaps(profiles.approx_argument_overlap(spark, data_dir), data_dir)


@pytest.mark.parametrize("sketch_size", [2048, 400])
def test_argument_overlap_with_other_sketch_sizes(spark, data_dir, sketch_size):
    raw_df = spark.read.parquet(f"{data_dir}/facts.parquet")
    assert_close_overlaps(
        sketches.estimate_argument_overlap(raw_df, sketch_size=sketch_size), data_dir
    )


def assert_close_overlaps(estimates, data_dir):
    entities = defaultdict(set)
    for pred, side, entity in iter_entity_positions(shared_facts(data_dir)):
        entities[pred, side].add(entity)
    estimates_by_pair = {row[:4]: row[4] for row in rows(estimates)}
    for a, b in combinations(sorted(entities), 2):
        jaccard = len(entities[a] & entities[b]) / len(entities[a] | entities[b])
        estimate = estimates_by_pair.pop(a + b, None)
        assert jaccard < 0.3 if estimate is None else abs(estimate - jaccard) <= 0.1
    assert not estimates_by_pair


def assert_close_scores(estimates, exact):
    assert sorted(row.rule_id for row in estimates) == sorted(exact)
    for rule_id, est_predictions, est_confidence in estimates:
        support, n_predictions = exact[rule_id]
        assert est_predictions == pytest.approx(n_predictions, rel=0.1)
        assert est_confidence == pytest.approx(support / n_predictions, abs=0.05)


def test_approximate_scores_on_shared_dataset(spark, data_dir):
    exact = {
        row[0]: row[5:7] for row in fetch_sql_rows(data_dir, mining.RULE_SCORES_SQL)
    }
    assert_close_scores(mining.approx_rule_scores(spark, data_dir).collect(), exact)


def test_approximate_scores_when_every_pair_has_many_derivations(spark):
    facts = {("in", f"x{n}", f"z{k}") for n in range(100) for k in range(40)}
    facts |= {("knows", f"x{a}", f"x{b}") for a in range(60, 200) for b in range(140)}
    rules = [Rule(1, 6, "knows", "in", "in"), Rule(2, 2, "knows", "knows")]
    exact = {1: (40 * 100, 100 * 100), 2: (80 * 80, 140 * 140)}
    estimates = estimation.approx_rule_scores(
        make_facts_df(spark, facts), make_rules_df(spark, rules)
    )
    assert_close_scores(estimates.collect(), exact)


def test_pruned_rules_get_exact_support_and_approximate_prediction_count(
    spark, data_dir
):
    facts = shared_facts(data_dir)
    pruned_sql = f"WITH {mining.MINING_CTE} SELECT * FROM candidate ANTI JOIN kept USING (rule_id)"
    pruned = {row[0]: Rule(*row) for row in fetch_sql_rows(data_dir, pruned_sql)}
    estimates = mining.estimate_pruned_rule_confidence(spark, data_dir).collect()
    assert pruned and sorted(row.rule_id for row in estimates) == sorted(pruned)
    for row in estimates:
        support, n_derivations, n_predictions = brute_force.compute_rule_counts(
            facts, pruned[row.rule_id]
        )
        assert (row.support, row.n_derivations) == (support, n_derivations)
        assert row.est_predictions == pytest.approx(n_predictions, rel=0.1)
        assert row.support <= row.est_predictions <= row.n_derivations


@pytest.mark.parametrize(
    "job", [mining.approx_rule_scores, mining.estimate_pruned_rule_confidence]
)
def test_estimates_are_independent_of_partitioning_and_row_order(spark, tmp_path, job):
    facts = [("in", f"x{n}", f"z{n % 3}") for n in range(900)]
    facts += [("has", f"z{n % 3}", f"y{n}") for n in range(270)]
    exact = {400000001: 900 * 90, 600000001: 900 * 300}
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    estimates = []
    try:
        for n_partitions, triples in [(4, facts), (7, facts[::-1])]:
            input_dir = tmp_path / str(n_partitions)
            samples.add_file(input_dir, "facts", triples)
            samples.add_file(input_dir, "schema_lines", [(1, "in"), (2, "has")])
            samples.add_file(
                input_dir, "rule_lines", [(4, 1, "has in has"), (6, 1, "has in in")]
            )
            spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
            estimates += job(spark, str(input_dir)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    first, second = estimates
    assert first == second
    assert 0 < abs(first.est_predictions / exact[first.rule_id] - 1) < 0.1
