"""Test that incremental score updates bound task size and shuffle few unchanged facts."""

from functools import partial

import pytest

from hornwork.jobs.maintenance import FactStore
from hornwork.operators import changes
from hornwork.operators.rules import RuleSet
from hornwork.plans.scratch import store
from hornwork.queries import streams
from hornwork.settings import MAX_BROADCAST_BYTES_KEY
from hornwork.sources.dataset import SCHEMAS, Dataset
from hornwork.sources.files import Location
from tests.brute_force import Rule
from tests.comparison import rows
from tests.samples import make_facts_df, make_df, make_rules_df
from tests.spying import capture_calls
from tests.task_loads import (
    TASK_ROWS,
    tiny_tasks,
    run_with_aggregation_loads,
    write_graph,
)


def test_streaming_score_aggregation_has_bounded_task_size(spark, tmp_path):
    job = partial(streams.stream_rule_scores, spark, write_graph(tmp_path))
    with tiny_tasks(spark):
        scores, task_loads = run_with_aggregation_loads(job)
    assert scores == [(1, 1010, 2000, 0.505)]
    assert max(task_loads) <= 2 * TASK_ROWS


def test_large_delta_joins_few_unchanged_facts(spark, request):
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, "5000")
    request.addfinalizer(lambda: spark.conf.unset(MAX_BROADCAST_BYTES_KEY))
    facts = [(pred, f"s{n}", f"o{n}") for pred in "qp" for n in range(2000)]
    net_changes = [(*fact, False) for fact in facts[:400]] + [("q", "s0", "o1", True)]
    net_changes = store(
        make_df(spark, net_changes, f"{SCHEMAS['facts']}, present boolean")
    )
    delta = changes.FactDelta(make_facts_df(spark, facts), net_changes)

    def check_score_deltas():
        rule_set = RuleSet.of(make_rules_df(spark, [Rule(1, 1, "p", "q")]))
        assert rows(delta.score_shifts(rule_set)) == [(1, -400, -399)]

    [(join_input_df, *_)] = capture_calls(changes, "balanced_join", check_score_deltas)
    assert join_input_df.count() < 800


def test_change_batch_is_merged_without_materializing_a_copy(spark, tmp_path):
    dataset = Dataset(spark, write_graph(tmp_path))
    fact_store = FactStore(Location(spark, str(tmp_path / "output")))
    fact_store.create(dataset.table("facts"))
    batch_df = dataset.table("fact_changes")
    [(merged_df, _)] = capture_calls(
        fact_store.table, "commit", lambda: fact_store.merge(batch_df)
    )
    assert set(batch_df.inputFiles()) <= set(merged_df.inputFiles())
    assert fact_store.facts().count() == 3010
