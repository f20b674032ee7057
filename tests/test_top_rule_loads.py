"""Test that rule ranking scales to more facts by adding tasks rather than increasing task size."""

from functools import partial

from hornwork.queries.mining import top_rules_per_head
from tests.task_loads import (
    TASK_ROWS,
    measure_sort_loads,
    tiny_tasks,
    run_with_aggregation_loads,
    write_graph,
)


def test_top_rules_sort_and_aggregation_have_bounded_task_size(spark, tmp_path):
    job = partial(top_rules_per_head, spark, write_graph(tmp_path))
    with tiny_tasks(spark):
        (top_rules, [n_pairs]), facts_per_task = run_with_aggregation_loads(
            job
        ), measure_sort_loads(job)
    assert top_rules == [("p", 1, 100000001, 1000, 0.5)]
    assert sum(facts_per_task) == 3000
    assert max(facts_per_task) <= 2 * TASK_ROWS
    assert n_pairs <= 2 * TASK_ROWS
