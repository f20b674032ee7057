"""Tests that the core operators produce scalable physical plans."""

import re

import pytest
from hornwork.operators.inference import infer_facts
from hornwork.operators.scoring import measure_rules
from hornwork.plans.ordering import first_rows
from hornwork.settings import MAX_BROADCAST_BYTES_KEY
from hornwork.sources.dataset import Dataset

FORBIDDEN_PLAN_NODES = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, data_dir):
    """Yield the shared dataset with a broadcast threshold that fits the rules but not the facts."""
    settings = {
        MAX_BROADCAST_BYTES_KEY: "100000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield Dataset(spark, data_dir)
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "operator", [measure_rules, infer_facts], ids=lambda f: f.__name__
)
def test_all_rules_share_one_join_and_one_shuffle_of_derivations(
    data, plan_of, operator
):
    plan = plan_of(operator(*data.facts_and(data.rule_book())))
    assert plan.count("SortMergeJoin") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(.*subj#\d+, obj#", plan)) == 1
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


def test_top_n_applies_partial_limit_before_shuffle(data, plan_of):
    plan = plan_of(first_rows(data.table("facts"), ["obj"], ["subj"], 10))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
