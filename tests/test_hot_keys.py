"""Tests that derivations on a hot join key are balanced across tasks with Spark's defaults."""

import pytest
from pyspark.sql import functions as F

from hornwork.queries import predictions
from hornwork.settings import MAX_BROADCAST_BYTES_KEY
from tests import samples
from tests.brute_force import Rule

N_TASKS = 16
JOBS = [
    predictions.apply_rules_salted,
    predictions.apply_type4,
    predictions.derivations_through_hubs,
]


@pytest.fixture(params=[48 * 1024**2, 10_000], ids=["broadcast", "shuffled"])
def either_plan(spark, request):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", N_TASKS)
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, request.param)
    yield
    spark.conf.unset(MAX_BROADCAST_BYTES_KEY)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("n_in, n_out", [(60_000, 100), (4000, 4000)])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_largest_partition_is_under_twice_the_mean(
    spark, tmp_path, either_plan, job, n_in, n_out
):
    facts = [("q", f"x{n}", "hub") for n in range(n_in)]
    facts += [("r", "hub", f"y{n}") for n in range(n_out)]
    samples.add_file(tmp_path, "facts", facts)
    samples.add_file(tmp_path, "rule_book", [Rule(1, 4, "h", "q", "r")])
    partition_sizes = dict(
        job(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(partition_sizes.values()) == n_in * n_out
    assert max(partition_sizes.values()) < 2 * n_in * n_out / N_TASKS
