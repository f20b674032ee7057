"""Helpers for measuring the maximum number of rows per task in a job."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from hornwork.operators import scoring
from hornwork.operators.tallying import BitmapCounter
from tests import samples
from tests.brute_force import Rule
from tests.comparison import rows
from tests.spying import capture_first_call

TASK_ROWS = 200
N_PAIRS = 2000


@contextmanager
def tiny_tasks(spark):
    """Target ``TASK_ROWS`` rows per task and disable AQE's minimum partition size."""
    settings = {
        "spark.hornwork.taskRows": TASK_ROWS,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def write_graph(data_dir) -> str:
    """Write tables in which ``q`` predicts ``p`` for ``N_PAIRS`` pairs, half of them correctly.

    The change log adds ten of the missing facts and removes five others that do not exist either.
    """
    pairs = [(f"s{n}", f"o{n}") for n in range(N_PAIRS)]
    facts = [("q", *pair) for pair in pairs] + [
        ("p", *pair) for pair in pairs[N_PAIRS // 2 :]
    ]
    ops = ["add"] * 10 + ["remove"] * 5
    changes = [
        (n, op, "p", *pairs[n], samples.START, samples.START)
        for n, op in enumerate(ops)
    ]
    samples.add_file(data_dir, "facts", facts)
    samples.add_file(data_dir, "fact_changes", changes)
    samples.add_file(data_dir, "schema_lines", [(1, "p"), (2, "q")])
    samples.add_file(data_dir, "rule_lines", [(1, 1, "p q")])
    samples.add_file(data_dir, "rule_book", [Rule(1, 1, "p", "q")])
    return str(data_dir)


def run_with_aggregation_loads(job) -> tuple[list[tuple], list[int]]:
    """Run the job and return its rows and the maximum pairs per task of each aggregation."""
    observations = []
    original_count = BitmapCounter.count

    def observed_count(counter, pair_sets, flags):
        observations.append(Observation())
        numbered_df = pair_sets.withColumn(
            "position", F.monotonically_increasing_id() % 2**33 + 1
        )
        observed_df = numbered_df.observe(
            observations[-1], F.max("position").alias("load")
        )
        return original_count(counter, observed_df, flags)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BitmapCounter, "count", observed_count)
        result = rows(job())
    return result, [observation.get["load"] for observation in observations]


def measure_sort_loads(job) -> list[int]:
    """Return how many of the job's scored facts each task deduplicated and sorted."""
    facts = capture_first_call(scoring, "find_hubs", job)[0]
    return [pq.read_table(path).num_rows for path in facts.inputFiles()]
