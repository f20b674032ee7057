"""Tests for Hilbert curve indexing and sharding."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from hornwork.llm.hilbert import hilbert_index
from hornwork.llm.sharding import assign_hilbert_shards, write_shards
from tests.comparison import sort_rows, rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    physical_plan,
    table,
    with_conflicting_columns,
)

DIMENSIONS = ["lang", "source", "n_chars"]


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    cells = [(list(cell),) for cell in product(range(2**bits), repeat=n_axes)]
    index = hilbert_index([F.col("cell")[axis] for axis in range(n_axes)], bits)
    indexed_df = table(spark, cells, "cell array<int>").select(
        index.alias("place"), "cell"
    )
    indices, path = zip(*rows(indexed_df))
    assert list(indices) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(path))


@pytest.fixture(scope="module")
def documents():
    """Return skewed rows, half of them in a single cell, including nulls and duplicates."""
    rng = random.Random(0)
    docs = [(n, "t", "en", "hot", 1) for n in range(150)]
    for n in range(150, 290):
        source = rng.choice([None, "", "é", *"abcdef"])
        docs.append(
            (n, "t", rng.choice(["de", "fr", None]), source, rng.choice([None, n**3]))
        )
    return (
        docs
        + [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
        + [docs[0]] * 4
    )


def test_shards_are_balanced_contiguous_curve_ranges(spark, documents):
    sharded_rows = assign_hilbert_shards(
        table(spark, documents, DOCUMENTS_SCHEMA), DIMENSIONS, 16
    ).collect()
    assert sort_rows(tuple(row)[:5] for row in sharded_rows) == sort_rows(documents)
    assignments = [(row.shard, row.slot) for row in sharded_rows]
    assert assignments == sorted(assignments)
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sharded_rows)
    )
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(16))
    assert {tuple(slots) for slots in slots_by_shard.values()} == {
        tuple(range(18)),
        tuple(range(19)),
    }


def test_assignments_match_reference_hilbert_order(spark):
    def build_curve(bits):
        """Return a square grid's cells in Hilbert order, built recursively from four quadrants."""
        if not bits:
            return [(0, 0)]
        quadrant = build_curve(bits - 1)
        side = 2 ** (bits - 1)
        upper_half = [(x + shift, y + side) for shift in (0, side) for x, y in quadrant]
        lower_right = [(2 * side - 1 - y, side - 1 - x) for x, y in quadrant]
        return [(y, x) for x, y in quadrant] + upper_half + lower_right

    cells = [(16 * x + y, 3**x, f"s{y:02}") for x, y in product(range(16), repeat=2)]
    input_df = table(spark, cells, "doc_id long, x long, y string")
    sharded_df = assign_hilbert_shards(input_df, ["x", "y"], 8, bits=4)
    assignments = [divmod(position, 32) for position in range(256)]
    orientations = [
        [16 * x + y for x, y in build_curve(4)],
        [16 * y + x for x, y in build_curve(4)],
    ]
    expected = [
        [(*assignment, doc_id) for assignment, doc_id in zip(assignments, ids)]
        for ids in orientations
    ]
    assert rows(sharded_df, "shard", "slot", "doc_id") in expected


def test_skewed_cell_is_split_and_result_is_independent_of_partitioning(
    spark, documents, capsys
):
    sharded_df = assign_hilbert_shards(
        table(spark, documents, DOCUMENTS_SCHEMA), DIMENSIONS, 8
    )
    plan = physical_plan(sharded_df, capsys)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    partition_counts = sharded_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 1.3 * len(documents) / 8
    reordered_df = table(spark, documents[::-1], DOCUMENTS_SCHEMA).repartition(5)
    assert rows(assign_hilbert_shards(reordered_df, DIMENSIONS, 8)) == rows(sharded_df)


def test_size_column_balances_partitions_without_changing_assignments(spark):
    docs_df = table(
        spark,
        [(n, "t", "en", "web", 10 ** (n % 4 + 3)) for n in range(400)],
        DOCUMENTS_SCHEMA,
    )
    sharded_df = assign_hilbert_shards(docs_df, ["n_chars"], 8, size="n_chars")
    partition_sizes = dict(
        sharded_df.groupBy(F.spark_partition_id()).sum("n_chars").collect()
    ).values()
    assert max(partition_sizes) < 1.2 * sum(partition_sizes) / 8
    assert rows(sharded_df) == rows(assign_hilbert_shards(docs_df, ["n_chars"], 8))


def test_written_shards_can_be_pruned_by_each_dimension(spark, tmp_path):
    rng, start = random.Random(1), date(2020, 1, 1)
    points = [
        (n, rng.expovariate(1), start + timedelta(rng.randrange(900)))
        for n in range(2000)
    ]
    input_df = table(spark, points, "doc_id long, x double, day date")
    path = str(tmp_path / "shards")
    bounds = write_shards(
        assign_hilbert_shards(input_df, ["x", "day"], 32), path, ["x", "day"]
    ).collect()
    assert sum(shard.n_rows for shard in bounds) == 2000
    for name, value in [("x", 0.2), ("day", start + timedelta(750))]:
        assert (
            0
            < sum(shard[name].min <= value <= shard[name].max for shard in bounds)
            <= 10
        )
    assert rows(spark.read.parquet(path), "doc_id", "x", "day") == points


def test_extra_columns_and_fewer_rows_than_shards(spark, documents):
    input_df = with_conflicting_columns(table(spark, documents[:3], DOCUMENTS_SCHEMA))
    sharded_df = assign_hilbert_shards(
        input_df.withColumn("tags", F.create_map("lang", "source")), ["lang"], 16
    )
    assert rows(sharded_df, "shard", "slot") == [(0, 0), (5, 0), (10, 0)]
    assert_columns_preserved(sharded_df, replaced=["shard"])


def test_empty_input(spark):
    assert (
        assign_hilbert_shards(
            table(spark, [], DOCUMENTS_SCHEMA), DIMENSIONS, 16
        ).collect()
        == []
    )
