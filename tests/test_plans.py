"""Tests for materialized tables, skew-aware joins and row numbering."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hornwork.plans import joins
from hornwork.plans.joins import anti_join, lookup_values, balanced_join, pairing_join
from hornwork.plans.ordering import first_rows, number_rows
from hornwork.plans.scratch import scratch_path, scratch_scope, store
from hornwork.settings import MAX_BROADCAST_BYTES_KEY
from hornwork.sources.files import Location
from hornwork.sources.versioned import VersionedTable
from tests.comparison import rows
from tests.samples import make_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_at_scale, how):
    keys = [0] * 40 + [1] * 30 + [2, 3, None] + [None] * 20
    left = make_df(
        spark, [(key, n % 35) for n, key in enumerate(keys)], "key int, a int"
    )
    right_keys = [0] * 9 + [2, 4, None]
    right = make_df(
        spark, [(key, n) for n, key in enumerate(right_keys)], "key long, b int"
    )
    assert rows(balanced_join(left, store(right), "key", how)) == rows(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_pairing_join_matches_plain_join(spark, as_at_scale, broadcast_bytes):
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, broadcast_bytes)
    records = [(key or None, n % 50) for key in range(9) for n in range(3 + key**2)]
    left = make_df(spark, records, "key int, a int")
    right = make_df(spark, records[:-60], "key long, b int")
    assert rows(pairing_join(left, store(right), ["key"])) == rows(
        left.join(right, "key")
    )


def test_low_fanout_rows_are_joined_without_shuffle(spark):
    left = spark.range(300, numPartitions=3).selectExpr(
        "id % 100 AS key", "id DIV 100 AS home"
    )
    right = store(spark.range(600).selectExpr("greatest(id - 500, 0) AS key", "id"))
    joined = pairing_join(left, right, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = joined.groupBy(F.col("key") == 0).agg(
        F.count_distinct("home", "task")
    )
    assert (
        dict(partition_counts.collect())[False]
        == 3
        < dict(partition_counts.collect())[True]
    )


def test_salt_bucket_count_scales_to_requested_bucket_size(spark):
    keys_df = spark.range(50_100).selectExpr("7L AS _key", "id < 50000 AS is_left")
    assert rows(joins._build_salting_grid(keys_df, slice_rows=20).df) == [(7, 2500, 5)]


def test_wide_rows_are_matched_using_key_hashes(spark, as_at_scale):
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, "500")
    wide_table = store(
        make_df(
            spark, [(key, "x" * 500) for key in (1, 99, None)], "key int, text string"
        )
    )
    keys_df = spark.range(50).toDF("key")
    assert not wide_table.is_small
    assert rows(balanced_join(keys_df, wide_table, "key"), "key") == [(1,)]
    assert rows(anti_join(wide_table, keys_df, ["key"]), "key") == [(None,), (99,)]


def test_hot_key_is_spread_over_tasks(spark, as_at_scale):
    left = spark.range(3000).select(
        F.greatest(F.col("id") - 2000, F.lit(0)).alias("key"), "id"
    )
    right = spark.range(1000).toDF("key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = balanced_join(left, right, "key")
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 1500


def test_salted_join_supports_map_columns(spark, as_at_scale):
    left = spark.range(50).selectExpr(
        "1 AS key", "struct(map('id', id) AS tags) AS row"
    )
    assert (
        balanced_join(left, store(spark.range(2).toDF("key")), "key", "left").count()
        == 50
    )


def test_table_above_threshold_is_not_broadcast(spark, as_at_scale, capsys):
    names = store(make_df(spark, [(1, "one"), (2, "two")], "id int, name string"))
    pairs = make_df(spark, [(1, 2), (2, 3), (None, 1)], "a int, b int")
    joined = lookup_values(pairs, names, first="a", second="b")
    assert rows(joined) == [
        (None, 1, None, "one"),
        (1, 2, "one", "two"),
        (2, 3, "two", None),
    ]
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_size_estimate_includes_long_and_nested_values(spark):
    long_name = "x" * 10_000
    values = [(long_name, [long_name, None]), (None, None)]
    table = store(make_df(spark, values, "a string, b array<string>"))
    assert table.n_rows == 2
    assert 20_000 < table.n_bytes < 21_000


def test_empty_table_metrics(spark):
    table = store(spark.range(5).where("id > 9").distinct(), top=F.max("id"))
    assert (table.n_rows, table.n_bytes, table.metrics["top"]) == (0, 0, None)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_table = store(spark.range(3))
    with scratch_scope(spark):
        inner_location = Location(spark, scratch_path(spark))
        spark.range(3).write.parquet(inner_location.path)
    assert not inner_location.exists()
    assert outer_table.df.count() == 3


def test_release_removes_scratch_files_but_keeps_explicit_paths(spark, tmp_path):
    scratch = store(spark.range(3))
    persistent = store(spark.range(3), str(tmp_path / "kept"))
    files = [
        Location(spark, table.df.inputFiles()[0]) for table in (scratch, persistent)
    ]
    scratch.select("id").release()
    assert files[0].exists()
    scratch.release()
    persistent.release()
    assert [file.exists() for file in files] == [False, True]


def test_top_n_with_large_limit_is_computed_in_buckets(spark):
    numbers = spark.range(9000).withColumn("parity", F.col("id") % 2)
    actual = rows(first_rows(numbers, ["parity"], ["id"], 1001), "id", "rank")
    assert actual == [(n, n // 2 + 1) for n in range(2002)]


def test_rows_are_numbered_across_partitions(spark):
    values = spark.range(500, numPartitions=5).select(
        (F.col("id") * 7 % 500).alias("value")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = rows(number_rows(values, ["value"], "number"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered == [(value, value + 1) for value in range(500)]


def test_versioned_table_keeps_latest_row_per_key(spark, tmp_path):
    table = VersionedTable(
        Location(spark, str(tmp_path)), key=["key"], snapshot_every=3
    )
    for version, keys in enumerate(["abc", "a", "ad", "b", "a"]):
        table.commit(
            make_df(spark, [(key, version) for key in keys], "key string, version int")
        )
    assert rows(table.read()) == [("a", 4), ("b", 3), ("c", 0), ("d", 2)]
    assert rows(table.read(2)) == [("a", 2), ("b", 0), ("c", 0), ("d", 2)]
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"snapshot-000000000003", "commit-000000000004"}


def test_completed_commit_is_kept_and_partial_commit_is_overwritten(spark, tmp_path):
    table = VersionedTable(Location(spark, str(tmp_path)))
    table.commit(spark.range(2), 0)
    spark.range(50, 60).write.parquet(str(tmp_path / "commit-000000000001"))
    assert table.latest_version() == 0
    assert rows(table.read()) == [(0,), (1,)]

    table.commit(spark.range(90, 99), 0)
    table.commit(spark.range(2, 3))
    assert rows(table.read()) == [(0,), (1,), (2,)]
