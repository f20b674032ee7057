"""Tests for data skew, using synthetic corpora where most rows share one id or have a null id."""

import random

import pytest
from pyspark.sql import functions as F

from hornwork.llm import linking, near_duplicates, offsets
from hornwork.llm.mixing import plan_mix
from hornwork.llm.pivot_index import build_pivot_index
from hornwork.llm.sharding import assign_hilbert_shards
from hornwork.llm.substrings import remove_repeated_passages
from hornwork.plans.scratch import materialize
from tests.comparison import rows
from tests.llm.samples import DOCUMENTS_SCHEMA, TEXTS_SCHEMA, random_words, table

N_COPIES = 6000


@pytest.fixture
def many_tasks(spark):
    """Use 16 shuffle partitions and disable AQE coalescing to mimic a large input."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def range_sizes(many_tasks, monkeypatch):
    """Record the row count of each range partition used to compute a running total."""
    sizes = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "_range" in materialized_df.columns:
            sizes.extend(
                count
                for _, count in materialized_df.groupBy("_range").count().collect()
            )
        return materialized_df

    monkeypatch.setattr(offsets, "materialize", materialize_spy)
    return sizes


def make_documents_with_duplicates(spark):
    unique_docs = [
        (doc_id, "x " * (doc_id % 7), "en", "web", doc_id % 7)
        for doc_id in range(1, 2001)
    ]
    return table(
        spark, [(0, "a b c", "en", "web", 5)] * N_COPIES + unique_docs, DOCUMENTS_SCHEMA
    )


def test_near_duplicates_with_same_id_are_compared_once_in_bounded_blocks(
    spark, monkeypatch
):
    rng = random.Random(0)
    block_rows = 16
    set_counts = []
    original_link_tiles = linking.link_tiles
    original_components = linking.SetLinker.components

    def checked_link_tiles(tiled_df, matcher):
        assert (
            tiled_df.groupBy("tile").count().agg(F.max("count")).first()[0] or 0
        ) <= 4 * block_rows
        return original_link_tiles(tiled_df, matcher)

    def components_spy(linker, sets, known_links):
        set_counts.append(sets.count())
        return original_components(linker, sets, known_links)

    monkeypatch.setattr(linking, "link_tiles", checked_link_tiles)
    monkeypatch.setattr(near_duplicates, "link_tiles", checked_link_tiles)
    monkeypatch.setattr(linking.SetLinker, "components", components_spy)
    common_text, rare_text = (" ".join(random_words(rng, 200)) for _ in range(2))
    docs = [(7, common_text)] * 300 + [
        (7, f"{common_text} v{variant}") for variant in range(150)
    ]
    docs += [
        (7, rare_text),
        (3, f"{rare_text} more"),
        (9, f"{common_text} more"),
        (5, "on its own"),
    ]
    result_df = near_duplicates.find_near_duplicate_components(
        table(spark, docs, TEXTS_SCHEMA), block_rows=block_rows
    )
    assert rows(result_df, "doc_id", "component_id") == [
        (3, 3),
        (5, 5),
        *[(7, 3)] * 451,
        (9, 3),
    ]
    assert max(set_counts) <= len(set(docs))


def test_null_id_texts_with_colliding_hashes_do_not_share_removals(spark):
    text_col = F.format_string("a b a b %s", F.md5(F.col("id").cast("string"))).alias(
        "text"
    )
    word_col = F.md5(F.col("id").cast("string"))
    repetitive_df = spark.range(200_000).select(
        text_col, F.hash(text_col).alias("short_hash")
    )
    single_word_df = spark.range(200_000).select(
        word_col.alias("word"), F.hash(word_col).alias("short_hash")
    )
    # This many texts are enough to produce a 32-bit hash collision.
    _, text, word = repetitive_df.join(single_word_df, "short_hash").first()

    result_df = remove_repeated_passages(
        table(spark, [(None, text), (None, word)], TEXTS_SCHEMA), 2
    )
    assert dict(rows(result_df, "text", "n_removed")) == {text: 2, word: 0}


def test_sharding_spreads_duplicate_rows_across_partitions(spark, many_tasks):
    sharded_df = assign_hilbert_shards(
        make_documents_with_duplicates(spark), ["source", "n_chars"], 8
    )
    result_rows = sharded_df.select(
        "shard", "slot", "curve_index", F.spark_partition_id()
    ).collect()
    shards, slots, curve_indices, partition_ids = zip(*result_rows)
    assert list(zip(shards, slots)) == [
        divmod(position, 1000) for position in range(8000)
    ]
    assert list(curve_indices) == sorted(curve_indices)
    assert max(map(partition_ids.count, set(partition_ids))) < N_COPIES / 3


def test_mixing_spreads_duplicate_rows_across_partitions(spark, range_sizes):
    mixed_df = plan_mix(
        make_documents_with_duplicates(spark), {"web": 1}, share=1.5
    ).documents()
    sizes, sampled_counts = zip(*rows(mixed_df, "size", "taken"))
    assert len(sizes) == 8000 and sum(sampled_counts) == round(1.5 * sum(sizes))
    assert all(
        size <= n_sampled <= 2 * size for size, n_sampled in zip(sizes, sampled_counts)
    )
    assert max(range_sizes) < N_COPIES / 3


def test_indexing_spreads_duplicate_vectors_across_partitions(spark, range_sizes):
    vectors = [(0, [1, 1])] * N_COPIES + [
        (vec_id, [vec_id, 2]) for vec_id in range(1, 2001)
    ]
    index = build_pivot_index(
        table(spark, vectors, "vec_id long, embedding array<long>")
    )
    assert index.segments.agg(F.sum(F.size("members"))).first()[0] == len(vectors)
    assert max(range_sizes) < N_COPIES / 3
