"""Tests for Wu-Manber search and benchmark decontamination, using synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from hornwork.llm import decontamination
from hornwork.llm.decontamination import drop_contaminated, find_contamination
from hornwork.llm.words import scramble
from hornwork.llm.wu_manber import PatternSet, WordSequence
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_columns_preserved,
    physical_plan,
    random_words,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def make_tokens(token_ids, hash_fn=scramble):
    return WordSequence(hash_fn(token_ids.astype(np.uint64)), pa.array(token_ids))


def make_pattern_set(patterns, hash_fn=scramble):
    length = patterns.shape[1]
    starts = np.arange(0, patterns.size, length)
    return PatternSet.of(make_tokens(patterns.ravel(), hash_fn), starts, length)


@pytest.mark.parametrize(
    "hashing", [scramble, np.zeros_like], ids=["good", "colliding"]
)
@pytest.mark.parametrize("length", [1, 2, 3, 7, 10])
def test_search_finds_every_occurrence(length, hashing):
    rng = np.random.default_rng(length)
    text = rng.integers(2, size=3000, dtype=np.uint32)
    patterns = np.unique(
        rng.integers(2, size=(length**2, length), dtype=np.uint32), axis=0
    )
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = enumerate(brute_force.sliding_windows(text, length))
    expected = [
        (position, pattern_ids[window])
        for position, window in windows
        if window in pattern_ids
    ]
    assert expected
    pattern_set = make_pattern_set(patterns, hashing)
    starts, matches = pattern_set.find(make_tokens(text, hashing))
    assert list(zip(starts, pattern_set.starts[matches] // length)) == expected


def test_most_blocks_allow_the_maximum_shift():
    patterns = np.random.default_rng(0).integers(10**6, size=(500, 10), dtype=np.uint32)
    assert (make_pattern_set(patterns).shift == 8).mean() > 0.85


@pytest.mark.parametrize(
    "part_bytes, table_bytes", [(10**6, 10**8), (300, 10**8), (300, 2000)]
)
def test_contamination_matches_brute_force(spark, monkeypatch, part_bytes, table_bytes):
    monkeypatch.setattr(decontamination, "_PART_BYTES", part_bytes)
    rng = random.Random(5)
    long_items = [random_words(rng, n_words) for n_words in (10, 11, 25, 40)]
    items = [(n * 7, " ".join(item)) for n, item in enumerate(long_items)]
    items += [
        (100, "Short, ITEM!"),
        (101, "é1"),
        (102, "?!"),
        (103, None),
        (None, "nameless"),
    ]
    items += [(104, " ".join(long_items[3][5:20])), (100, "twin"), (100, "twin")]
    texts = [
        *EDGE_CASE_TEXTS,
        "short\nitem twin",
        "a short",
        "item",
        "É1 (é1)",
        "NameLess",
    ]
    for _ in range(60):
        item, start = rng.choice(long_items), rng.randint(0, 6)
        excerpt = item[start : start + rng.randint(8, 30)]
        texts.append(
            rng.choice([" ", "-", "; "]).join(random_words(rng, 9) + excerpt).upper()
        )
    texts.append(" ".join(random_words(rng, 80_000) + long_items[0]))
    docs = [*enumerate(texts), (None, "twin"), (None, "twin")]

    input_dfs = table(spark, docs, TEXTS_SCHEMA), table(spark, items, ITEMS_SCHEMA)
    result_rows = find_contamination(*input_dfs, table_bytes=table_bytes).collect()
    assert len(result_rows) == len(docs)
    for row in result_rows:
        n_words, hit_positions, item_ids = brute_force.contamination(
            row.text, items, 10
        )
        assert (row.n_words, row.n_hit, row.contaminated) == (
            n_words,
            len(hit_positions),
            bool(hit_positions),
        )
        assert (brute_force.covered_positions(row.spans), row.item_ids) == (
            hit_positions,
            item_ids,
        )


def test_preserves_columns_and_scans_texts_once_without_a_shuffle(spark, capsys):
    docs_df = with_conflicting_columns(
        table(spark, [(1, "a leak"), (2, "clean"), (3, None)], TEXTS_SCHEMA)
    )
    benchmark_df = table(spark, [("q-1", "leak")], "item_id string, text string")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert rows(clean_df, "doc_id") == [(2,), (3,)]
    assert_columns_preserved(clean_df)

    contaminated_df = find_contamination(docs_df, benchmark_df).where("contaminated")
    plan = physical_plan(contaminated_df, capsys)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert rows(contaminated_df, "item_ids") == [(["q-1"],)]
    assert_columns_preserved(contaminated_df, replaced=["n_words", "spans"])


@pytest.mark.parametrize("table_bytes", [10**8, 60_000], ids=["one scan", "several"])
def test_multipart_benchmark_does_not_write_document_text(
    spark, monkeypatch, table_bytes
):
    rng = random.Random(6)
    written_tables = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        written_tables.append(spark.read.parquet(path).toArrow())

    monkeypatch.setattr(decontamination, "_PART_BYTES", 8000)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    items = [(item_id, " ".join(random_words(rng, 30))) for item_id in range(100)]
    docs = [(n, f"unwritten {items[n][1]} {items[99 - n][1]}") for n in range(20)]
    input_dfs = with_conflicting_columns(table(spark, docs, TEXTS_SCHEMA)), table(
        spark, items, ITEMS_SCHEMA
    )
    result_df = find_contamination(*input_dfs, table_bytes=table_bytes)
    assert rows(result_df, "n_hit", "item_ids") == [
        (60, [n, 99 - n]) for n in range(20)
    ]
    assert "unwritten" not in str(
        [arrow_table.to_pylist() for arrow_table in written_tables]
    )
    assert any(
        "spans" in arrow_table.column_names for arrow_table in written_tables
    ) == (table_bytes < 10**8)
    assert_columns_preserved(result_df, replaced=["n_words", "spans"])


def test_handles_empty_input(spark):
    docs_df = table(spark, [(1, "a b")], TEXTS_SCHEMA)
    benchmark_df = table(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert rows(
        find_contamination(docs_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
