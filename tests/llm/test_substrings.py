"""Tests for removing repeated passages, on synthetic texts."""

import random

import pytest

from hornwork.llm import substrings
from hornwork.llm.substrings import remove_repeated_passages
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_columns_preserved,
    random_words,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "width, bucket_bytes, n_lanes", [(4, 20_000, 100), (4, 20_000, 3), (20, 10**9, 100)]
)
def test_removals_match_brute_force(
    spark, as_at_scale, monkeypatch, width, bucket_bytes, n_lanes
):
    monkeypatch.setattr(substrings, "_LOAD_WINDOWS", 1000)
    monkeypatch.setattr(substrings, "_PREFERRED_LANES", n_lanes)
    monkeypatch.setattr(substrings, "_LEAST_TASK_BYTES", 500_000)
    rng = random.Random(width)
    passage = random_words(rng, 55)
    long_doc = random_words(rng, 90_000)
    word_lists = [random_words(rng, rng.randint(0, 80), n_kinds=3) for _ in range(40)]
    word_lists += [
        random_words(rng, 5) + passage[rng.randint(0, 40) :] for _ in range(40)
    ]
    word_lists += [
        long_doc,
        long_doc[-70:],
        ["again"] * 500,
        passage[:width],
        passage[: width - 1],
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS
    docs = list(zip(rng.sample(range(-99, 999), len(texts)), texts))

    results = remove_repeated_passages(
        table(spark, docs, TEXTS_SCHEMA), width, bucket_bytes
    ).collect()
    expected = brute_force.passage_removals(docs, width)
    assert sorted(row.doc_id for row in results) == sorted(expected)
    for row in results:
        removed_positions, kept_words = expected[row.doc_id]
        assert brute_force.covered_positions(row.removed) == removed_positions
        assert (row.n_words, row.n_removed) == (
            len(removed_positions) + len(kept_words),
            len(removed_positions),
        )
        assert brute_force.words(row.kept_text) == kept_words
        assert removed_positions or row.kept_text == row.text


def test_is_case_sensitive_and_preserves_whitespace(spark):
    docs = [(1, "a b c"), (2, "x\ta b c\n\ny  z"), (3, "A b c")]
    result_df = remove_repeated_passages(
        table(spark, docs, TEXTS_SCHEMA), window_words=3
    )
    assert rows(result_df, "doc_id", "kept_text") == [
        (1, "a b c"),
        (2, "x\ty  z"),
        (3, "A b c"),
    ]


def test_null_ids_duplicate_rows_and_extra_columns(spark):
    docs = [(None, "a b z"), (5, "a b a b"), (5, "a b a b"), (7, "p q r"), (7, "s p q")]
    result_df = remove_repeated_passages(
        with_conflicting_columns(table(spark, docs, TEXTS_SCHEMA)), 2
    )
    actual = rows(result_df, "doc_id", "kept_text")
    assert actual[:3] == [(None, "z"), (5, "a b "), (5, "a b ")]
    assert actual[3:] in ([(7, "p q r"), (7, "s ")], [(7, "r"), (7, "s p q")])
    assert_columns_preserved(result_df, replaced=["n_words", "removed"])


def test_empty_input(spark):
    assert remove_repeated_passages(table(spark, [], TEXTS_SCHEMA)).collect() == []
