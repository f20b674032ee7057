"""Tests for importance resampling, using synthetic texts."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hornwork.llm.importance import (
    HashedNgrams,
    get_distinct_segments,
    compute_importance_scores,
    resample_by_importance,
)
from tests.comparison import sort_rows, rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_columns_preserved,
    generate_text,
    random_words,
    table,
    with_conflicting_columns,
)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.text("aBé\n\n ,", max_size=30), st.integers(2, 4))
def test_within_line_and_cross_line_ngrams_cover_every_ngram_once(text, max_words):
    ngrams = HashedNgrams(max_words, n_buckets=2**20)
    _, within_line = ngrams.inside_lines(text.encode().split(b"\n"))
    _, cross_line = ngrams.across_lines([text.encode()])
    buckets, _ = ngrams.buckets(pa.array(within_line + cross_line))
    assert Counter(buckets.tolist()) == Counter(
        brute_force.ngram_buckets(text, max_words, 2**20)
    )


@pytest.mark.parametrize("max_words, n_buckets", [(1, 50), (3, 1000)])
def test_scores_match_brute_force(spark, as_at_scale, max_words, n_buckets):
    rng = random.Random(max_words)
    lines = [
        "",
        "--",
        "Éa, ÉA!",
        *(" ".join(random_words(rng, n % 9, 40)) for n in range(40)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(70)]
    texts += [*EDGE_CASE_TEXTS, " ".join(random_words(rng, 60_000, 500))]
    docs = [*enumerate(texts), *[(3, texts[3])] * 4, (None, texts[4]), (None, None)]
    target_texts = [
        None,
        *(" ".join(random_words(rng, 30, 10)) + "\nw1" for _ in range(5)),
    ]

    input_dfs = table(spark, docs, TEXTS_SCHEMA), table(
        spark, enumerate(target_texts), TEXTS_SCHEMA
    )
    result_df = compute_importance_scores(
        *input_dfs, 0.7, 5, HashedNgrams(max_words, n_buckets), seed=9
    )
    expected = brute_force.importance(
        docs, target_texts, "0.7", 5, max_words, n_buckets, seed=9
    )
    assert rows(result_df) == sort_rows(expected)


def test_breaks_score_ties_by_smallest_id(spark):
    docs = [(doc_id, "one text") for doc_id in range(400)]
    result_df = compute_importance_scores(
        table(spark, docs, TEXTS_SCHEMA), table(spark, [], TEXTS_SCHEMA), 0.29, 1
    )
    expected = brute_force.importance(docs, [], "0.29", 1, 2, 10_000, seed=0)
    assert len({score for *_, score, rank in expected if rank}) < 116
    assert rows(result_df) == expected


def test_duplicate_lines_are_hashed_once(spark):
    docs_df = table(
        spark,
        [(n, f"all rights reserved\nline {n % 2}") for n in range(500)],
        TEXTS_SCHEMA,
    )
    segments_df = get_distinct_segments(docs_df, HashedNgrams(max_words=2))
    line_segments = [(2, 250), (2, 250), (3, 500)]
    cross_line_segments = [(0, 250), (0, 250)]
    assert (
        rows(segments_df, "n_words", "n_occurrences")
        == cross_line_segments + line_segments
    )


def test_resampling_favors_target_distribution_and_preserves_columns(spark):
    rng = random.Random(0)
    target_syllables = "ka lo mi".split()
    other_syllables = "zu eg wam".split()
    docs = [
        (n, generate_text(rng, other_syllables if n % 5 else target_syllables, 40))
        for n in range(300)
    ]
    target_df = table(
        spark, [(0, generate_text(rng, target_syllables, 20_000))], TEXTS_SCHEMA
    )
    sampled_df = resample_by_importance(
        with_conflicting_columns(table(spark, docs, TEXTS_SCHEMA)), target_df
    )
    sampled_ids = [doc_id for (doc_id,) in rows(sampled_df, "doc_id")]
    assert (
        len(sampled_ids) == 30 and sum(doc_id % 5 == 0 for doc_id in sampled_ids) >= 24
    )
    assert_columns_preserved(sampled_df)


def test_handles_empty_input(spark):
    assert compute_importance_scores(
        table(spark, [], TEXTS_SCHEMA), table(spark, [(1, "a")], TEXTS_SCHEMA)
    ).isEmpty()
