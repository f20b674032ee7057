"""Tests for joining findings back to synthetic texts when they exceed the broadcast limit."""

import random

import pytest
from pyspark.sql import functions as F

from hornwork.llm import findings
from hornwork.llm.findings import having_findings, with_findings
from hornwork.llm.importance import compute_importance_scores, resample_by_importance
from hornwork.llm.near_duplicates import drop_near_duplicates
from hornwork.llm.repeated_lines import remove_repeated_lines
from hornwork.llm.substrings import remove_repeated_passages
from hornwork.plans.joins import balanced_join
from hornwork.plans.scratch import store
from hornwork.settings import MAX_BROADCAST_BYTES_KEY
from tests.comparison import sort_rows, rows
from tests.llm import brute_force
from tests.llm.samples import TEXTS_SCHEMA, random_words, table

SHARED_LINE = "all rights are reserved by nobody"


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record each exact join's input, with a broadcast limit that fits a filter but not findings."""
    join_inputs = []

    def balanced_join_spy(df, *args):
        join_inputs.append(df)
        return balanced_join(df, *args)

    monkeypatch.setattr(findings, "balanced_join", balanced_join_spy)
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, "1000")
    yield join_inputs
    spark.conf.unset(MAX_BROADCAST_BYTES_KEY)


@pytest.fixture(scope="module")
def docs():
    """Return documents in which every tenth text ends with the same line."""
    rng = random.Random(0)
    unique_texts = [" ".join(random_words(rng, 25)) for _ in range(600)]
    texts = [
        text + f"\n{SHARED_LINE}" * (i % 10 == 0) for i, text in enumerate(unique_texts)
    ]
    return [*enumerate(texts), (None, None), (600, None), (601, "")]


@pytest.mark.parametrize(
    "n_found, most_shuffled", [(200, 1250), (1200, 3500), (2000, 5000)]
)
def test_shuffled_row_count_grows_with_filter_saturation(
    spark, shuffled, n_found, most_shuffled
):
    key_exprs = [
        "if(id < 4000, id, 7) AS doc",
        "if(id % 100 = 3, NULL, id < 0) AS variant",
    ]
    input_df = spark.range(5000).selectExpr(*key_exprs, "id")
    stored_findings = store(
        input_df.where(F.col("id") < n_found).withColumnRenamed("id", "finding")
    )
    for join_fn, how in ((with_findings, "left"), (having_findings, "left_semi")):
        expected_df = input_df.join(stored_findings.df, ["doc", "variant"], how)
        assert rows(join_fn(input_df, stored_findings, "doc", "variant")) == rows(
            expected_df
        )
    assert all(n_found <= df.count() <= most_shuffled for df in shuffled)


def test_line_removal_shuffles_only_affected_texts(spark, shuffled, docs):
    result_df = remove_repeated_lines(table(spark, docs, TEXTS_SCHEMA))
    actual = rows(result_df, "doc_id", "n_lines", "dropped", "kept_text")
    assert actual == sort_rows(brute_force.line_removals(docs, 10, 1))
    assert 60 <= shuffled[0].count() < 70


def test_passage_removal_shuffles_only_affected_texts(spark, shuffled, docs):
    result_df = remove_repeated_passages(
        table(spark, docs, TEXTS_SCHEMA), window_words=6
    )
    stripped_docs = [
        (doc_id, text and text.removesuffix(SHARED_LINE)) for doc_id, text in docs[1:]
    ]
    assert rows(result_df, "doc_id", "kept_text") == sort_rows(
        [docs[0], *stripped_docs]
    )
    assert 59 <= shuffled[0].count() < 70


def test_deduplication_shuffles_only_duplicates(spark, shuffled, docs):
    duplicates = [(1000 + doc_id, text) for doc_id, text in docs[:60]]
    input_df = table(spark, docs + duplicates, "doc_id int, text string")
    assert rows(drop_near_duplicates(input_df)) == sort_rows(docs)
    assert 60 <= shuffled[0].count() < 70


def test_resampling_shuffles_only_sampled_texts(spark, shuffled, docs):
    input_dfs = table(spark, docs, TEXTS_SCHEMA), table(
        spark, [(SHARED_LINE,)], "text string"
    )
    sampled_ids = rows(
        compute_importance_scores(*input_dfs).where("rank IS NOT NULL"), "doc_id"
    )
    assert rows(resample_by_importance(*input_dfs)) == [
        docs[doc_id] for [doc_id] in sampled_ids
    ]
    assert len(sampled_ids) == 60 <= shuffled[0].count() < 70
