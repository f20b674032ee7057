"""Tests for the corpus pipeline, using a synthetic corpus with injected data quality issues."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

import corpus_pipeline
from hornwork.plans.scratch import materialize
from tests.comparison import sort_rows, rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ka lo mi ren to sa".split(), "bb": "zu schi eg wam ub fy".split()}
CLEAN_DOC_IDS = set(range(90))
COPIES, LEAKS = {110, 111}, {120}


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(0)
    langs = {n: rng.choice(["aa", "bb"]) for n in CLEAN_DOC_IDS}
    texts = {n: generate_text(rng, SYLLABLES[lang], 120) for n, lang in langs.items()}
    benchmark_text = generate_text(rng, SYLLABLES["aa"], 15)
    texts |= {100: None, 101: "", 102: "1 2 3 " * 30_000, 103: "ξένη γλώσσα"}
    texts |= {
        110: texts[0].upper(),
        111: f"{texts[1]} ka",
        120: f"{texts[2][:200]} {benchmark_text}",
    }
    sources = ["web", "web", "web", "wiki", None]
    docs = [
        (n, text, langs.get(n), sources[n % 5], len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(table(spark, [*docs, docs[5]], DOCUMENTS_SCHEMA))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.drop("mix_slot", "epoch").columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    identified, deduplicated, decontaminated, mixed, sharded = counts_by_stage
    assert set(identified) == CLEAN_DOC_IDS | COPIES | LEAKS
    assert deduplicated == Counter(CLEAN_DOC_IDS | LEAKS)
    assert decontaminated == Counter(CLEAN_DOC_IDS)
    assert sharded == mixed and max(mixed.values()) == 2
    counts_by_source = dict(docs_df.groupBy("source").count().collect())
    assert counts_by_source == {"web": 84, "wiki": 34, None: 17}
    assert_columns_preserved(docs_df, replaced=["shard"])


def test_sharding_preserves_mix_slots_and_separates_epochs_of_a_document(spark):
    rng = random.Random(1)
    sizes = [rng.randint(50, 400) for _ in range(1000)]
    docs = [
        (n, "w " * size, "aa", f"s{n % 3}", 2 * size) for n, size in enumerate(sizes)
    ]
    mixed_df = materialize(
        corpus_pipeline.mix_sources(spark, table(spark, docs, DOCUMENTS_SCHEMA), "")
    )
    sharded_rows = corpus_pipeline.shard(spark, mixed_df, "").collect()
    slots = {(row.doc_id, row.epoch): row.mix_slot for row in sharded_rows}
    repeated_ids = [doc_id for doc_id, epoch in slots if epoch]
    assert len(repeated_ids) > 400 and all(
        slots[doc_id, 0] < slots[doc_id, 1] for doc_id in repeated_ids
    )
    assert (
        sum(prev.doc_id == curr.doc_id for prev, curr in pairwise(sharded_rows))
        < len(repeated_ids) / 20
    )


WORDS = "ka lo mi ren to sa"
EDGE_CASE_ROWS = [
    (1, None, "aa", "web", None),
    (2, "", None, None, 0),
    (3, f"{WORDS} " * 50_000, "aa", "web", 950_000),
    *[(4, WORDS, "aa", "web", 18)] * 2,
    (None, WORDS, None, "web", None),
]
# Allowed output counts of each edge-case row, by stage. The long text is most of its source's target.
EXPECTED_EDGE_CASE_COUNTS = {
    "language_id": [[0, 0, 1, 1, 1, 1]],
    "near_dedup": [[1, 1, 1, 1, 0, 1]],
    "decontamination": [[1] * 6],
    "source_mixing": [[0, 0, *counts] for counts in product([1, 2], repeat=4)],
    "sharding": [[1] * 6],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, stage):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))
    result_df = materialize(stage(spark, docs_df, folder))
    allowed_outputs = [
        sort_rows(
            row
            for row, n_copies in zip(EDGE_CASE_ROWS, counts)
            for _ in range(n_copies)
        )
        for counts in EXPECTED_EDGE_CASE_COUNTS[name]
    ]
    assert rows(result_df, *result_df.columns[:5]) in allowed_outputs
    assert_columns_preserved(result_df, replaced=["shard"] * (name == "sharding"))


def test_keeps_unlabelled_corpus_and_warns(spark):
    docs_df = table(
        spark, [(n, WORDS, None, "web", 18) for n in range(5)], DOCUMENTS_SCHEMA
    )
    with pytest.warns(UserWarning, match="No text has a language label"):
        assert corpus_pipeline.identify_languages(spark, docs_df, "").count() == 5


def test_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.count() == 0
