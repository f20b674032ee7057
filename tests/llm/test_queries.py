"""Tests for the predefined corpus jobs on the shared test tables."""

import zlib
from collections import Counter

import pytest

from hornwork.llm import definitions, queries
from tests.comparison import assert_matches_sql, rows, fetch_sql_rows
from tests.llm import brute_force

SQL_BY_JOB = {
    queries.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_passage_removals: definitions.PASSAGE_REMOVALS_SQL,
    queries.conversation_digests: definitions.CONVERSATION_DIGESTS_SQL,
    queries.url_verdicts: definitions.URL_VERDICTS_SQL,
    queries.benchmark_contamination: definitions.CONTAMINATION_SQL,
    queries.nearest_embeddings: definitions.TOP_INNER_PRODUCTS_SQL,
    queries.benchmark_likeness: definitions.BENCHMARK_SIMILARITY_SQL,
    queries.repeated_line_removals: definitions.LINE_REMOVALS_SQL,
    queries.embedding_clusters: definitions.EMBEDDING_CLUSTERS_SQL,
}
CLASSIFIERS = [
    (queries.quality_scores, "labels", "quality", "predicted", (1, 3)),
    (queries.document_languages, "documents", "lang", "lang_pred", (2, 4)),
]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir).toArrow(), data_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job, labelled, label, prediction, fold", CLASSIFIERS)
def test_classifier_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path, job, labelled, label, prediction, fold
):
    true_labels = dict(
        fetch_sql_rows(data_dir, f"SELECT doc_id, {label} FROM {labelled}")
    )
    results = job(spark, data_dir).collect()
    remainder, n_folds = fold
    for row in results:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % n_folds == remainder
        )
    eval_rows = [row for row in results if row.held_out and row.doc_id in true_labels]
    assert (
        sum(row[prediction] == true_labels[row.doc_id] for row in eval_rows)
        >= 0.97 * len(eval_rows)
        > 0
    )

    is_held_out = f"crc32(string(doc_id)) % {n_folds} = {remainder}"
    for name in ("documents", "labels"):
        df = queries.read_table(spark, data_dir, name)
        if name == labelled:
            wrong_label = "1 - quality" if label == "quality" else "'other'"
            label_expr = f"if({is_held_out}, {wrong_label}, {label}) AS {label}"
            df = df.selectExpr(*df.drop(label).columns, label_expr)
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows(job(spark, str(tmp_path))) == sorted(map(tuple, results))


def test_applies_blocked_urls_table(spark, data_dir, tmp_path):
    pages_df = queries.read_table(spark, data_dir, "pages")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    blocklist_df = pages_df.where("page_id % 3 = 0").selectExpr(
        "replace(url, 'https:', 'HTTP:') AS url"
    )
    blocklist_df.write.parquet(str(tmp_path / "blocked_urls.parquet"))
    actual = queries.url_verdicts(spark, str(tmp_path)).toArrow()
    assert_matches_sql(
        actual, str(tmp_path), definitions.build_page_verdicts_sql("FROM blocked_urls")
    )
    assert sum(actual["listed"].to_pylist()) >= blocklist_df.count()


def test_language_predictions_match_exact_ngram_sets(spark, data_dir):
    docs = dict(fetch_sql_rows(data_dir, "SELECT doc_id, (text, lang) FROM documents"))
    results = queries.document_languages(spark, data_dir).collect()
    eval_rows = [row for row in results if row.held_out and row.lang_pred != "und"]
    training_docs = [docs[row.doc_id] for row in results if not row.held_out]
    exact_shares = brute_force.language_shares(
        training_docs, [docs[row.doc_id][0] for row in eval_rows]
    )
    for row, shares in zip(eval_rows, exact_shares):
        assert shares[row.lang_pred] == max(shares.values())
        assert row.score == pytest.approx(shares[row.lang_pred], abs=0.02)


def test_shards_contain_each_document_exactly_once(spark, data_dir):
    results = queries.document_shards(spark, data_dir).collect()
    texts = fetch_sql_rows(
        data_dir, "SELECT doc_id, encode(text) FROM documents ORDER BY doc_id"
    )
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in results) == expected
    counts = Counter(row.shard for row in results)
    assert (
        sorted(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_source_mix_meets_targets_from_iterative_reallocation(spark, data_dir):
    sizes = Counter()
    for source, text in fetch_sql_rows(data_dir, "SELECT source, text FROM documents"):
        sizes[source] += len(brute_force.words(text))
    weights = {source: [5, 2, 1][i % 3] for i, source in enumerate(sorted(sizes))}
    targets, budget = {}, 1.5 * sizes.total()
    while True:
        targets |= {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        if not (
            capped_sources := [
                source for source in weights if targets[source] > 2 * sizes[source]
            ]
        ):
            break
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]

    sampled_sizes = Counter()
    for row in queries.source_mix(spark, data_dir).collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=0.51)
