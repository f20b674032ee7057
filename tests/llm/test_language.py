"""Tests for language identification, using synthetic languages."""

import random

import numpy as np
import pytest

from hornwork.llm.language import (
    LanguageFilters,
    identify_language,
    filter_by_language,
    train_language_filters,
)
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.samples import (
    TEXTS_SCHEMA,
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
LETTERS = "aeioubdklmnrst"
_rng = random.Random(0)
# Use more languages than fit in a one-byte bitmask. Most of them share an alphabet.
SYLLABLES = {
    **{
        f"l{n}": ["".join(_rng.choices(LETTERS, k=3)) for _ in range(20)]
        for n in range(9)
    },
    "cyrillic": ["да", "не", "ско", "при", "ть"],
    "han": ["日本", "語", "文字", "学"],
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    texts = [
        (generate_text(rng, syllables, 60), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    edge_cases = [
        (None, "l0"),
        ("123", "digits"),
        ("unlabelled words", None),
        texts[0],
        texts[0],
    ]
    return table(spark, texts + edge_cases, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def filters(labelled):
    return train_language_filters(with_conflicting_columns(labelled))


def test_identifies_language_of_unseen_texts(spark, filters):
    rng = random.Random(2)
    texts = [
        (generate_text(rng, SYLLABLES[lang], 8).upper(), lang)
        for lang in SYLLABLES
        for _ in range(9)
    ]
    result_rows = identify_language(
        table(spark, texts, LABELLED_SCHEMA), filters
    ).collect()
    assert set(filters.languages) == set(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in result_rows
    )


def test_texts_without_letters_are_undetermined(spark, filters):
    texts = [None, "", " \n", "12 + 3 = 15!", "\u0301", "\U0001f600", "q"]
    result_df = identify_language(table(spark, enumerate(texts), TEXTS_SCHEMA), filters)
    *no_letter_rows, single_letter_row = rows(result_df, "doc_id", "lang_pred", "score")
    assert no_letter_rows == [(n, "und", 0.0) for n in range(6)]
    assert single_letter_row[1] in SYLLABLES


def test_prediction_uses_full_text_and_is_independent_of_batching(filters):
    rng = random.Random(3)
    long_text = f"{generate_text(rng, SYLLABLES['l1'], 40_000)} {generate_text(rng, SYLLABLES['l2'], 60_000)}".encode()
    texts = [b"ab", b"", long_text, generate_text(rng, SYLLABLES["l3"], 3).encode()]
    batch_predictions = list(zip(*filters.predict(texts)))
    assert batch_predictions[2][0] == "l2"
    assert batch_predictions == [next(zip(*filters.predict([text]))) for text in texts]


def test_false_positives_do_not_inflate_score_of_saturated_filter(spark):
    lang_expr = "if(id = 0, 'sparse', 'crowded') AS lang"
    ngrams_df = spark.range(40_001).selectExpr(lang_expr, "xxhash64(id) AS ngram")
    filters = LanguageFilters.of(
        ngrams_df, {"crowded": 1.0, "sparse": 1.0}, slot_bits=16
    )
    random_text = "".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=50_000)
    )
    assert filters.false_positive_rates[0] > 0.5
    assert filters.predict([random_text.encode()])[1][0] < 0.03


def test_training_sample_is_independent_of_partitioning(labelled):
    single_partition, multi_partition = (
        train_language_filters(labelled.repartition(n), 10) for n in (1, 5)
    )
    assert single_partition.languages == multi_partition.languages
    assert np.array_equal(single_partition.slices, multi_partition.slices)


def test_filtering_keeps_requested_languages_and_preserves_columns(spark, filters):
    rng = random.Random(4)
    texts = [
        generate_text(rng, SYLLABLES["l0"], 20),
        generate_text(rng, SYLLABLES["han"], 20),
        "ξένη γλώσσα",
        None,
    ]
    docs_df = with_conflicting_columns(table(spark, enumerate(texts), TEXTS_SCHEMA))
    assert rows(filter_by_language(docs_df, filters), "doc_id") == [(0,), (1,)]
    assert rows(filter_by_language(docs_df, filters, ["han"]), "doc_id") == [(1,)]
    assert_columns_preserved(filter_by_language(docs_df, filters))
    assert_columns_preserved(identify_language(docs_df, filters), replaced=["score"])


@pytest.mark.parametrize("max_bytes, tolerance", [(2**20, 0.01), (2**12, 0.1)])
def test_scores_match_exact_ngram_sets(labelled, max_bytes, tolerance):
    rng = random.Random(5)
    mixed_syllables = [SYLLABLES[lang] * 9 + SYLLABLES["l8"][:3] for lang in SYLLABLES]
    texts = [generate_text(rng, syllables, 400) for syllables in mixed_syllables]
    examples = [row for row in rows(labelled) if row[0] and row[1] in SYLLABLES]
    filters = train_language_filters(labelled, max_bytes=max_bytes)
    assert filters.slices.nbytes <= max_bytes
    predictions = zip(*filters.predict([text.encode() for text in texts]))
    for (lang, score), expected_scores in zip(
        predictions, brute_force.language_shares(examples, texts)
    ):
        assert lang == max(expected_scores, key=expected_scores.get)
        assert score == pytest.approx(expected_scores[lang], abs=tolerance)


@pytest.mark.parametrize("first_char, n_chars", [(0x4E00, 3000), (0x1401, 600)])
def test_keeps_unseen_documents_of_language_with_large_character_set(
    spark, labelled, first_char, n_chars
):
    rng = random.Random(6)
    charset = [chr(first_char + n) for n in range(n_chars)]
    vocabulary = [
        "".join(rng.choices(charset, k=rng.randint(1, 4))) for _ in range(20_000)
    ]
    zipf_cum_weights = np.cumsum(1 / np.arange(1, 20_001)).tolist()
    texts = [
        "".join(rng.choices(vocabulary, cum_weights=zipf_cum_weights, k=300))
        for _ in range(1000)
    ]
    docs_df = labelled.union(
        table(spark, [(text, "large") for text in texts], LABELLED_SCHEMA)
    )
    filtered_df = filter_by_language(
        docs_df, train_language_filters(docs_df, docs_per_language=300), ["large"]
    )
    assert filtered_df.where("lang = 'large'").count() >= 990


def test_training_deduplicates_texts_and_learns_their_language(spark, labelled):
    duplicates_df = spark.range(100_000).selectExpr(
        "'Zwölf Wölfe würfeln' AS text", "'de' AS lang"
    )
    with_duplicates, without_duplicates = (
        train_language_filters(labelled.union(german_df), 5)
        for german_df in (duplicates_df, duplicates_df.limit(1))
    )
    assert with_duplicates.predict(["zwölf Würfel".encode()])[0] == ["de"]
    assert np.array_equal(with_duplicates.slices, without_duplicates.slices)


def test_filtering_by_untrained_language_raises(spark, filters):
    docs_df = table(spark, [("some words", None)], LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="any language"):
        filter_by_language(docs_df, train_language_filters(docs_df))
    with pytest.raises(ValueError, match="unheard"):
        filter_by_language(docs_df, filters, ["l0", "unheard"])


def test_handles_empty_input(spark, filters):
    untrained_filters = train_language_filters(table(spark, [], LABELLED_SCHEMA))
    docs_df = table(spark, [(None, "words")], TEXTS_SCHEMA)
    assert rows(identify_language(docs_df, untrained_filters)) == [
        (None, "words", "und", 0.0)
    ]
    assert identify_language(docs_df.limit(0), filters).collect() == []
