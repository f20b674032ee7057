"""Tests for nearest-neighbour quality scoring on synthetic prose and corrupted text."""

import random

import numpy as np
import pytest

from hornwork.llm.quality import score_quality, train_neighbour_model
from hornwork.llm.text_terms import compute_term_vectors
from tests.comparison import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
SYLLABLES = "ka lo mi ren to sa ve dun pi or".split()


def examples(seed, count):
    """Yield ``(text, quality)`` pairs, alternating corrupted text (three kinds) and clean prose."""
    rng = random.Random(seed)
    corruptions = [
        lambda words: [word.upper() + "!!" for word in words],
        lambda words: words[:3] * 20,
        lambda words: [rng.choice(["win", "cash", "prize", word]) for word in words],
    ]
    for i in range(count):
        words = generate_text(rng, SYLLABLES, rng.randint(40, 90)).split()
        yield " ".join(words if i % 2 else rng.choice(corruptions)(words)), i % 2


@pytest.fixture(scope="module")
def training(spark):
    texts, qualities = zip(*examples(seed=0, count=300))
    docs = [*enumerate(texts), (0, texts[0]), (None, "no id"), (900, "no label")]
    labels = [*enumerate(qualities), (1, 1), (None, 1), (900, None), (901, 0)]
    return with_conflicting_columns(table(spark, docs, TEXTS_SCHEMA)), table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_neighbour_model(*training, dimensions=16)


def test_classifies_unseen_texts(spark, model):
    unseen_df = table(spark, examples(seed=1, count=100), "text string, quality int")
    assert len(model.labels) == 300
    assert score_quality(unseen_df, model).where("predicted != quality").count() == 0


def test_scores_match_brute_force(model):
    texts = [text for text, _ in examples(seed=2, count=600)]
    mixed_texts = [
        f"{corrupted[:150]} {clean[:150]}".encode()
        for corrupted, clean in zip(texts[::2], texts[1::2])
    ]
    latent = compute_term_vectors(mixed_texts) @ model.projection
    cosines = (
        latent
        @ (model.examples / np.linalg.norm(model.examples, axis=1, keepdims=True)).T
    )
    nearest = np.argsort(-cosines, axis=1)[:, :100]
    expected = np.average(
        model.labels[nearest], 1, np.take_along_axis(cosines, nearest, 1)
    )
    assert 0.1 < np.median(expected) < 0.9
    assert np.median(abs(model.scores(mixed_texts, 100) - expected)) < 1e-4
    np.testing.assert_allclose(model.scores(mixed_texts, 100), expected, atol=0.011)


def test_score_uses_full_text_and_is_independent_of_batch(model):
    (corrupted, _), (clean, _) = examples(seed=3, count=2)
    texts = [
        text.encode()
        for text in (clean, "", f"{clean} {f'{corrupted} ' * 2000}", "Ab", "c")
    ]
    batch_scores = model.scores(texts, 40)
    assert batch_scores[0] > 0.5 > batch_scores[2]
    assert batch_scores.tolist() == [model.scores([text], 40)[0] for text in texts]


def test_edge_case_texts_and_extra_columns(spark, model):
    docs_df = with_conflicting_columns(
        table(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None)], TEXTS_SCHEMA)
    )
    scored_df = score_quality(docs_df, model)
    actual = rows(scored_df, "doc_id", "score", "predicted")
    assert actual[:3] == [(0, 0.5, 1), (0, 0.5, 1), (1, 0.5, 1)]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual
    )
    assert_columns_preserved(scored_df, replaced=["score"])


def test_tied_neighbours_all_vote(spark):
    docs_df = table(spark, [(n, "the same text") for n in range(4)], TEXTS_SCHEMA)
    tied_model = train_neighbour_model(
        docs_df, table(spark, enumerate([0, 1, 1, 1]), LABELS_SCHEMA)
    )
    assert tied_model.scores([b"the same text"], n_neighbours=1).tolist() == [0.75]


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs_df, labels_df = training
    model_a, model_b = (
        train_neighbour_model(docs_df.repartition(n), labels_df, max_examples=50)
        for n in (1, 5)
    )
    assert len(model_a.labels) == 50
    assert np.array_equal(model_a.examples, model_b.examples)


def test_empty_tables(spark, model):
    docs_df = table(spark, [(1, "words")], TEXTS_SCHEMA)
    untrained_model = train_neighbour_model(docs_df, table(spark, [], LABELS_SCHEMA))
    assert rows(score_quality(docs_df, untrained_model)) == [(1, "words", 0.5, 1)]
    assert score_quality(docs_df.limit(0), model).collect() == []
